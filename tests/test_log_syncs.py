"""Syncs driven by change logs: a second run, a run that breaks off, and rows that later runs retry."""

import pytest
from pyspark.sql import functions as F

from parkflow.plans import contacts, entities, memberships, park_data, subscriptions, sync
from parkflow.sources.store import Commit, Store
from parkflow.sources.tables import Tables

from sql_compare import data_dir


@pytest.fixture
def breaking(monkeypatch):
    """After breaking(n), the n-th merge of a commit fails."""

    def after(n):
        merge, done = Commit.merge, []

        def fail(self, *args, **kw):
            done.append(1)
            if len(done) == n:
                raise RuntimeError("lost")
            merge(self, *args, **kw)

        monkeypatch.setattr(Commit, "merge", fail)

    yield after
    monkeypatch.undo()


def table(store, name, schema):
    return sorted(map(tuple, store.current_bucketed(name, schema).select(*[c for c in schema.fieldNames()]).collect()), key=str)


def test_park_data_appears_together_or_not_at_all(spark, sf01, tmp_path, breaking, monkeypatch):
    t, store = Tables(spark, sf01), Store(spark, str(tmp_path))
    calendars = spark.createDataFrame([], "source_id long, name string").schema
    ranges = spark.createDataFrame([], "source_id long, calendar_id long, date_from timestamp").schema
    breaking(5)
    with pytest.raises(RuntimeError):
        park_data.sync_park_data(t, store)
    assert table(store, "blackout_calendar", calendars) == table(store, "blackout_range", ranges) == []
    monkeypatch.undo()
    result = park_data.sync_park_data(t, store)
    found = {r["source_id"]: r["records"] for r in result.filter("entity = 'blackoutcalendar'").collect()}
    stored = [r[1] for r in table(store, "blackout_range", ranges)]
    assert {r[0] for r in table(store, "blackout_calendar", calendars)} == set(found) and set(stored) <= set(found)
    assert len(stored) == t.shop_record.filter(F.col("calendar_id").isin(*found) & (F.col("kind") == "blackout_range")).count() > 0
    assert park_data.sync_park_data(t, store).count() == 0


def test_stock_times_are_utc_and_zeros_unset(spark, sf01):
    rows = park_data.conform_event_stock_job(spark, sf01).alias("c").join(Tables(spark, sf01).shop_record.filter("kind = 'event_stock'").alias("r"), F.col("r.id") == F.col("source_id"))
    assert rows.count() == 5000
    wrong = rows.filter("date_format(c.starts_on + interval 8 hours, 'yyyy-MM-dd HH:mm:ss') != r.starts_at or c.quantity <= 0 or c.reserved < 0 or c.active is null")
    assert wrong.count() == 0 and rows.filter("c.starts_on is not null").count() > 4000


def test_contacts_of_new_members_are_created_once(spark, sf01, tmp_path, breaking, monkeypatch):
    t, store = Tables(spark, sf01), Store(spark, str(tmp_path))
    log, customers = t.membership_log, t.shop_customer
    breaking(3)
    with pytest.raises(RuntimeError):
        memberships.sync_pending_memberships(t, store)
    monkeypatch.undo()
    assert table(store, "new_contact", contacts.NEW_CONTACT_SCHEMA) == []
    first = memberships.sync_pending_memberships(t, store)
    held = {tuple(r) for r in first.filter("outcome = 'held'").select("kind", "source_id").collect()}
    new = table(store, "new_contact", contacts.NEW_CONTACT_SCHEMA)
    assert held and len(new) == len({r[1] for r in new}) > 0
    again = memberships.sync_pending_memberships(t, store)
    assert {tuple(r) for r in again.select("kind", "source_id").collect()} == held
    # The same passes change once more, and a customer that held one back appears.
    missing = t.shop_record.filter("kind = 'membership_pass' and customer_id is not null").join(customers.withColumnRenamed("id", "customer_id"), "customer_id", "left_anti")
    missing = missing.join(first.filter("outcome = 'held' and kind = 'pass'").select(F.col("source_id").alias("id")), "id").first()
    t.membership_log = log.unionByName(log.withColumn("id", F.col("id") + 10**9))
    t.shop_customer = customers.unionByName(customers.limit(1).withColumn("id", F.lit(missing["customer_id"])).withColumn("email", F.lit(None).cast("string")))
    third = memberships.sync_pending_memberships(t, store)
    assert third.filter((F.col("kind") == "pass") & (F.col("source_id") == missing["id"]) & (F.col("outcome") == "written")).count() == 1
    later = table(store, "new_contact", contacts.NEW_CONTACT_SCHEMA)
    assert len(later) == len({r[1] for r in later}) and set(new) <= set(later)


def test_sign_ups_carry_what_their_email_is_subscribed_to(spark, sf01, tmp_path):
    t, store = Tables(spark, sf01), Store(spark, str(tmp_path))
    found = {r["subscription_id"]: r for r in subscriptions.sync_subscriptions(t, store).collect()}
    people = {r["email"]: r for r in entities.get_or_create_contacts_job(spark, sf01).collect()}
    bought = {}
    for r in sorted(entities.campaign_purchases_job(spark, sf01).collect(), key=lambda r: r["order_id"]):
        bought[r["email"]] = r
    lists = {}
    for r in sorted(t.subscription.filter("active").collect(), key=lambda r: r["id"]):
        if (r["email"] or "").strip() and (r["category"] or "").strip():
            lists.setdefault(r["email"].strip().lower(), []).append(r["category"].strip())
    pending = t.change_log.filter("lower(entity_name) = 'newslettersubscription' and record_state in ('Added', 'Updated') and date_sync is null and updated_by_id != 0")
    rows = {r["id"]: r for r in t.subscription.join(pending.selectExpr("entity_id as id").distinct(), "id", "left_semi").collect()}
    assert set(found) == set(rows) and len(rows) > 20
    for key, row in rows.items():
        email, got = (row["email"] or "").strip().lower() or None, found[key]
        if email is None:
            assert tuple(got)[1:] == ("rejected", *[None] * 7)
            continue
        buy = bought.get(email)
        assert tuple(got)[1:] == ("written", email, row["active"], people[email]["contact_id"], people[email]["created"], ",".join(lists.get(email, [])) or None,
                                  buy and buy["purchase_date"], buy and buy["visit_date"])
    assert subscriptions.sync_subscriptions(t, store).filter("outcome = 'written'").count() == 0
    codes = [r["code_key"] for r in store.read("category", subscriptions.CATEGORY_SCHEMA).collect()]
    assert len(codes) == len(set(codes)) > 0 and not {"news", "kids", "members"} & set(codes)


def test_a_campaign_buyer_gets_the_dates_of_the_greatest_order(spark, tmp_path):
    # A made-up pending change of every sign-up, so that the campaign's buyers are among them.
    t, store = Tables(spark, data_dir("sf0.1")), Store(spark, str(tmp_path))
    buyers = entities.campaign_purchases(t)
    t.change_log = t.subscription.select(F.col("id"), F.lit("NewsLetterSubscription").alias("entity_name"), F.col("id").alias("entity_id"), F.lit("Added").alias("record_state"),
                                         F.lit(5).cast("bigint").alias("updated_by_id"), F.lit(None).cast("timestamp").alias("date_sync"))
    want = {r["email"]: (r["l"]["purchase_date"], r["l"]["visit_date"]) for r in buyers.groupBy("email").agg(F.max_by(F.struct("purchase_date", "visit_date"), "order_id").alias("l")).collect()}
    got = {r["email"]: (r["purchase_date"], r["visit_date"]) for r in subscriptions.sync_subscriptions(t, store).filter("purchase_date is not null").collect()}
    assert got == want and want
