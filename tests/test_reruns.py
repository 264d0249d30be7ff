"""A second run on the same store repeats nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parkflow.plans import audit, memberships, park_data, subscriptions, sync
from parkflow.plans.events import link_case_senders
from parkflow.sources.store import Store
from parkflow.sources.tables import Tables

def test_orders_and_deletions_are_synced_once(spark, sf01, tmp_path):
    t, store = Tables(spark, sf01), Store(spark, str(tmp_path))
    first = sync.sync_orders(t, store)
    held = first.filter("outcome = 'held'").count()
    log = sync.sync_outcome_log(store)
    rows = log.count()
    assert rows == log.select("target_table", "entity_id").distinct().count()
    lines, details = sync.children_of_accepted(store, first).count(), sync.written_details(store, first).count()
    assert lines > 0 and details > 0
    again = sync.sync_orders(t, store)
    assert again.count() == held
    assert sync.sync_outcome_log(store).count() == rows
    assert sync.children_of_accepted(store, again).count() == 0
    # What the first run wrote is still there.
    assert (sync.children_of_accepted(store, first).count(), sync.written_details(store, first).count()) == (lines, details)
    assert sync.soft_delete_records(t, store).count() > 0
    assert sync.soft_delete_records(t, store).count() == 0


def test_a_broken_order_sync_loses_nothing(spark, sf01, tmp_path, monkeypatch):
    t = Tables(spark, sf01)
    whole, broken = Store(spark, str(tmp_path / "whole")), Store(spark, str(tmp_path / "broken"))
    want = sync.sync_orders(t, whole)

    def fail(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(sync, "append_acknowledged", fail)
        with pytest.raises(RuntimeError):
            sync.sync_orders(t, broken)
    got = sync.sync_orders(t, broken)
    assert sorted(want.collect()) == sorted(got.collect())
    for rows in (sync.written_details, sync.children_of_accepted):
        assert sorted(map(str, rows(whole, want).collect())) == sorted(map(str, rows(broken, got).collect()))


def test_deletions_reach_the_records_that_syncs_wrote(spark, sf01, tmp_path):
    t, store = Tables(spark, sf01), Store(spark, str(tmp_path))
    log = t.change_log
    sync.sync_orders(t, store), sync.sync_customers(t, store), sync.sync_catalog(t, store)
    subscriptions.sync_subscriptions(t, store), park_data.sync_park_data(t, store)
    tables = {e: (lambda table=table: store.current_bucketed(table, store.current_schema(table)), key) for e, (table, key) in sync.CRM_TABLES.items()}
    tables["product"] = (lambda: store.current("product", sync.PRODUCT_TARGET_SCHEMA), "source_id")
    ids = {entity: read().filter("state = 0 or state is null").agg({key: "max"}).first()[0] for entity, (read, key) in tables.items()}
    counts = {entity: read().count() for entity, (read, _) in tables.items()}
    files = set(store.current_bucketed("order", sync.ORDER_TARGET_SCHEMA).inputFiles())
    # Made-up deletions: a record of each table, one the CRM doesn't hold, two without a table, and an unknown entity.
    made = [(10**9 + i, entity, key, "Deleted") for i, (entity, key) in enumerate([*ids.items(), ("order", 10**12), ("address", 3), ("discount", 4), ("spaceship", 1)])]
    t.change_log = spark.createDataFrame(made, "id bigint, entity_name string, entity_id bigint, record_state string").select(
        *[F.col(c) if c in ("id", "entity_name", "entity_id", "record_state") else F.lit(None).cast(log.schema[c].dataType).alias(c) for c in log.columns])
    assert {(r["entity"], r["entity_id"]) for r in sync.soft_delete_records(t, store).collect()} == {(e, k) for _, e, k, _ in made if e != "spaceship"}
    assert {r["log_id"] for r in sync.acknowledged(store).filter("log_id >= 1000000000").collect()} == {i for i, entity, *_ in made if entity != "spaceship"}
    assert sync.soft_delete_records(t, store).count() == 0
    for entity, (read, key) in tables.items():
        rows = read()
        assert rows.count() == counts[entity]
        assert rows.filter(F.col(key) == ids[entity]).first()["state"] == 1
    assert files != set(store.current_bucketed("order", sync.ORDER_TARGET_SCHEMA).inputFiles())
    states = store.current_bucketed("record_state", sync.STATE_SCHEMA)
    assert {tuple(r) for r in states.collect()} == {("address", 3, 1), ("discount", 4, 1)}


def test_store_links_settle(spark, sf01, tmp_path):
    t, store = Tables(spark, sf01), Store(spark, str(tmp_path))
    links = lambda rows: {r["action"]: r["rows"] for r in rows.filter("target_table = 'store_link'").collect()}
    assert sum(links(sync.sync_catalog(t, store)).values()) > 0
    assert links(sync.sync_catalog(t, store)) == {"add": 0, "remove": 0}


def test_audit_rows_are_exported_once(spark, sf01, tmp_path):
    t, store = Tables(spark, sf01), Store(spark, str(tmp_path))
    whole, middle = t.audit_entry, t.audit_entry.selectExpr("percentile(unix_micros(created_on), 0.5)").first()[0]
    t.audit_entry = whole.filter(F.unix_micros("created_on") <= middle)
    first = audit.incremental_audit_export(t, store).count()
    t.audit_entry = whole
    second = audit.incremental_audit_export(t, store).count()
    assert first > 0 and second > 0 and audit.incremental_audit_export(t, store).count() == 0
    again = audit.incremental_audit_export(t, store, use_stored_mark=False).count()
    stored = store.current_bucketed("audit_export", store.current_schema("audit_export"))
    assert first + second == again == stored.count() == stored.select("audit_guid", "column_number").distinct().count()


def test_new_member_contacts_are_stored_once(spark, tmp_path):
    # Passes made up for the test.
    passes = spark.createDataFrame([(1, "P1", 7, "new@x.example", "A", "B", None, None, False)],
                                   "id long, pass_no string, customer_id long, email string, first_name string, last_name string, valid_from timestamp, valid_until timestamp, parking boolean")
    members = spark.createDataFrame([], "id long, pass_id long, first_name string, last_name string, email string, birth_date date, gender string")
    bookings = spark.createDataFrame([], "id long, customer_id long, product_id long, visit_date date, timing string, adults int, children int, deleted boolean, redeemed boolean")
    customers = spark.createDataFrame([(7, "buyer@x.example")], "id long, email string")
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        memberships.sync_memberships(passes, members, bookings, customers, store, dt.date(2024, 1, 1))
        assert store.read("member_contact", "contact_id string, email string").count() == 1


def test_senders_become_contacts_once(spark, tmp_path):
    # Cases and customers made up for the test.
    cases = spark.createDataFrame([(1, "new@x.example"), (2, "new@x.example"), (3, "old@x.example"), (4, " "), (5, None)],
                                  "email_key bigint, customer_email string")
    customers = spark.createDataFrame([(8, "OLD@x.example "), (7, "old@x.example"), (9, None)], "id bigint, email string")
    store = Store(spark, str(tmp_path))
    first = {r["email_key"]: r for r in link_case_senders(cases, customers, store).collect()}
    assert [first[k]["created"] for k in range(1, 6)] == [True, True, False, False, False]
    assert first[1]["contact_id"] == first[2]["contact_id"] and first[4]["contact_id"] is None
    again = {r["email_key"]: r for r in link_case_senders(cases, customers, store).collect()}
    assert not any(r["created"] for r in again.values())
    assert {k: r["contact_id"] for k, r in again.items()} == {k: r["contact_id"] for k, r in first.items()}
