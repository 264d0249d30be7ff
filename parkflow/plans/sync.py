"""Incremental sync jobs: shop rows with pending change-log entries become CRM rows.

Order of work in ``sync_orders`` (safe to rerun at every step):

1. Fix the set of pending log entries read, by writing it to the run folder.
2. Split the pending orders into ready and held (customer not yet a contact).
3. Merge ready orders, their lines, notes and discount usage into the CRM tables, in one commit.
4. Append status rows (written) and error rows (held, rejected lines).
5. Append the ids of the log entries read for written orders to the
   acknowledgement table. Held orders' entries stay pending and are retried.

Acknowledging log ids (not entity and key) keeps an entry that arrives during a
run pending for the next one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.functions.columns import blank_as_null, clean_email, map_codes, GENDER_CODES
from parkflow.operators import changes as ch
from parkflow.operators.conform import conform_order_lines, conform_orders
from parkflow.operators.merge import soft_delete, upsert
from parkflow.operators.orders import require_parent
from parkflow.operators.profiles import pivot_attributes
from parkflow.operators.util import union_all
from parkflow.session import run_dir
from parkflow.sources.store import Store
from parkflow.sources.tables import MONEY, SCHEMAS, Tables

ACK_SCHEMA = T.StructType([T.StructField("log_id", T.LongType()),
                           T.StructField("table", T.StringType()),
                           T.StructField("acknowledged_on", T.TimestampType())])

LOG_SCHEMA = T.StructType([T.StructField("created_on", T.TimestampType()),
                           T.StructField("target_table", T.StringType()),
                           T.StructField("entity_id", T.LongType()),
                           T.StructField("kind", T.StringType()),
                           T.StructField("message", T.StringType())])

ORDER_TARGET_SCHEMA = T.StructType([
    T.StructField("source_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("crm_status", T.IntegerType()), T.StructField("price_group", T.LongType()),
    T.StructField("tax", MONEY), T.StructField("discount", MONEY), T.StructField("total", MONEY),
    T.StructField("refunded", MONEY), T.StructField("currency", T.StringType()),
    T.StructField("created_on", T.TimestampType()), T.StructField("ticketing_number", T.StringType()),
    T.StructField("state", T.IntegerType()),
])
ORDER_COLUMNS = [f.name for f in ORDER_TARGET_SCHEMA.fields if f.name != "source_id"]

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


ACK_STORED_SCHEMA = T.StructType([*ACK_SCHEMA.fields, T.StructField("log_range", T.LongType())])


def acknowledged(store: Store, table: str = "acknowledged") -> DataFrame:
    """Acknowledged log ids, with the ``log_range`` they are partitioned by; each log has its own ``table``."""
    return store.read(table, ACK_STORED_SCHEMA)


def append_acknowledged(store: Store, acks: DataFrame, table: str = "acknowledged") -> None:
    """Append acknowledgements (``log_id, table, acknowledged_on``), partitioned by log-id range."""
    store.append(table, acks.withColumn("log_range", ch.log_range(F.col("log_id"))),
                 partition_by=["log_range"])


def read_pending(store: Store, log: DataFrame, entity: str, excluded=()) -> DataFrame:
    """Pending entries of ``entity`` not yet acknowledged, fixed by writing them to the store."""
    return store.fixed(f"pending_{entity}", ch.pending_entries(log, entity, excluded, acknowledged(store)))


def order_outcomes(orders: DataFrame, customers: DataFrame, entries: DataFrame) -> DataFrame:
    """Pending orders with ``outcome`` written or held and their conformed fields."""
    per_order = (entries.groupBy(F.col("entity_id").alias("id"))
                 .agg(F.count("*").alias("entries")))
    pending = orders.join(per_order, "id")
    split = require_parent(pending, customers)
    conformed = conform_orders(split).join(
        split.select(F.col("id").alias("source_id"), "ready", "entries"), "source_id")
    return conformed.withColumn(
        "outcome", F.when(F.col("ready"), F.lit("written")).otherwise(F.lit("held")))


def sync_orders(t: Tables, store: Store, as_of: dt.datetime = AS_OF,
                entries: DataFrame | None = None, run_tag: str = "run",
                keep: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Run one incremental order sync against ``store``; returns one row per pending order.

    ``entries`` are the pending order entries to process (already fixed, e.g. one
    micro-batch plus the entries of orders held earlier); by default all pending,
    unacknowledged order entries of ``t.change_log`` are read. ``keep`` gets the result before
    anything is acknowledged, so a run that breaks off in between is repeated, not lost.
    """
    spark = t.spark
    if entries is None:
        entries = read_pending(store, t.change_log, "order")
    outcomes = order_outcomes(t.shop_order, t.shop_customer, entries)
    outcomes = store.fixed(f"order_outcomes_{run_tag}", outcomes)
    written = outcomes.filter(F.col("outcome") == "written")

    lines = store.fixed(f"order_lines_{run_tag}", conform_order_lines(t.order_line.join(
        written.select(F.col("source_id").alias("order_id")), "order_id", "left_semi")))
    details = store.fixed(f"order_details_{run_tag}", order_details(t, written.select(F.col("source_id").alias("id"))))
    line_columns = [c for c in lines.columns if c != "line_id"]
    with store.commit() as commit:
        commit.merge("order", written.withColumn("state", F.lit(0)).select("source_id", *ORDER_COLUMNS), "source_id", ORDER_TARGET_SCHEMA,
                     lambda old, patch: upsert(old, patch, "source_id", ORDER_COLUMNS))
        commit.merge("order_line", lines, "line_id", lines.schema,
                     lambda old, patch: upsert(old, patch, "line_id", line_columns, replace=line_columns))
        for kind, target in DETAIL_TABLES.items():
            commit.merge(target, details.filter(F.col("kind") == kind).drop("kind"), "source_id", DETAIL_SCHEMA,
                         lambda old, patch: upsert(old, patch, "source_id", DETAIL_COLUMNS, replace=DETAIL_COLUMNS))

    # Status and error logs.
    now = _ts(as_of)
    status = written.select(now.alias("created_on"), F.lit("order").alias("target_table"),
                            F.col("source_id").alias("entity_id"), F.lit("status").alias("kind"),
                            F.lit("written").alias("message"))
    held = outcomes.filter(F.col("outcome") == "held").select(
        now.alias("created_on"), F.lit("order").alias("target_table"),
        F.col("source_id").alias("entity_id"), F.lit("error").alias("kind"),
        F.lit("customer not in target").alias("message"))
    rejected = lines.filter(F.col("status") == "rejected").select(
        now.alias("created_on"), F.lit("order_line").alias("target_table"),
        F.col("line_id").alias("entity_id"), F.lit("error").alias("kind"),
        F.col("reason").alias("message"))
    store.append("status_log", status)
    store.append("error_log", held.unionByName(rejected))

    counts = lines.groupBy("order_id").agg(F.countDistinct("line_id").alias("line_count"))
    result = (outcomes.join(counts, outcomes["source_id"] == counts["order_id"], "left")
              .select(F.col("source_id").alias("order_id"), "outcome", "name", "crm_status",
                      "price_group", "total", "tax", "discount", "refunded",
                      F.when(F.col("outcome") == "written", F.coalesce("line_count", F.lit(0)))
                       .otherwise(F.lit(0)).cast("bigint").alias("line_count"),
                      F.when(F.col("outcome") == "written", F.col("entries"))
                       .otherwise(F.lit(0)).cast("bigint").alias("log_ids_acknowledged")))
    if keep:
        keep(result)

    # Acknowledge the entries read for written orders, last.
    acks = (entries.join(written.select(F.col("source_id").alias("entity_id")), "entity_id", "left_semi")
            .select(F.col("id").alias("log_id"), F.lit("order").alias("table"),
                    now.alias("acknowledged_on")))
    append_acknowledged(store, acks)
    return result


DETAIL_COLUMNS = ["order_id", "text", "display_to_customer", "discount_id", "created_on"]
DETAIL_SCHEMA = T.StructType([
    T.StructField("source_id", T.LongType()), T.StructField("order_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("display_to_customer", T.BooleanType()), T.StructField("discount_id", T.LongType()),
    T.StructField("created_on", T.TimestampType())])
DETAIL_TABLES = {"note": "order_note", "usage": "discount_usage"}


def order_details(t: Tables, written: DataFrame) -> DataFrame:
    """Notes and discount usage of the orders in ``written`` (``id``). Notes go to the order's customer, so guests have none."""
    orders = (t.shop_order.join(written, "id", "left_semi").groupBy(F.col("id").alias("order_id"))
              .agg(F.max(F.coalesce("customer_id", F.lit(0))).alias("customer_id")))
    note = F.col("kind") == "order_note"
    rows = (t.shop_record.filter((F.col("kind") == "discount_usage") | (note & (F.col("id") > 0))).join(orders.alias("o"), "order_id")
            .filter(~note | (F.col("o.customer_id") != 0)).dropDuplicates(["kind", "id"]))
    return rows.select(
        F.when(note, "note").otherwise("usage").alias("kind"), F.col("id").alias("source_id"), "order_id",
        F.when(note, F.coalesce("note", F.lit(""))).alias("text"),
        F.when(note, F.coalesce("display_to_customer", F.lit(False))).alias("display_to_customer"),
        F.when(~note & (F.col("discount_id") > 0), F.col("discount_id")).alias("discount_id"), "created_on")


def written_details(store: Store, outcomes: DataFrame) -> DataFrame:
    """The CRM's notes and discount usage of the orders written in the run that gave ``outcomes``."""
    written = outcomes.filter("outcome = 'written'").select("order_id")
    return union_all([store.current_bucketed(table, DETAIL_SCHEMA).join(written, "order_id", "left_semi")
                      .select(F.lit(kind).alias("kind"), *DETAIL_SCHEMA.fieldNames()) for kind, table in DETAIL_TABLES.items()])


def applied_log(log: DataFrame, store: Store) -> DataFrame:
    """The change log with acknowledgements applied: acknowledged entries get their sync time."""
    acks = acknowledged(store).groupBy(F.col("log_id").alias("id")).agg(
        F.min("acknowledged_on").alias("_acked"))
    return (log.join(acks, "id", "left")
            .withColumn("date_sync", F.coalesce("date_sync", "_acked")).drop("_acked")
            .select("id", "entity_name", "entity_id", "record_state", "updated_by_id", "date_sync"))


def sync_outcome_log(store: Store) -> DataFrame:
    """The latest outcome of every row the store's runs have seen; a success outweighs an error of the same time."""
    rows = store.read("status_log", LOG_SCHEMA).unionByName(store.read("error_log", LOG_SCHEMA))
    latest = F.max_by(F.struct("kind", "message"), F.struct("created_on", "kind")).alias("latest")
    return rows.groupBy("target_table", "entity_id").agg(latest).select("target_table", "entity_id", "latest.*")


def children_of_accepted(store: Store, outcomes: DataFrame) -> DataFrame:
    """The CRM's lines of the orders written in the run that gave ``outcomes``."""
    schema = conform_order_lines(store.spark.createDataFrame([], SCHEMAS["order_line"])).schema
    lines = store.current_bucketed("order_line", schema).join(outcomes.filter("outcome = 'written'").select("order_id"), "order_id", "left_semi")
    return lines.select("line_id", "order_id", "product_id", "quantity", F.col("unit_incl_tax").alias("unit_price"),
                        F.col("total_incl_tax").alias("line_total"))


CONTACT_COLUMNS = ["email", "account_number", "first_name", "last_name", "company", "gender_code",
                   "state", "billing_line1", "billing_city", "shipping_line1", "shipping_city"]
CONTACT_SCHEMA = T.StructType(
    [T.StructField("customer_id", T.LongType())]
    + [T.StructField(c, T.IntegerType() if c in ("gender_code", "state") else T.StringType())
       for c in CONTACT_COLUMNS])


def customer_changes(t: Tables, store: Store | None = None) -> DataFrame:
    """Customers with a pending change of their own or of one of their profile attributes.

    Returns ``customer_id`` and ``log_id`` of every pending entry that names it.
    """
    acked = acknowledged(store) if store else None
    own = ch.pending_entries(t.change_log, "customer", acknowledged=acked).select(
        F.col("entity_id").alias("customer_id"), F.col("id").alias("log_id"))
    attr_entries = ch.pending_entries(t.change_log, "genericattribute", acknowledged=acked)
    attrs = t.customer_attribute.filter(F.col("key_group") == "Customer").select(
        F.col("id").alias("entity_id"), F.col("entity_id").alias("customer_id"))
    via_attr = attr_entries.join(attrs, "entity_id").select("customer_id", F.col("id").alias("log_id"))
    return own.unionByName(via_attr)


def customer_rows(t: Tables, changed: DataFrame) -> DataFrame:
    """The customers in ``changed`` (``customer_id``) as CRM contact rows (before the eligibility test).

    Attributes of all others are left out before they are pivoted.
    """
    own = t.customer_attribute.join(changed.select(F.col("customer_id").alias("entity_id")), "entity_id", "left_semi")
    profile = pivot_attributes(own, ("FirstName", "LastName", "Company", "Gender")).select(
        "customer_id", *[F.trim(c).alias(c) for c in ("first_name", "last_name", "company")],
        map_codes("gender", GENDER_CODES).cast("int").alias("gender_code"))
    addr = t.postal_address.select("id", "line1", "city")
    billing = addr.select(F.col("id").alias("billing_address_id"),
                          F.col("line1").alias("billing_line1"), F.col("city").alias("billing_city"))
    shipping = addr.select(F.col("id").alias("shipping_address_id"),
                           F.col("line1").alias("shipping_line1"), F.col("city").alias("shipping_city"))
    live = F.coalesce(F.col("active"), F.lit(False)) & ~F.coalesce(F.col("deleted"), F.lit(False))
    base = t.shop_customer.select(
        F.col("id").alias("customer_id"), clean_email("email").alias("email"),
        blank_as_null("account_number").alias("account_number"),
        F.when(live, 0).otherwise(1).cast("int").alias("state"),
        "billing_address_id", "shipping_address_id").join(changed, "customer_id", "left_semi")
    return (base.join(profile, "customer_id", "left")
            .join(billing, "billing_address_id", "left").join(shipping, "shipping_address_id", "left")
            .select("customer_id", *CONTACT_COLUMNS))


def sync_customers(t: Tables, store: Store, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Run one incremental customer sync; returns the contacts written."""
    spark = t.spark
    changes = customer_changes(t, store)
    changes = store.fixed("customer_changes", changes)
    candidates = customer_rows(t, changes.select("customer_id").distinct())
    ok = F.col("email").isNotNull() & F.col("account_number").isNotNull()
    candidates = store.fixed("customer_rows", candidates.withColumn("_ok", ok))
    good = candidates.filter("_ok").drop("_ok")
    bad = candidates.filter(~F.col("_ok"))

    store.merge_bucketed("contact", good, "customer_id", CONTACT_SCHEMA,
                         lambda old, patch: upsert(old, patch, "customer_id", CONTACT_COLUMNS,
                                                   replace=CONTACT_COLUMNS))
    now = _ts(as_of)
    store.append("error_log", bad.select(
        now.alias("created_on"), F.lit("contact").alias("target_table"),
        F.col("customer_id").alias("entity_id"), F.lit("error").alias("kind"),
        F.when(F.col("email").isNull(), F.lit("email required"))
         .otherwise(F.lit("account number required")).alias("message")))
    append_acknowledged(store, changes.join(good.select("customer_id"), "customer_id", "left_semi")
                 .select("log_id", F.lit("contact").alias("table"), now.alias("acknowledged_on")))
    return good


# Deleted entities, by lower-case log name, that also get the shop origin tag.
ORIGIN_TAGGED = ("order", "customer", "product", "newslettersubscription")

# CRM tables of the entities that syncs write, with their keys. All hold a ``state``.
CRM_TABLES = {"order": ("order", "source_id"), "customer": ("contact", "customer_id"), "newslettersubscription": ("subscription", "source_id"),
              "eventstock": ("event_stock", "source_id"), "pricecalendar": ("price_calendar", "source_id"), "blackoutcalendar": ("blackout_calendar", "source_id")}

# Entities of which the CRM keeps the state alone, in one table.
STATE_ONLY = ("address", "genericattribute", "discount", "category", "producttag")
STATE_SCHEMA = T.StructType([T.StructField("entity", T.StringType()), T.StructField("source_id", T.LongType()), T.StructField("state", T.IntegerType())])


def soft_delete_records(t: Tables, store: Store, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Apply pending shop deletions: state 1 in the CRM's tables; acknowledge the tombstones.

    Only key ranges with deletions are rewritten, all in one commit, and no record is created. Entries acknowledged by
    an earlier run are not applied again. Entries of an unknown entity are neither applied nor returned, and stay pending.
    """
    gone = t.change_log.filter((F.col("record_state") == "Deleted") & F.col("date_sync").isNull()
                               & F.lower("entity_name").isin(*CRM_TABLES, *STATE_ONLY, "product"))
    gone = store.fixed("deleted_entries", ch.not_acknowledged(gone, acknowledged(store)))
    tomb = store.fixed("tombstones", ch.tombstones(gone))
    with store.commit() as commit:
        for entity, (table, key) in CRM_TABLES.items():
            schema = store.current_schema(table)
            if schema is not None:
                hits = tomb.filter(F.col("entity") == entity)
                commit.merge(table, hits.select(F.col("entity_id").alias(key), "entity_id"), key, schema,
                             lambda old, hits, key=key: soft_delete(old, hits, key))
        states = tomb.filter(F.col("entity").isin(*STATE_ONLY)).select("entity", F.col("entity_id").alias("source_id"), F.lit(1).alias("state"))
        commit.merge("record_state", states, "source_id", STATE_SCHEMA, lambda old, new: old.unionByName(new).dropDuplicates(["entity", "source_id"]))
    products = tomb.filter("entity = 'product'")
    if not products.isEmpty():
        store.publish("product", soft_delete(store.current("product", PRODUCT_TARGET_SCHEMA), products))
    now = _ts(as_of)
    append_acknowledged(store, gone.select(F.col("id").alias("log_id"), F.lower("entity_name").alias("table"),
                                           now.alias("acknowledged_on")))
    return tomb.select("entity", "entity_id", F.lit(1).alias("state"),
                       F.when(F.col("entity").isin(*ORIGIN_TAGGED), F.lit("shop")).alias("origin_tag"),
                       "last_log_id")


# Jobs over a folder of tables; each run gets a fresh store under the shared folder.

def _store(spark: SparkSession, job: str) -> Store:
    return Store(spark, run_dir(spark, job))


def sync_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return sync_orders(Tables(spark, base), _store(spark, "sync_orders"))


def sync_order_details_job(spark: SparkSession, base: str) -> DataFrame:
    t, store = Tables(spark, base), _store(spark, "sync_order_details")
    return written_details(store, sync_orders(t, store))


def acknowledge_changes_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    store = _store(spark, "acknowledge_changes")
    sync_orders(t, store)
    return applied_log(t.change_log, store)


def sync_outcome_log_job(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, "sync_outcome_log")
    sync_orders(Tables(spark, base), store)
    return sync_outcome_log(store)


def children_of_accepted_job(spark: SparkSession, base: str) -> DataFrame:
    store = _store(spark, "children_of_accepted")
    return children_of_accepted(store, sync_orders(Tables(spark, base), store))


def sync_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return sync_customers(Tables(spark, base), _store(spark, "sync_customers"))


def soft_delete_records_job(spark: SparkSession, base: str) -> DataFrame:
    return soft_delete_records(Tables(spark, base), _store(spark, "soft_delete_records"))


def pending_changes_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ch.pending_changes(t.change_log, {e: getattr(t, tbl) for e, tbl in ch.SOURCE_TABLES.items()})


def split_changes_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ch.split_changes(t.change_log, t.product)


def require_parent_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    keys = ch.pending_keys(ch.pending_entries(t.change_log, "order"))
    pending = t.shop_order.join(keys.select(F.col("source_id").alias("id")), "id", "left_semi")
    return require_parent(pending, t.shop_customer).select(
        F.col("id").alias("order_id"), "customer_id", "ready")


def changed_attribute_owners_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ch.changed_attribute_owners(t.change_log, t.customer_attribute, t.shop_customer)


PRODUCT_TARGET_COLUMNS = ["kind", "parent_id", "name", "price", "stock", "sales_from", "sales_to",
                          "published", "state"]
PRODUCT_TARGET_SCHEMA = T.StructType([
    T.StructField("source_id", T.LongType()), T.StructField("kind", T.StringType()),
    T.StructField("parent_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("price", MONEY), T.StructField("stock", T.IntegerType()),
    T.StructField("sales_from", T.TimestampType()), T.StructField("sales_to", T.TimestampType()),
    T.StructField("published", T.BooleanType()), T.StructField("state", T.IntegerType())])
PRICE_ITEM_SCHEMA = T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("product_id", T.LongType()),
    T.StructField("price_list", T.StringType()), T.StructField("price", MONEY)])
LINK_SCHEMA = T.StructType([T.StructField("product_id", T.LongType()),
                            T.StructField("other_id", T.LongType())])
SUMMARY_SCHEMA = "step int, target_table string, action string, rows bigint"


def sync_catalog(t: Tables, store: Store, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Catalogue sync in dependency order; returns one row per step and action with its row count.

    1. families, then products (products clear missing values, families leave them);
    2. a base price item for each newly added product (insert-only);
    3. discount links (multiset diff) and store links (published products only);
    4. acknowledgement of the product log entries read.
    The initial CRM link state is the ``crm`` side of ``product_link``.
    """
    from parkflow.operators import catalog, conform, reconcile
    spark = t.spark
    entries = read_pending(store, t.change_log, "product", (ch.SYNC_WRITER_ID,))
    flags = store.fixed("product_flags", ch.split_changes(entries, t.product))
    conformed = conform.conform_products(t.product).join(
        catalog.product_states(t.product, t.product_link), F.col("source_id") == F.col("product_id")
    ).drop("product_id")
    changed = conformed.join(flags.select(F.col("product_id").alias("source_id")), "source_id", "left_semi")
    summary = []

    target = store.current("product", PRODUCT_TARGET_SCHEMA)
    for step, kind in ((1, "family"), (2, "product")):
        patch = changed.filter(F.col("kind") == kind)
        target = store.publish("product", upsert(target, patch, "source_id", PRODUCT_TARGET_COLUMNS,
                                                 clear_flag="cleared"))
        summary.append((step, "product", f"upsert {kind}", patch.count()))

    added = flags.filter("added").select("product_id")
    items = conform.price_list_items(t.product).join(added, "product_id", "left_semi")
    current_items = store.current("price_list_item", PRICE_ITEM_SCHEMA)
    new_items = items.join(current_items.select("item_id"), "item_id", "left_anti")
    store.publish("price_list_item", current_items.unionByName(new_items))
    summary.append((3, "price_list_item", "insert", new_items.count()))

    links = t.product_link
    for step, kind, other, diff in (
            (4, "discount", "discount_id", "multiset"), (5, "store", "store_id", "set")):
        current = store.current(f"{kind}_link", LINK_SCHEMA)
        if current.limit(1).count() == 0:
            current = reconcile.link_pairs(links, kind, "crm", "other_id")
        if diff == "multiset":
            wanted = reconcile.link_pairs(links, kind, "shop", "other_id")
            delta = reconcile.reconcile_multiset(wanted, current, ["product_id", "other_id"])
            added_n = delta.agg(F.sum("to_add")).first()[0] or 0
            removed_n = delta.agg(F.sum("to_remove")).first()[0] or 0
            # After the adds and removes, the CRM holds the wanted multiset.
            new_state = wanted
        else:
            published = t.product.filter("published").select(F.col("id").alias("product_id"))
            wanted = reconcile.link_pairs(links, kind, "shop", "other_id").join(published, "product_id", "left_semi")
            delta = reconcile.reconcile_pairs(wanted, current, ["product_id", "other_id"])
            added_n = delta.filter(F.col("action") == "add").count()
            removed_n = delta.filter(F.col("action") == "remove").count()
            new_state = delta.filter(F.col("action") != "remove").select("product_id", "other_id")
        store.publish(f"{kind}_link", new_state)
        summary += [(step, f"{kind}_link", "add", int(added_n)), (step, f"{kind}_link", "remove", int(removed_n))]

    now = _ts(as_of)
    acks = entries.select(F.col("id").alias("log_id"), F.lit("product").alias("table"),
                          now.alias("acknowledged_on"))
    append_acknowledged(store, acks)
    summary.append((6, "change_log", "acknowledge", entries.count()))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def sync_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    return sync_catalog(Tables(spark, base), _store(spark, "sync_catalog"))
