"""Change capture over the shop's change log.

The log holds one row per write in the shop: ``(id, entity_name, entity_id,
record_state, updated_by_id, date_sync)``. An entry is pending while ``date_sync``
is null and its id has not been acknowledged. Only keys are read from the log;
values always come from the current source row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.operators.util import union_all

# Writer id the sync itself uses when it writes back to the shop.
SYNC_WRITER_ID = 9001

# Entities the sync reads, by lower-case log entity name, with their source tables.
SOURCE_TABLES = {
    "order": "shop_order",
    "customer": "shop_customer",
    "product": "product",
    "newslettersubscription": "subscription",
}


def entity_is(name: str) -> Column:
    """Log rows for one entity; log entity names vary in case."""
    return F.lower(F.col("entity_name")) == name.lower()


def pending_entries(log: DataFrame, entity: str,
                    excluded_writers: Iterable[int] = (),
                    acknowledged: DataFrame | None = None,
                    states: Iterable[str] = ("Added", "Updated")) -> DataFrame:
    """Pending ``Added``/``Updated`` log entries of one entity from a real writer.

    Writer 0 and a null writer are unknown and never count; ``excluded_writers``
    adds more (the sync's own account, for entities it writes back). Entries whose
    id is in ``acknowledged`` (a table with a ``log_id`` column) are synced.
    """
    writers = [0, *excluded_writers]
    pending = (log
               .filter(F.col("date_sync").isNull()
                       & F.col("record_state").isin(*states)
                       & F.col("updated_by_id").isNotNull()
                       & ~F.col("updated_by_id").isin(*writers)
                       & entity_is(entity)))
    if acknowledged is not None:
        pending = not_acknowledged(pending, acknowledged)
    return pending


def pending_by_entity(log: DataFrame, excluded: Mapping[str, Iterable[int]],
                      acknowledged: DataFrame | None = None) -> DataFrame:
    """Pending entries of several entities from one scan: ``entity`` (lower case), ``source_id`` and the log ``id``.

    ``excluded`` maps each entity to the writers that don't count for it, besides unknown ones.
    """
    entity, wanted = F.lower("entity_name"), F.lit(False)
    for name, writers in excluded.items():
        wanted = wanted | ((entity == name) & ~F.col("updated_by_id").isin(0, *writers))
    pending = log.filter(F.col("date_sync").isNull() & F.col("record_state").isin("Added", "Updated") & wanted)
    if acknowledged is not None:
        pending = not_acknowledged(pending, acknowledged)
    return pending.select(entity.alias("entity"), F.col("entity_id").alias("source_id"), "id")


# Log ids per range of the acknowledgement table.
ACK_RANGE_WIDTH = 1_000_000


def log_range(c: Column) -> Column:
    """Range of a log id in the acknowledgement table's partitioning."""
    return F.floor(c / F.lit(ACK_RANGE_WIDTH)).cast("bigint")


def not_acknowledged(entries: DataFrame, acknowledged: DataFrame) -> DataFrame:
    """Log entries whose id is not in ``acknowledged`` (``log_id``, optionally ``log_range``).

    When the acknowledgements are partitioned by ``log_range``, the check joins on
    the range too, as a left outer join with a null test: that lets dynamic
    partition pruning read only the ranges the entries fall in, so the check does
    not grow with the whole acknowledgement history.
    """
    if "log_range" not in acknowledged.columns:
        return entries.join(acknowledged.select(F.col("log_id").alias("id")), "id", "left_anti")
    acks = acknowledged.select(F.col("log_id").alias("_ack_id"), F.col("log_range").alias("_ack_range")).distinct()
    joined = entries.join(acks, (entries["id"] == acks["_ack_id"]) & (log_range(entries["id"]) == acks["_ack_range"]),
                          "left_outer")
    return joined.filter(F.col("_ack_id").isNull()).select(*entries.columns)


def pending_keys(entries: DataFrame) -> DataFrame:
    """One row per entity id of pending entries, with count and first/last log id."""
    return (entries.groupBy(F.col("entity_id").alias("source_id"))
            .agg(F.count("*").alias("pending_entries"),
                 F.min("id").alias("first_log_id"),
                 F.max("id").alias("last_log_id")))


def pending_changes(log: DataFrame, sources: dict[str, DataFrame],
                    acknowledged: DataFrame | None = None) -> DataFrame:
    """Keys of current source rows with at least one pending entry, per entity.

    ``sources`` maps the lower-case entity name to its source table (id column
    ``id``). Entries for rows that no longer exist yield nothing.
    """
    entries = pending_by_entity(log, {e: (SYNC_WRITER_ID,) if e == "product" else () for e in sources}, acknowledged)
    keys = entries.groupBy("entity", "source_id").agg(
        F.count("*").alias("pending_entries"), F.min("id").alias("first_log_id"), F.max("id").alias("last_log_id"))
    present = union_all([source.select(F.lit(entity).alias("entity"), F.col("id").alias("source_id")) for entity, source in sources.items()])
    return keys.join(present, ["entity", "source_id"], "left_semi")


def split_changes(log: DataFrame, products: DataFrame) -> DataFrame:
    """Pending product changes split into inserts and updates; a key can be both."""
    entries = pending_entries(log, "product", (SYNC_WRITER_ID,))
    flags = (entries.groupBy(F.col("entity_id").alias("product_id"))
             .agg(F.bool_or(F.col("record_state") == "Added").alias("added"),
                  F.bool_or(F.col("record_state") == "Updated").alias("updated")))
    return flags.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")


def tombstones(log: DataFrame) -> DataFrame:
    """Pending ``Deleted`` entries, one row per (entity, id) with the last log id.

    The writer is not a filter here: a deletion by anyone must be applied.
    """
    return (log.filter((F.col("record_state") == "Deleted") & F.col("date_sync").isNull())
            .groupBy(F.lower("entity_name").alias("entity"), "entity_id")
            .agg(F.max("id").alias("last_log_id")))


def changed_attribute_owners(log: DataFrame, attributes: DataFrame, customers: DataFrame,
                             keys: Iterable[str] = ("FirstName", "LastName", "Gender", "DateOfBirth"),
                             acknowledged: DataFrame | None = None) -> DataFrame:
    """Customers whose profile attribute has a pending change; email and account needed.

    Returns ``customer_id`` and the sorted distinct ``changed_keys``.
    """
    entries = pending_entries(log, "genericattribute", acknowledged=acknowledged)
    changed = (attributes
               .filter((F.col("key_group") == "Customer") & F.col("key").isin(*keys))
               .join(entries.select(F.col("entity_id").alias("id")).distinct(), "id", "left_semi")
               .groupBy(F.col("entity_id").alias("customer_id"))
               .agg(F.array_join(F.array_sort(F.collect_set("key")), ",").alias("changed_keys")))
    eligible = customers.filter(
        F.nullif(F.trim("email"), F.lit("")).isNotNull()
        & F.nullif(F.trim("account_number"), F.lit("")).isNotNull()
    ).select(F.col("id").alias("customer_id"))
    return changed.join(eligible, "customer_id", "left_semi")
