"""Which version of a record was valid when something happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.operators.events import price_calendar_outbox
from parkflow.operators.util import union_all

# Seconds of one key that are sorted together; a key with very many versions is spread over many such spans.
SPAN = 86_400


def valid_versions(asked: DataFrame, versions: DataFrame, span: int = SPAN) -> DataFrame:
    """``asked`` (``id, key, ts``) with the ``value`` of the version of its key that held at ``ts``.

    ``versions``: ``key, ts, rank, value``; each holds from its ``ts`` until the next by ``ts, rank`` begins. Null if none
    holds yet, or if the version has no value. Both sides are sorted once within spans of time; the last version of each span is
    carried on to later ones.
    """
    at = F.floor(F.unix_seconds("ts") / span).alias("span")
    held = versions.select("key", at, "ts", "rank", F.lit(None).cast("bigint").alias("id"), F.struct("value").alias("version"))
    questions = asked.select("key", at, "ts", F.lit(None).cast("bigint").alias("rank"), "id", F.lit(None).cast(held.schema["version"].dataType).alias("version"))
    # An event comes after all versions of its time.
    order = Window.partitionBy("key", "span").orderBy("ts", F.col("rank").asc_nulls_last())
    near = held.unionByName(questions).withColumn("latest", F.last("version", ignorenulls=True).over(order)).filter("rank is null")
    spans = union_all([held.groupBy("key", "span").agg(F.max_by("version", F.struct("ts", "rank")).alias("last")),
                       questions.select("key", "span", F.lit(None).cast(held.schema["version"].dataType).alias("last")).distinct()])
    spans = spans.groupBy("key", "span").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("key", "span", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    return near.join(carried, ["key", "span"], "left").select("id", "key", "ts", F.coalesce("latest", "carried")["value"].alias("value"))


def price_calendar_references(events: DataFrame, versions: DataFrame) -> DataFrame:
    """The shop's ids of the park and price list behind each outbound price calendar change, as valid when it was made.

    ``versions``: ``record`` (park or price_list), ``key, ts, rank, value`` with the shop id as value. Returns ``event_id,
    park_shop_id, price_list_shop_id, status``; ``error`` if either is missing.
    """
    changes = price_calendar_outbox(events).join(events.filter("entity = 'price_calendar'").select("event_id", "ts").dropDuplicates(["event_id"]), "event_id")
    found = changes.select("event_id")
    for record in ("park", "price_list"):
        asked = changes.select(F.col("event_id").alias("id"), F.col(f"{record}_id").alias("key"), "ts")
        held = valid_versions(asked, versions.filter(F.col("record") == record))
        found = found.join(held.select(F.col("id").alias("event_id"), F.col("value").alias(f"{record}_shop_id")), "event_id")
    both = F.col("park_shop_id").isNotNull() & F.col("price_list_shop_id").isNotNull()
    return found.withColumn("status", F.when(both, "ok").otherwise("error"))
