"""Consent of mailing-list members, from polls of the list read as a stream.

Polls overlap and arrive in any order. Every batch appends the member entries of its pages; a repeated page or a replayed
batch only repeats entries, which count once when the history is read. So no page is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.functions.columns import blank_as_null, clean_email
from parkflow.operators.mailing import PAGE_SCHEMA
from parkflow.sources.store import Store

LIST_PAGE_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("body", T.StringType())])
ENTRY_SCHEMA = T.StructType([T.StructField("email", T.StringType()), T.StructField("last_changed", T.TimestampType()), T.StructField("status", T.StringType())])
UNREADABLE_SCHEMA = T.StructType([T.StructField("id", T.LongType())])


def read_pages(pages: DataFrame) -> DataFrame:
    """``id, members`` of list pages; members is null where the body is no whole JSON."""
    schema = T.StructType([*PAGE_SCHEMA.fields, T.StructField("_broken", T.StringType())])
    page = F.from_json("body", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"})
    return pages.select("id", page.alias("page")).select("id", F.when(F.col("page").isNotNull() & F.col("page._broken").isNull(), F.coalesce("page.members", F.array())).alias("members"))


def member_entries(members: DataFrame) -> DataFrame:
    """Entries with an email, a status and a time, each once."""
    rows = members.select(F.explode("members").alias("m")).select(
        clean_email("m.email_address").alias("email"), F.col("m.last_changed").try_cast("timestamp").alias("last_changed"), blank_as_null("m.status").alias("status"))
    return rows.dropna().distinct()


def consent_history(entries: DataFrame) -> DataFrame:
    """One row per change of an email's status: ``email, valid_from, valid_to, status, previous_status``.

    Of several statuses at one time `subscribed` yields to any other, and of these the first in order counts.
    """
    order = F.struct(F.col("status") == "subscribed", F.col("status"))
    single = entries.groupBy("email", "last_changed").agg(F.min_by("status", order).alias("status"))
    own = Window.partitionBy("email").orderBy("last_changed")
    changes = single.withColumn("previous_status", F.lag("status").over(own)).filter("previous_status is null or previous_status != status")
    return changes.select("email", F.col("last_changed").alias("valid_from"), F.lead("last_changed").over(own).alias("valid_to"), "status", "previous_status")


def run_consent(spark: SparkSession, pages_path: str, store: Store, checkpoint: str, max_files: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Read every page present at ``pages_path``; returns the history of all pages read so far."""

    def write(batch: DataFrame, batch_id: int) -> None:
        pages = store.fixed("list_pages", read_pages(batch))
        store.append("member_entry", member_entries(pages))
        store.append("unreadable_page", pages.filter("members is null").select("id"))

    reader = spark.readStream.schema(LIST_PAGE_SCHEMA)
    for option, value in (("maxFilesPerTrigger", max_files), ("pathGlobFilter", file_glob)):
        reader = reader.option(option, value) if value else reader
    (reader.parquet(pages_path).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return consent_history(store.read("member_entry", ENTRY_SCHEMA))
