"""Audit export jobs: flat field-level rows, rendered text, and the incremental export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.operators.audit import flatten_audit, render_audit_values
from parkflow.session import run_dir
from parkflow.sources.scans import high_water_mark, scan_after_mark
from parkflow.sources.store import Store
from parkflow.sources.tables import Tables

MARK_SCHEMA = T.StructType([T.StructField("slot", T.LongType()), T.StructField("mark", T.TimestampType())])

EXPORT_COLUMNS = ["audit_guid", "column_number", "attribute", "old_value", "new_value", "created_on"]


def stored_mark(store: Store) -> dt.datetime | None:
    """The latest exported time, kept in the export's own mark table."""
    return store.current_bucketed("audit_mark", MARK_SCHEMA).agg(F.max("mark")).first()[0]


def incremental_audit_export(t: Tables, store: Store, mark: dt.datetime | None = None,
                             use_stored_mark: bool = True) -> DataFrame:
    """Export audit rows created strictly after the mark and advance the mark.

    An export is known by the mark it starts from: a repeated one replaces itself and those that started later, so
    every row is exported once. Rows and new mark appear in one commit. Returns the rows of this run with ``new_mark``; when nothing is newer, no rows and
    the mark stays.
    """
    if mark is None and use_stored_mark:
        mark = stored_mark(store)
    audit = store.fixed("audit_read", scan_after_mark(t.audit_entry, "created_on", mark))
    new_mark = high_water_mark(audit, "created_on")
    flat = flatten_audit(audit, t.audit_column).select(*EXPORT_COLUMNS)
    if new_mark is None:
        return flat.withColumn("new_mark", F.lit(None).cast("timestamp")).limit(0)
    start = t.spark.range(1).select(F.coalesce(F.unix_micros(F.lit(mark).cast("timestamp")), F.lit(-1))).first()[0]
    out = flat.withColumn("new_mark", F.lit(new_mark).cast("timestamp"))
    rows = out.select(F.lit(start).cast("bigint").alias("start"), "*")
    with store.commit() as commit:
        commit.merge("audit_export", rows, "start", rows.schema, lambda old, new: new, width=1)
        commit.clear_above("audit_export", start)
        latest = t.spark.range(1).select(F.lit(0).cast("bigint").alias("slot"), F.lit(new_mark).cast("timestamp").alias("mark"))
        commit.merge("audit_mark", latest, "slot", MARK_SCHEMA, lambda old, new: new, width=1)
    return store.current_bucketed("audit_export", rows.schema).filter(F.col("start") == start).select(*out.columns)


def flatten_audit_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return flatten_audit(t.audit_entry, t.audit_column).drop("type")


def render_audit_values_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return render_audit_values(flatten_audit(t.audit_entry, t.audit_column))


def incremental_audit_export_job(spark: SparkSession, base: str) -> DataFrame:
    return incremental_audit_export(Tables(spark, base), Store(spark, run_dir(spark, "audit_export")))
