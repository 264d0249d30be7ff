"""Incremental scans and small file inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_after_mark(df: DataFrame, ts: str, mark: dt.datetime | None) -> DataFrame:
    """Rows strictly after the last exported time; all rows when there is no mark.

    The comparison is a plain column filter, so it reaches the Parquet scan and
    prunes row groups (and date partitions, when the table is partitioned by date).
    """
    return df if mark is None else df.filter(F.col(ts) > F.lit(mark))


def scan_lookback(df: DataFrame, ts: str, as_of: dt.datetime, span: dt.timedelta) -> DataFrame:
    """Rows changed in ``[as_of - span, as_of)``."""
    return df.filter((F.col(ts) >= F.lit(as_of - span)) & (F.col(ts) < F.lit(as_of)))


def high_water_mark(df: DataFrame, ts: str) -> dt.datetime | None:
    """Latest time in ``ts`` (one scalar to the driver), or None for an empty table."""
    return df.agg(F.max(ts).alias("m")).first()["m"]


def read_key_list(spark: SparkSession, path: str) -> DataFrame:
    """One integer key per line of text files; blank or non-numeric lines are skipped."""
    keys = spark.read.text(path).select(F.trim("value").try_cast("bigint").alias("key"))
    return keys.filter(F.col("key").isNotNull()).distinct()
