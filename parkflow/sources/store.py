"""A folder of versioned and append-only Parquet tables: the sync's target side.

Plain Parquet has no ``MERGE``, so a merged table is written as a new version
folder and then published by appending one row to the table's version list;
readers take the latest published version. A version is never overwritten while
it can be read. Large keyed targets are *bucketed* by key range instead: a merge
rewrites only the buckets its patches touch, and a commit log points each bucket at
its latest files. One commit can hold merges into several tables; readers see all of
them or none. Logs and acknowledgements are append-only tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("published_on", T.TimestampType()),
])

COMMITS_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("bucket", T.LongType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("published_on", T.TimestampType()),
])

# Keys per bucket of a bucketed table. Shop ids grow with time and changes fall
# mostly on recent rows, so key ranges keep a batch's patches in few buckets; a
# bucket holds at most this many keys, which bounds the work of one task.
DEFAULT_BUCKET_WIDTH = 1_000_000

_BUCKET_COL = "_bucket"


def key_bucket(key: str, width: int):
    """Bucket of a key column: the key range of ``width`` keys it falls in."""
    return F.floor(F.col(key) / F.lit(width)).cast("bigint")


class Store:
    """Tables under one root folder (on a cluster: a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).limit(0).collect()
            return True
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return False
            raise

    def fixed(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once to a new folder of this run and return it read back.

        Used to fix the set of rows a step reads (for example the log entries that
        will be acknowledged) and to cut a long lineage. Each call gets its own
        folder, so a result returned earlier is never overwritten.
        """
        path = f"{self.root}/read/{name}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # Append-only tables.

    def append(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """An append-only table, or an empty one with ``schema`` before the first append."""
        path = self.path(table)
        if self._exists(path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    # Versioned tables.

    def current(self, table: str, schema: T.StructType) -> DataFrame:
        """Latest published version of ``table``, or an empty table."""
        versions = self.read(f"{table}/_versions", VERSIONS_SCHEMA)
        latest = versions.orderBy(F.col("published_on").desc(), F.col("version").desc()).limit(1).collect()
        if not latest:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(latest[0]["path"])

    def publish(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as a new version of ``table``, publish it and return it read back."""
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        path = f"{self.path(table)}/data/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        row = self.spark.createDataFrame(
            [(version, path, dt.datetime.now(dt.timezone.utc))], VERSIONS_SCHEMA)
        self.append(f"{table}/_versions", row.coalesce(1))
        return self.spark.read.schema(df.schema).parquet(path)

    # Bucketed tables: a merge rewrites only the buckets its patches touch.

    def _latest_buckets(self, table: str) -> dict[int, str]:
        commits = self.read("_commits", COMMITS_SCHEMA).filter(F.col("table") == table)
        latest = (commits.groupBy("bucket")
                  .agg(F.max_by("path", F.struct("published_on", "version")).alias("path")).collect())
        return {r["bucket"]: r["path"] for r in latest if r["path"]}

    def current_bucketed(self, table: str, schema: T.StructType) -> DataFrame:
        """All rows of a bucketed table: the latest version of every bucket."""
        paths = sorted(self._latest_buckets(table).values())
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def current_schema(self, table: str) -> T.StructType | None:
        """The stored columns of a bucketed table, or none before the first merge."""
        paths = sorted(self._latest_buckets(table).values())
        return self.spark.read.parquet(paths[-1]).schema if paths else None

    def commit(self) -> Commit:
        """A set of merges that readers see together: ``with store.commit() as c: c.merge(...)``."""
        return Commit(self)

    def merge_bucketed(self, table: str, patches: DataFrame, key: str, schema: T.StructType,
                       merge: Callable[[DataFrame, DataFrame], DataFrame],
                       width: int = DEFAULT_BUCKET_WIDTH) -> None:
        """Merge ``patches`` into one bucketed table; see ``Commit.merge``."""
        with self.commit() as commit:
            commit.merge(table, patches, key, schema, merge, width)


class Commit:
    """Merges into bucketed tables, published by one row set in the commit log when the block ends without an error.

    The log grows by one file, which appears whole or not at all. Files of a commit that broke off are never read.
    """

    def __init__(self, store: Store):
        self.store = store
        self.rows: list[tuple] = []

    def __enter__(self) -> Commit:
        return self

    def __exit__(self, kind, error, trace) -> None:
        if kind is None and self.rows:
            now = dt.datetime.now(dt.timezone.utc)
            rows = self.store.spark.createDataFrame([(*row, now) for row in self.rows], COMMITS_SCHEMA)
            self.store.append("_commits", rows.coalesce(1))

    def clear_above(self, table: str, bucket: int) -> None:
        """Leave out the rows of all buckets after ``bucket``."""
        self.rows += [(table, b, "", None) for b in self.store._latest_buckets(table) if b > bucket]

    def merge(self, table: str, patches: DataFrame, key: str, schema: T.StructType,
              merge: Callable[[DataFrame, DataFrame], DataFrame],
              width: int = DEFAULT_BUCKET_WIDTH) -> None:
        """Merge ``patches`` into a bucketed table, rewriting only the buckets they touch.

        Rows live in key-range buckets (``key_bucket(key, width)``); the width must
        stay the same for the life of a table, and a commit merges into a table once.
        The touched bucket numbers (one per key range in the patch) are read on the
        driver; only those buckets' latest files are read, and ``merge(old_rows, patches)``
        is written as a new version of them. Untouched buckets keep their files, so the
        cost of a merge follows the patch, not the table.
        """
        store, bucket = self.store, key_bucket(key, width)
        touched = sorted(r[0] for r in patches.select(bucket.alias("b")).distinct().collect())
        if not touched:
            return
        latest = store._latest_buckets(table)
        old_paths = [latest[b] for b in touched if b in latest]
        old = (store.spark.read.schema(schema).parquet(*old_paths) if old_paths
               else store.spark.createDataFrame([], schema))
        merged = merge(old, patches).withColumn(_BUCKET_COL, bucket)
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        path = f"{store.path(table)}/data/{version}"
        (merged.repartition(_BUCKET_COL).write.mode("errorifexists")
         .partitionBy(_BUCKET_COL).parquet(path))
        marker = f"/{_BUCKET_COL}="
        written = {int(f.split(marker, 1)[1].split("/", 1)[0])
                   for f in store.spark.read.parquet(path).inputFiles() if marker in f}
        self.rows += [(table, b, version, f"{path}/{_BUCKET_COL}={b}" if b in written else None) for b in touched]
