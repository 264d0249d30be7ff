"""Written reports and batches read back to what was written."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F
from parkflow.session import run_dir
from parkflow.sources.sinks import export_batches
from parkflow.operators.conform import conform_orders
from parkflow.sources.tables import Tables


def test_export_batches_are_bounded_and_complete(spark, sf01):
    load = conform_orders(Tables(spark, sf01).shop_order)
    files = export_batches(load, run_dir(spark, "test_batches"), 250).collect()
    assert sum(r["rows"] for r in files) == load.count()
    assert all(1 <= r["rows"] <= 250 for r in files)


def test_export_keeps_explicit_nulls(spark, sf01):
    load = conform_orders(Tables(spark, sf01).shop_order).limit(50)
    path = run_dir(spark, "test_batch_nulls")
    export_batches(load, path, 250).collect()
    text = spark.read.text(path).filter(F.col("value").contains('"tax":null'))
    assert text.count() == load.filter(F.col("tax").isNull()).count()


def test_bucketed_merge_rewrites_only_touched_buckets(spark):
    """Made-up rows: a merge of three keys leaves every other key range's files in place."""
    from pyspark.sql import functions as F

    from parkflow.operators.merge import upsert
    from parkflow.sources.store import Store, key_bucket

    store = Store(spark, run_dir(spark, "bucketed_merge"))
    schema = "source_id bigint, total int"
    first = spark.range(1, 201).select(F.col("id").alias("source_id"), F.lit(1).alias("total"))

    def merge(old, patch):
        return upsert(old, patch, "source_id", ["total"])

    store.merge_bucketed("t", first, "source_id", first.schema, merge, width=25)
    before = set(store.current_bucketed("t", first.schema).inputFiles())
    patch = spark.createDataFrame([(5, 7), (500, 9), (6, None)], schema)
    store.merge_bucketed("t", patch, "source_id", first.schema, merge, width=25)
    rows = {r["source_id"]: r["total"] for r in store.current_bucketed("t", first.schema).collect()}
    assert len(rows) == 201 and rows[5] == 7 and rows[500] == 9 and rows[6] == 1 and rows[7] == 1
    touched = {r[0] for r in patch.select(key_bucket("source_id", 25)).collect()}
    after = set(store.current_bucketed("t", first.schema).inputFiles())
    kept = before & after
    assert kept and all(f"_bucket={b}" not in f for f in kept for b in touched)
    assert touched == {0, 20}
    assert all(any(f"_bucket={b}" in f for f in kept) for b in set(range(9)) - touched)
