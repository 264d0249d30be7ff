"""The order sync run continuously on the change log read as a stream.

Each micro-batch:

1. skips itself if its batch id is already committed (a replay after a crash);
2. takes the batch's pending order entries plus the still-open entries of orders
   held in earlier batches, less everything already acknowledged;
3. runs the order sync on exactly those entries (``plans.sync.sync_orders``),
   which writes orders, lines, logs and acknowledgements;
4. keeps the entries of held orders open for the next batch, records the batch's
   outcomes and commits the batch id.

A log row delivered twice has an id that is either open or acknowledged, so it
has no effect. The stream's checkpoint records which files were consumed, so a
stop and restart goes on where it left off.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.operators import changes as ch
from parkflow.plans.sync import AS_OF, acknowledged, sync_orders
from parkflow.sources.store import Store
from parkflow.sources.tables import SCHEMAS, Tables

BATCH_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()),
                             T.StructField("committed_on", T.TimestampType())])


def log_stream(spark: SparkSession, path: str, max_files: int | None = None,
               file_glob: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["change_log"])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def process_batch(t: Tables, store: Store, batch: DataFrame, batch_id: int,
                  as_of: dt.datetime = AS_OF) -> None:
    """Sync the orders named by one micro-batch of log rows and by earlier held orders."""
    spark = t.spark
    done = store.read("batches", BATCH_SCHEMA).filter(F.col("batch_id") == batch_id)
    if done.limit(1).count():
        return
    log_schema = SCHEMAS["change_log"]
    fresh = ch.pending_entries(batch, "order")
    still_open = store.current("open_entries", log_schema)
    entries = ch.not_acknowledged(fresh.unionByName(still_open).dropDuplicates(["id"]), acknowledged(store))
    entries = store.fixed(f"batch_{batch_id}", entries)

    outcomes = sync_orders(t, store, as_of, entries=entries, run_tag=f"batch{batch_id}", keep=lambda rows: store.append(
        "stream_outcomes", rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))))
    held = outcomes.filter(F.col("outcome") == "held").select(F.col("order_id").alias("entity_id"))
    store.publish("open_entries", entries.join(held, "entity_id", "left_semi"))
    store.append("batches", spark.createDataFrame(
        [(batch_id, dt.datetime.now(dt.timezone.utc))], BATCH_SCHEMA))


def run_order_sync(t: Tables, log_path: str, store: Store, checkpoint: str,
                   max_files: int | None = None, file_glob: str | None = None,
                   as_of: dt.datetime = AS_OF) -> None:
    """Consume every log file present at ``log_path`` (trigger available-now) and stop."""
    query = (log_stream(t.spark, log_path, max_files, file_glob).writeStream
             .foreachBatch(lambda df, bid: process_batch(t, store, df, bid, as_of))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def order_sync_state(store: Store) -> DataFrame:
    """Latest outcome of every order the stream has seen."""
    rows = store.spark.read.parquet(f"{store.path('stream_outcomes')}")
    cols = ["outcome", "name", "crm_status", "total", "line_count"]
    latest = rows.groupBy("order_id").agg(
        F.max_by(F.struct(*cols), "batch_id").alias("r"))
    return latest.select("order_id", *[F.col(f"r.{c}").alias(c) for c in cols])
