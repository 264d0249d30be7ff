"""Sync of ticket stock, price calendars and blackout calendars, driven by the shop's change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.operators import changes as ch
from parkflow.operators import park_data
from parkflow.operators.merge import upsert
from parkflow.plans.sync import AS_OF, acknowledged, append_acknowledged
from parkflow.session import run_dir
from parkflow.sources.store import Commit, Store
from parkflow.sources.tables import Tables

# Log entity names, lower case, with the kind of their records and the writers whose entries don't count.
ENTITIES = {"eventstock": ("event_stock", (ch.SYNC_WRITER_ID,)), "pricecalendar": ("price_calendar", ()),
            "blackoutcalendar": ("blackout_calendar", ())}


def merge_rows(commit: Commit, table: str, rows: DataFrame, clears: tuple[str, ...] = ()) -> None:
    """Merge conformed rows by ``source_id``; nulls keep the CRM's value but in the columns that they clear."""
    rows = rows.withColumn("state", F.lit(0))
    columns = [c for c in rows.columns if c != "source_id"]
    commit.merge(table, rows, "source_id", rows.schema, lambda old, patch: upsert(old, patch, "source_id", columns, replace=clears))


def sync_park_data(t: Tables, store: Store, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Write the records with pending changes to the CRM; returns one row per record named by the log.

    A blackout calendar is written with all its date ranges and closed products. All tables change in one commit, so
    nobody sees a calendar without its ranges. Entries are acknowledged after it: a run that breaks off in between is
    repeated and writes the same rows. Entries of missing records stay pending.
    """
    entries = store.fixed("park_entries", ch.pending_by_entity(t.change_log, {e: w for e, (_, w) in ENTITIES.items()}, acknowledged(store)))
    records = t.shop_record
    entity = F.when(F.lit(False), F.lit(""))
    for name, (kind, _) in ENTITIES.items():
        entity = entity.when(F.col("kind") == kind, F.lit(name))
    present = records.select(entity.alias("entity"), F.col("id").alias("source_id")).filter("entity is not null and source_id > 0")
    keys = entries.groupBy("entity", "source_id").agg(F.count("*").alias("log_ids_acknowledged"))
    keys = store.fixed("park_keys", keys.join(present, ["entity", "source_id"], "left_semi"))

    def changed(rows: DataFrame, name: str, key: str = "source_id") -> DataFrame:
        return rows.join(keys.filter(F.col("entity") == name).select(F.col("source_id").alias(key)), key, "left_semi")

    blackouts = park_data.conform_blackouts(records)
    calendars = changed(blackouts.filter("record = 'calendar'"), "blackoutcalendar").select("source_id", "name", "remarks", "created_on")
    ranges = changed(blackouts.filter("record = 'range'"), "blackoutcalendar", "calendar_id").select("source_id", "calendar_id", "name", "date_from", "date_to", "created_on")
    products = changed(blackouts.filter("record = 'product'"), "blackoutcalendar", "calendar_id").select("source_id", "calendar_id", "product_id", "created_on")
    with store.commit() as commit:
        merge_rows(commit, "event_stock", changed(park_data.conform_event_stock(records), "eventstock"))
        merge_rows(commit, "price_calendar", changed(park_data.conform_price_calendar(records), "pricecalendar"))
        merge_rows(commit, "blackout_calendar", calendars)
        merge_rows(commit, "blackout_range", ranges, ("date_from", "date_to"))
        merge_rows(commit, "blackout_product", products)

    append_acknowledged(store, entries.join(keys, ["entity", "source_id"], "left_semi").select(
        F.col("id").alias("log_id"), F.col("entity").alias("table"), F.lit(as_of).cast("timestamp").alias("acknowledged_on")))
    parts = (ranges.select("calendar_id").unionByName(products.select("calendar_id")).groupBy(F.col("calendar_id").alias("source_id"))
             .agg(F.count("*").alias("parts")).withColumn("entity", F.lit("blackoutcalendar")))
    return keys.join(parts, ["entity", "source_id"], "left").select(
        "entity", "source_id", (F.coalesce("parts", F.lit(0)) + 1).alias("records"), "log_ids_acknowledged")


def sync_park_data_job(spark: SparkSession, base: str) -> DataFrame:
    return sync_park_data(Tables(spark, base), Store(spark, run_dir(spark, "sync_park_data")))


def conform_event_stock_job(spark: SparkSession, base: str) -> DataFrame:
    return park_data.conform_event_stock(Tables(spark, base).shop_record)


def conform_price_calendar_job(spark: SparkSession, base: str) -> DataFrame:
    return park_data.conform_price_calendar(Tables(spark, base).shop_record)


def conform_blackouts_job(spark: SparkSession, base: str) -> DataFrame:
    return park_data.conform_blackouts(Tables(spark, base).shop_record)
