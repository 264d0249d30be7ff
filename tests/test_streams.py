"""Streams give the batch result across several micro-batches and a restart."""

import datetime as dt
import json

from pyspark.sql import functions as F
from parkflow.plans.contacts import NEW_CONTACT_SCHEMA
from parkflow.plans.sync import sync_orders
from parkflow.session import run_dir
from parkflow.sources.store import Store
from parkflow.sources.tables import Tables
from parkflow.streaming.consent import UNREADABLE_SCHEMA, run_consent
from parkflow.streaming.order_sync import order_sync_state, run_order_sync


def split_into_files(df, key, parts, path_of):
    """Write ``df`` as ``parts`` files cut on ranges of ``key``; returns the part paths."""
    bounds = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    width = (bounds["hi"] - bounds["lo"]) // parts + 1
    tagged = df.withColumn("_part", ((F.col(key) - bounds["lo"]) / width).cast("int"))
    paths = []
    for p in range(parts):
        path = path_of(p)
        tagged.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_consent_does_not_depend_on_the_order_of_polls(spark, tmp_path):
    # Pages made up for the test: overlapping polls, a status at one time twice, and a body that is cut off.
    def page(*members):
        return json.dumps({"members": [{"email_address": e, "status": s, "last_changed": f"2024-01-0{d}T00:00:00+00:00", "merge_fields": {}} for e, s, d in members]})

    pages = [(1, page(("A@x.example", "subscribed", 1), ("b@x.example", "pending", 1))), (2, page(("a@x.example ", "unsubscribed", 3), ("a@x.example", "subscribed", 3))),
             (3, page(("a@x.example", "subscribed", 2), ("a@x.example", "subscribed", 1), (" ", "subscribed", 1))), (4, page(("c@x.example", "subscribed", 1))[:60]), (5, page())]
    day = lambda d: dt.datetime(2024, 1, d)
    want = {("a@x.example", day(1), day(3), "subscribed", None), ("a@x.example", day(3), None, "unsubscribed", "subscribed"), ("b@x.example", day(1), None, "pending", None)}
    for name, order in (("forward", pages), ("backward", [*pages[::-1], pages[0]])):
        store, src = Store(spark, str(tmp_path / name)), str(tmp_path / f"{name}-pages")
        for part in (order[:2], order[2:]):
            for i, row in enumerate(part):
                spark.createDataFrame([row], "id long, body string").coalesce(1).write.mode("append").parquet(src)
            found = run_consent(spark, src, store, str(tmp_path / f"{name}-checkpoint"), max_files=2)
        rows = found.select("email", *[F.date_format(c, "yyyy-MM-dd").alias(c) for c in ("valid_from", "valid_to")], "status", "previous_status").collect()
        assert {tuple(r) for r in rows} == {(e, f"{a:%Y-%m-%d}", b and f"{b:%Y-%m-%d}", s, p) for e, a, b, s, p in want} and len(rows) == len(want)
        assert {r["id"] for r in store.read("unreadable_page", UNREADABLE_SCHEMA).collect()} == {4}


def test_order_sync_stream_equals_batch_and_rerun_is_empty(spark, sf01):
    t = Tables(spark, sf01)
    root = run_dir(spark, "test_order_stream")
    src = f"{root}/src"
    parts = split_into_files(t.change_log, "id", 3, lambda p: f"{src}/p{p}")
    store = Store(spark, f"{root}/store")
    run_order_sync(t, f"{src}/*", store, f"{root}/ck", max_files=1)
    spark.read.parquet(parts[1]).write.parquet(f"{src}/again")
    run_order_sync(t, f"{src}/*", store, f"{root}/ck", max_files=1)
    cols = ["order_id", "outcome", "name", "crm_status", "total", "line_count"]
    streamed = order_sync_state(store)
    batch_store = Store(spark, run_dir(spark, "test_order_batch"))
    batch = sync_orders(t, batch_store).select(*cols)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    # A rerun of the batch sync only retries the held orders.
    rerun = sync_orders(t, batch_store).collect()
    assert {r["outcome"] for r in rerun} <= {"held"}
    assert len(rerun) == batch.filter(F.col("outcome") == "held").count()


def test_streams_read_a_table_that_is_a_folder(spark, sf01, tmp_path):
    from parkflow.plans.events import latch_case_sla_job, stock_outbox_job

    spark.read.parquet(f"{sf01}/change_event.parquet").repartition(3).write.parquet(f"{tmp_path}/change_event.parquet")
    for job in (stock_outbox_job, latch_case_sla_job):
        one, several = (sorted(map(repr, job(spark, base).collect())) for base in (sf01, str(tmp_path)))
        assert one and one == several
