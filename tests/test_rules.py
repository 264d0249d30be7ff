"""Hand-worked cases for the sync, rollup, reconciliation and event rules.

All rows here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parkflow.functions.columns import age_years, stable_guid
from parkflow.operators import changes as ch
from parkflow.operators import events as ev
from parkflow.operators.audit import flatten_audit
from parkflow.operators.conform import conform_order_lines
from parkflow.operators.merge import upsert
from parkflow.operators.reconcile import reconcile_multiset, reconcile_pairs
from parkflow.operators.records import record_history
from parkflow.sources.tables import SCHEMAS

TS = dt.datetime(2024, 1, 1, 12, 0)


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def log_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["change_log"])


def test_pending_entries_collapse_per_key_and_skip_non_pending(spark):
    log = log_rows(spark, [
        (1, "Order", 5, "Added", 3, None), (2, "ORDER", 5, "Updated", 4, None),
        (3, "Order", 6, "Updated", 3, TS), (4, "Order", 7, "Deleted", 3, None),
        (5, "Order", 8, "Updated", 0, None), (6, "Order", 9, "Updated", None, None),
    ])
    keys = ch.pending_keys(ch.pending_entries(log, "order")).collect()
    assert [(r["source_id"], r["pending_entries"], r["first_log_id"], r["last_log_id"]) for r in keys] == [(5, 2, 1, 2)]


def test_upsert_unset_keeps_and_cleared_replaces(spark):
    target = spark.createDataFrame([(1, Decimal("10.0000"), Decimal("10.0000"))],
                                   "source_id bigint, total decimal(18,4), price decimal(18,4)")
    patch = spark.createDataFrame([(1, None, None, True), (2, Decimal("5.0000"), None, False)],
                                  "source_id bigint, total decimal(18,4), price decimal(18,4), cleared boolean")
    # An order patch leaves a zero total unset; a product patch clears its missing price.
    orders = upsert(target.select("source_id", "total"), patch.select("source_id", "total"),
                    "source_id", ["total"]).orderBy("source_id").collect()
    assert [r["total"] for r in orders] == [Decimal("10.0000"), Decimal("5.0000")]
    products = upsert(target.select("source_id", "price"), patch.select("source_id", "price", "cleared"),
                      "source_id", ["price"], clear_flag="cleared").orderBy("source_id").collect()
    assert products[0]["price"] is None
    again = upsert(spark.createDataFrame(orders), patch.select("source_id", "total"), "source_id", ["total"])
    assert sorted(again.collect()) == sorted(orders)


def test_line_price_restore_and_reject(spark):
    cols = SCHEMAS["order_line"]
    m = Decimal
    lines = spark.createDataFrame([
        (1, 1, 1, 2, m("9"), m("9"), m("18"), m("18"), m("2"), m("2"), "", None),
        (2, 1, 1, 0, m("9"), m("9"), m("18"), m("18"), m("2"), m("2"), "", None),
        (2, 1, 1, 0, m("9"), m("9"), m("18"), m("18"), m("2"), m("2"), "", None),
    ], cols)
    out = {r["line_id"]: r for r in conform_order_lines(lines).collect()}
    assert len(out) == 2
    assert out[1]["unit_incl_tax"] == m("10.0000") and out[1]["total_incl_tax"] == m("20.0000")
    assert out[2]["status"] == "rejected" and out[2]["reason"] == "no quantity"
    assert out[2]["unit_incl_tax"] is None


def line_frame(spark, rows):
    return spark.createDataFrame(
        rows, "order_id bigint, line_id bigint, product_name string, family_name string, quantity int")


def pairs(spark, rows):
    return spark.createDataFrame(rows, "product_id bigint, tag_id bigint")


def test_reconcile_pairs_and_empty_source(spark):
    out = {(r["tag_id"], r["action"]) for r in
           reconcile_pairs(pairs(spark, [(1, 1), (1, 2)]), pairs(spark, [(1, 2), (1, 3)]),
                           ["product_id", "tag_id"]).collect()}
    assert out == {(1, "add"), (2, "keep"), (3, "remove")}
    empty = reconcile_pairs(pairs(spark, []), pairs(spark, [(1, 2)]), ["product_id", "tag_id"]).collect()
    assert [r["action"] for r in empty] == ["keep"]
    multi = reconcile_multiset(pairs(spark, []), pairs(spark, [(1, 2), (1, 2)]),
                               ["product_id", "tag_id"]).first()
    assert multi["to_remove"] == 2


def test_stable_guid_and_age(spark):
    row = spark.range(1).select(stable_guid(F.lit("1")).alias("a"), stable_guid(F.lit("Base1")).alias("b"),
                                age_years(F.lit(dt.date(2000, 3, 1)), F.lit(dt.date(2024, 2, 29))).alias("age")).first()
    assert row["a"] == "3842cac4-b9a0-8223-0dcc-509a6f75849b"
    assert row["b"] == "decdc139-0d2a-ce65-432a-0a42359a937f"
    assert row["age"] == 23


def test_audit_mask_tokens(spark):
    audit = spark.createDataFrame(
        [("g1", "contact", "o1", 2, "u", TS, ",3,x,7,3,", {"a": "1'2", "b": None}, {"a": "line\nbreak"}),
         ("g2", "contact", "o1", 2, "u", TS, "7", {}, {}),
         ("g3", "systemuser", "o1", 2, "u", TS, ",3,", {}, {}),
         ("g4", "contact", "o1", 2, "u", TS, None, {}, {})], SCHEMAS["audit_entry"])
    columns = spark.createDataFrame([("contact", 3, "a", "A", "string"), ("contact", 3, "a", "A", "string")],
                                    SCHEMAS["audit_column"])
    out = sorted((r["audit_guid"], r["column_number"], r["attribute"], r["old_value"], r["new_value"])
                 for r in flatten_audit(audit, columns).collect())
    assert out == [("g1", 3, "a", "1'2", "line\nbreak"), ("g1", 7, None, None, None), ("g2", 7, None, None, None)]


def event_rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["change_event"])


def test_stock_delta_only_from_crm(spark):
    before = {"quantity": "10", "active": "true", "shop_id": "5"}
    events = event_rows(spark, [
        (1, "event_stock", 7, 2, TS, "update", ["quantity"], before, {**before, "quantity": "7", "origin": "crm"}),
        (1, "event_stock", 7, 2, TS, "update", ["quantity"], before, {**before, "quantity": "7", "origin": "crm"}),
        (2, "event_stock", 7, 3, TS, "update", ["quantity"], before, {**before, "quantity": "7", "origin": "shop"}),
    ])
    out = ev.stock_outbox(events).collect()
    assert [(r["event_id"], r["message"], r["delta"]) for r in out] == [(1, "adjust", -3)]


def test_case_latch(spark):
    def image(kind, origin):
        flags = {k: "false" for k in ("enquiry", "complaint", "compliment", "suggestion")}
        if kind:
            flags[kind] = "true"
        return {**flags, "origin_code": origin}
    events = event_rows(spark, [
        (1, "service_case", 9, 1, TS, "create", ["complaint"], None, image("complaint", "4")),
        (2, "service_case", 9, 2, TS, "update", ["enquiry"], None, image("enquiry", "2")),
        (3, "service_case", 9, 3, TS, "update", ["origin_code"], None, image("enquiry", "1")),
    ])
    r = ev.latch_case_sla(events).first()
    assert (r["case_type"], r["origin"], r["sla_start"]) == ("Complaint", 2, TS)


def test_signed_column_numbers_are_kept(spark):
    from parkflow.operators.audit import mask_numbers

    df = spark.createDataFrame([(",3, -1 ,x,3,99999999999,1.5,",)], "mask string")
    assert df.select(mask_numbers(F.col("mask"))).first()[0] == [3, -1]


def test_report_text_survives_a_csv_reader(spark):
    import csv

    from parkflow.sources.sinks import CSV_OPTIONS

    df = spark.createDataFrame([('  a "b", c ', "d")], "x string, y string")
    assert next(csv.reader([df.select(F.to_csv(F.struct("x", "y"), CSV_OPTIONS)).first()[0]])) == ['  a "b", c ', "d"]


def test_record_history_shuffles_once_and_counts_redeliveries_once(spark):
    def at(minute):
        return dt.datetime(2024, 1, 1, 12, minute)

    update = (2, "contact", 7, 2, at(1), "update", ["name"], {"name": "Ann", "city": None}, {"name": "ann", "phone": ""})
    events = spark.createDataFrame([
        (1, "contact", 7, 1, at(5), "create", [], None, {"name": "Ann"}), update, update,
        (3, "contact", 7, 3, at(9), "delete", [], {"name": "ann"}, None),
        (4, "stock", 7, 1, at(2), "create", [], None, None), (5, "stock", None, 1, at(3), "create", [], {}, {}),
        (6, "stock", None, 1, at(4), "update", ["a"], {"a": "1"}, {"a": "1"}),
    ], SCHEMAS["change_event"])
    out = record_history(events)
    assert shuffles(out) == 1
    assert [tuple(r)[5:] for r in out.orderBy("event_id").collect()] == [
        (at(5), at(5), False, ["name"]), (at(5), at(9), False, ["name", "phone"]), (at(9), None, False, ["name"]),
        (at(2), None, True, []), (at(3), at(4), False, []), (at(4), None, True, [])]
