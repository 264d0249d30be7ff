"""Hand-worked cases for payments, discounts, memberships, staff, code lists and replies.

All rows here are made up for the test.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from parkflow.functions.columns import stable_guid
from parkflow.operators.code_lists import reconcile_code_lists
from parkflow.operators.master_data import conform_discount_usage, conform_discounts, conform_payments
from parkflow.operators.memberships import conform_co_members, conform_passes, resolve_pass_holders
from parkflow.operators.replies import REPLY_LIMIT, apply_responses, exchange_log
from parkflow.operators.service import member_orders, order_notes_of_changed, refund_customers, value_freebies
from parkflow.operators.staff import merge_staff_snapshot
from parkflow.sources.tables import SCHEMAS

TS = dt.datetime(2024, 3, 1, 12, 0)
M = Decimal


def test_payment_status_amount_and_empty_text(spark):
    pays = spark.createDataFrame(
        [(1, 1, 30, M("12.5"), None, " ref ", TS), (2, 2, 50, M("0"), "card", None, TS),
         (0, 3, 30, M("1"), "x", "y", TS)],
        "id bigint, order_id bigint, status int, amount decimal(18,4), mode string, reference string, paid_on timestamp")
    rows = {r["source_id"]: r for r in conform_payments(pays).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1]["status"], rows[1]["amount"], rows[1]["mode"], rows[1]["reference"]) == (30, M("12.5"), "", "ref")
    assert (rows[2]["status"], rows[2]["amount"], rows[2]["mode"], rows[2]["reference"]) == (None, None, "card", "")


def test_discount_zeros_unset_and_sentinel_dates(spark):
    rows = spark.createDataFrame(
        [(1, " Ten ", M("10"), M("0"), M("0"), TS, dt.datetime(1900, 1, 1), "  "),
         (2, "Five off", M("0"), M("5"), M("20"), dt.datetime(1900, 1, 1), TS, "SAVE2")],
        "id bigint, name string, percentage decimal(18,4), amount decimal(18,4), max_amount decimal(18,4), "
        "starts timestamp, ends timestamp, coupon string")
    out = {r["source_id"]: r for r in conform_discounts(rows).collect()}
    assert (out[1]["name"], out[1]["percentage"], out[1]["uses_percentage"], out[1]["amount"],
            out[1]["ends"], out[1]["coupon"], out[1]["requires_coupon"]) == ("Ten", M("10"), True, None, None, None, False)
    assert (out[2]["percentage"], out[2]["amount"], out[2]["max_amount"], out[2]["starts"], out[2]["coupon"]) == (
        None, M("5"), M("20"), None, "SAVE2")
    usage = spark.createDataFrame([(1, 3, 7, TS), (1, 3, 7, TS), (2, 0, 8, TS), (3, 4, None, TS)],
                                  "id bigint, discount_id bigint, order_id bigint, created_on timestamp")
    got = sorted((r["source_id"], r["status"], r["reason"]) for r in conform_discount_usage(usage).collect())
    assert got == [(1, "ok", None), (2, "rejected", "no discount"), (3, "rejected", "no order")]


def test_freebie_value_without_product_price_or_quantity(spark):
    free = spark.createDataFrame([(1, 10, 2), (2, 11, 3), (3, 99, 1), (4, 10, None)],
                                 "id bigint, product_id bigint, quantity int")
    prices = spark.createDataFrame([(10, M("4.5")), (11, None)], "product_id bigint, price decimal(18,4)")
    got = {r["freebie_id"]: r["value"] for r in value_freebies(free, prices).collect()}
    assert got == {1: M("9.0000"), 2: M("0.0000"), 3: M("0.0000"), 4: M("0.0000")}


def test_refund_case_and_name_null_when_missing(spark):
    refunds = spark.createDataFrame([(1, 100, M("5")), (2, 101, M("6")), (3, 102, M("7"))],
                                    "id bigint, case_id bigint, amount decimal(18,4)")
    cases = spark.createDataFrame([(100, 7), (101, None)], "case_id bigint, customer_id bigint")
    attrs = spark.createDataFrame([(1, 7, "Customer", "FirstName", " Ana "), (2, 7, "Customer", "LastName", "Ruiz")],
                                  SCHEMAS["customer_attribute"])
    got = {r["refund_id"]: (r["case_id"], r["customer_id"], r["customer_name"])
           for r in refund_customers(refunds, cases, attrs).collect()}
    assert got == {1: (100, 7, "Ana Ruiz"), 2: (101, None, None), 3: (None, None, None)}


def test_member_orders_match_email_ignoring_case_and_spaces(spark):
    passes = spark.createDataFrame([(1, " A@X.org"), (2, None), (3, "b@x.org")], "id bigint, email string")
    customers = spark.createDataFrame(
        [(5, "u", "a@x.org ", None, True, False, 1, 0, 0, TS), (6, "v", "A@x.org", None, True, False, 1, 0, 0, TS)],
        SCHEMAS["shop_customer"])
    orders = spark.createDataFrame(
        [(50, 1, 5, 0, 0, 30, 30, 0, M(0), M(0), M("10"), M(0), None, TS),
         (51, 1, 6, 0, 0, 30, 30, 0, M(0), M(0), M("11"), M(0), None, TS),
         (52, 1, 0, 0, 0, 30, 30, 0, M(0), M(0), M("12"), M(0), None, TS)], SCHEMAS["shop_order"])
    got = sorted((r["pass_id"], r["order_id"]) for r in member_orders(passes, customers, orders).collect())
    assert got == [(1, 50), (1, 51)]


def test_notes_only_of_pending_orders_with_an_email(spark):
    notes = spark.createDataFrame([(1, 10, "slot 9:00", True, TS), (1, 10, "slot 9:00", True, TS),
                                   (2, 11, "note", False, TS), (3, 12, "  ", True, TS)],
                                  "id bigint, order_id bigint, note string, display_to_customer boolean, created_on timestamp")
    orders = spark.createDataFrame(
        [(10, 1, 5, 0, 0, 30, 30, 0, M(0), M(0), M(1), M(0), None, TS),
         (11, 1, 6, 0, 0, 30, 30, 0, M(0), M(0), M(1), M(0), None, TS),
         (12, 1, 5, 0, 0, 30, 30, 0, M(0), M(0), M(1), M(0), None, TS)], SCHEMAS["shop_order"])
    customers = spark.createDataFrame(
        [(5, "u", "a@x.org", None, True, False, 1, 0, 0, TS), (6, "v", " ", None, True, False, 1, 0, 0, TS)],
        SCHEMAS["shop_customer"])
    log = spark.createDataFrame([(1, "Order", 10, "Updated", 3, None), (2, "order", 11, "Added", 3, None),
                                 (3, "Order", 12, "Updated", 3, None)], SCHEMAS["change_log"])
    got = [(r["note_id"], r["text"]) for r in order_notes_of_changed(notes, orders, customers, log).collect()]
    assert got == [(1, "slot 9:00")]


def test_pass_holder_by_email_or_created_and_buyer_by_id(spark):
    contacts = spark.createDataFrame([(7, "c7", "a@x.org"), (8, "c8", "a@x.org"), (9, "c9", "b@x.org")],
                                     "customer_id bigint, contact_id string, email string")
    passes = spark.createDataFrame(
        [(1, "A@x.org ", 9, "P1", "Ann", "Lee", TS, TS, None), (2, "new@x.org", 0, "P2", "", "", TS, TS, True),
         (3, None, 9, "P3", None, None, TS, TS, False), (4, None, 0, "P4", None, None, TS, TS, False),
         (5, "b@x.org", 42, "P5", None, None, TS, TS, False)],
        "id bigint, email string, customer_id bigint, pass_no string, first_name string, last_name string, "
        "valid_from timestamp, valid_until timestamp, parking boolean")
    holders = resolve_pass_holders(passes, contacts)
    got = {r["source_id"]: (r["member_contact_id"], r["member_created"], r["buyer_contact_id"], r["outcome"], r["reason"])
           for r in conform_passes(passes, holders, "+08:00").collect()}
    new_id = spark.range(1).select(stable_guid(F.lit("Contact:new@x.org"))).first()[0]
    assert got[1] == ("c7", False, "c9", "written", None)
    assert got[2] == (new_id, True, None, "written", None)
    assert got[3] == ("c9", False, "c9", "written", None)
    assert got[4] == (None, False, None, "rejected", "no member")
    assert got[5] == ("c9", False, None, "rejected", "buyer not in target")


def test_co_member_age_gender_and_required_pass(spark):
    rows = spark.createDataFrame([(1, 3, "Kim", "Ho", None, dt.date(2014, 3, 2), "1"),
                                  (2, 0, "Al", "Bo", "x@y.org", dt.date(2010, 1, 1), "X")],
                                 "id bigint, pass_id bigint, first_name string, last_name string, email string, "
                                 "birth_date date, gender string")
    got = {r["source_id"]: (r["pass_id"], r["age"], r["gender_code"], r["outcome"])
           for r in conform_co_members(rows, dt.date(2024, 3, 1)).collect()}
    # 3652 days lived fill exactly ten years of the year-1 calendar (two leap years),
    # so the day before the tenth birthday already counts as 10.
    assert got == {1: (3, 10, 2, "ready"), 2: (None, 14, None, "rejected")}


def test_staff_merge_actions_and_disabled_bit(spark):
    snapshot = spark.createDataFrame([("G1", "Ann", "Lee", "ann", 0), ("g2", "Bo", None, "bo", 2),
                                      ("g3", "Cy", "Ma", "cy", 6), ("g4", "Di", "Ng", "Di", None)],
                                     "guid string, first_name string, last_name string, login string, flags int")
    staff = spark.createDataFrame(
        [("g1", "Ann", "Lee", "ann", True, 0, 1, True), ("g2", "Bo", None, "bo", True, 0, 1, True),
         ("g3", "Cy", "Ma", "cy", False, 1, 2, False), ("g5", "Ed", "Ox", "ed", True, 0, 1, True)],
        "guid string, first_name string, last_name string, login string, active boolean, state int, status int, "
        "synced boolean")
    got = {r["guid"]: (r["action"], r["active"], r["state"], r["load"])
           for r in merge_staff_snapshot(snapshot, staff).collect()}
    assert got == {"g1": ("unchanged", True, 0, False), "g2": ("update", False, 1, True),
                   "g3": ("unchanged", False, 1, True), "g4": ("insert", True, 0, True),
                   "g5": ("absent", True, 0, False)}


def test_code_lists_insert_relabel_delete_and_untouched_list(spark):
    wanted = spark.createDataFrame([("type", 1, "Tour"), ("type", 2, "Walk "), ("type", 4, "New")],
                                   "list string, code bigint, label string")
    current = spark.createDataFrame([("type", 1, "Tour"), ("type", 2, "walk"), ("type", 3, "Old"),
                                     ("segment", 9, "Nine")], "list string, code bigint, label string")
    got = {(r["list"], r["code"]): r["action"] for r in reconcile_code_lists(wanted, current).collect()}
    assert got == {("type", 1): "keep", ("type", 2): "relabel", ("type", 3): "delete", ("type", 4): "insert",
                   ("segment", 9): "keep"}


def test_replies_cut_shop_id_set_and_account_kept(spark):
    target = spark.createDataFrame([(1, None, None), (2, 20, "A2"), (3, 30, ""), (4, 40, "A4")],
                                   "key bigint, shop_id bigint, account_number string")
    long_message = "x" * 5000
    replies = spark.createDataFrame(
        [(1, True, '{"id": 101, "account_number": "N1", "message": "%s"}' % long_message),
         (2, True, '{"id": 102, "account_number": "N2"}'), (3, True, '{"id": 103, "account_number": "N3"}'),
         (4, False, "error"), (9, True, '{"id": 109}')], "key bigint, ok boolean, body string")
    got = {r["key"]: r for r in apply_responses(target, replies).collect()}
    assert len(got[1]["reply"]) == REPLY_LIMIT
    assert (got[1]["shop_id"], got[1]["account_number"], got[1]["outcome"]) == (101, "N1", "updated")
    assert (got[2]["shop_id"], got[2]["account_number"]) == (102, "A2")
    assert got[3]["account_number"] == "N3"
    assert (got[4]["shop_id"], got[4]["account_number"], got[4]["outcome"]) == (40, "A4", "failed")
    assert got[9]["outcome"] == "rejected"


def test_exchange_log_types_and_missing_reply(spark):
    reqs = spark.createDataFrame([(1, "contact", "{}", TS), (2, "contact", "{}", TS), (3, "stock", "{}", TS)],
                                 "request_id bigint, api string, payload string, started_on timestamp")
    resp = spark.createDataFrame([(1, True, "ok", TS + dt.timedelta(milliseconds=20)),
                                  (2, False, "boom", TS + dt.timedelta(milliseconds=5))],
                                 "request_id bigint, ok boolean, body string, ended_on timestamp")
    got = {r["request_id"]: (r["type"], r["response"], r["exception"], r["elapsed_ms"])
           for r in exchange_log(reqs, resp).collect()}
    assert got == {1: ("information", "ok", None, 20.0), 2: ("exception", None, "boom", 5.0),
                   3: ("exception", None, "no response", None)}


def test_view_product_sets_first_condition_and_skips(spark):
    from parkflow.operators.views import view_product_sets
    views = spark.createDataFrame([
        (1, "A", '<fetch><filter><condition attribute="statecode" value="0"/>'
                 '<condition attribute="productid" operator="in"><value>{AB}</value><value>{cd}</value></condition>'
                 '<condition attribute="productid"><value>{ZZ}</value></condition></filter></fetch>'),
        (2, "B", '<fetch><condition attribute="productid" operator="eq" value="{X1}"/></fetch>'),
        (3, "C", '<fetch><condition attribute="productid"><value>{Q}</value>'),
        (4, "A", '<fetch><condition attribute="productid"><value>{Z}</value></condition></fetch>'),
        (5, "D", '<fetch><condition attribute="name" value="x"/></fetch>'),
        (6, "E", '<fetch><condition attribute="productid">{P}tail</condition></fetch>'),
        (7, "F", None)], "id bigint, name string, query_xml string")
    products = spark.createDataFrame([("ab", 7), ("X1", 8)], "product_guid string, product_id bigint")
    got = sorted((r["offering"], r["position"], r["product_guid"], r["product_id"])
                 for r in view_product_sets(views, products).collect())
    assert got == [("A", 0, "AB", 7), ("A", 1, "cd", None), ("B", 0, "X1", 8), ("E", 0, "P", None)]


def test_event_stock_details_inner_joins_and_primary_code(spark):
    from parkflow.operators.stock import event_stock_details
    stock = spark.createDataFrame([(1, 10, 5, 0, 0, True, 1), (2, 20, 5, 0, 0, True, 1), (3, 30, 5, 0, 0, True, 1)],
                                  "stock_id bigint, event_id bigint, quantity int, used int, reserved int, "
                                  "active boolean, segment bigint")
    events = spark.createDataFrame([(10, 100, 1, TS, TS), (20, 200, 1, TS, TS), (30, 100, 9, TS, TS)],
                                   "event_id bigint, event_type_id bigint, resource_id bigint, starts timestamp, "
                                   "off_sale timestamp")
    types = spark.createDataFrame([(100, "Tour"), (200, "Walk")], "event_type_id bigint, event_type string")
    codes = spark.createDataFrame([(1001, 100), (1002, 100)], "code bigint, event_type_id bigint")
    resources = spark.createDataFrame([(1, "Boat")], "resource_id bigint, resource string")
    got = sorted((r["stock_id"], r["code"], r["primary_code"])
                 for r in event_stock_details(stock, events, types, codes, resources).collect())
    assert got == [(1, 1001, False), (1, 1002, True)]


def test_dependent_codes_cascade(spark):
    from parkflow.operators.locations import check_dependent_codes
    rows = spark.createDataFrame([(1, 1, 10, 100), (2, 1, 20, 200), (3, 9, 10, 100), (4, 1, 10, 999),
                                  (5, None, 10, 100)], "line_id bigint, park bigint, area bigint, sub_area bigint")
    parks = spark.createDataFrame([(1,), (2,)], "park bigint")
    areas = spark.createDataFrame([(1, 10), (2, 20)], "park bigint, area bigint")
    subs = spark.createDataFrame([(10, 100), (20, 200)], "area bigint, sub_area bigint")
    got = {r["line_id"]: (r["park"], r["area"], r["sub_area"], r["changed"])
           for r in check_dependent_codes(rows, parks, areas, subs).collect()}
    assert got == {1: (1, 10, 100, False), 2: (1, None, None, True), 3: (None, None, None, True),
                   4: (1, 10, None, True), 5: (None, None, None, True)}


def test_group_price_items_keys_and_unset_values(spark):
    from parkflow.operators.conform import group_price_items
    rows = spark.createDataFrame([(1, 10, 2, M("5")), (2, 0, 0, M("-1")), (0, 10, 2, M("1"))],
                                 "id bigint, product_id bigint, price_group_id bigint, price decimal(18,4)")
    got = {r["source_id"]: (r["item_id"], r["product_id"], r["price_group"], r["price"])
           for r in group_price_items(rows).collect()}
    key = spark.range(1).select(stable_guid(F.lit("1"))).first()[0]
    assert got == {1: (key, 10, 2, M("5")), 2: (got[2][0], None, None, None)}
    # The key of id 1 is the MD5 of "1" laid out as a .NET GUID.
    assert key == "3842cac4-b9a0-8223-0dcc-509a6f75849b"


def test_config_lookup_first_value_or_empty(spark):
    from parkflow.operators.config import config_lookup
    config = spark.createDataFrame([(2, "G", "K", "b,c", 0), (1, "G", "K", "a", 0), (3, "G", "E", "", 0)],
                                   "id bigint, group string, key string, value string, state int")
    requests = spark.createDataFrame([("G", "K"), ("G", "E"), ("G", "X")], "group string, key string")
    got = {r["key"]: (r["value"], r["values"]) for r in config_lookup(requests, config).collect()}
    assert got == {"K": ("a", ["a"]), "E": ("", []), "X": ("", [])}


def test_report_recipients_active_split_and_resolved(spark):
    from parkflow.operators.config import report_recipients
    config = spark.createDataFrame([(1, "REPORTS", "Tour", " A@x.org,new@x.org, ", 0),
                                    (2, "REPORTS", "Boat", "a@x.org", 1),
                                    (3, "OTHER", "Tour", "a@x.org", 0)],
                                   "id bigint, group string, key string, value string, state int")
    customers = spark.createDataFrame([(5, "u", "a@x.org", None, True, False, 1, 0, 0, TS)], SCHEMAS["shop_customer"])
    got = sorted((r["report_key"], r["position"], r["email"], r["created"], r["reason"])
                 for r in report_recipients(config, customers).collect())
    assert got == [("Tour", 0, "a@x.org", False, None), ("Tour", 1, "new@x.org", True, None),
                   ("Tour", 2, None, False, "blank address")]


def test_sender_queue_later_rule_wins(spark):
    from parkflow.operators.config import sender_queues
    emails = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "email_id bigint, author string")
    members = spark.createDataFrame([("a", "GE"), ("a", "Members"), ("b", "GE")], "user string, team string")
    rules = spark.createDataFrame([(1, "GE", "Enquiry"), (2, "Members", "Membership")],
                                  "seq int, team string, queue string")
    got = {r["email_id"]: r["queue"] for r in sender_queues(emails, members, rules).collect()}
    assert got == {1: "Membership", 2: "Enquiry", 3: None}


def test_currencies_keyed_by_name_without_base(spark):
    from parkflow.operators.config import conform_currencies
    rows = spark.createDataFrame([(1, "EUR ", "eur", M("1")), (2, "EUR", "XXX", M("2")), (3, "USD", "usd", M("0")),
                                  (4, "SGD", "sgd", M("1"))], "id bigint, name string, code string, rate decimal(18,4)")
    got = {r["name"]: (r["symbol"], r["rate"], r["source_id"]) for r in conform_currencies(rows, "SGD").collect()}
    assert got == {"EUR": ("EUR", M("1"), 1), "USD": ("USD", None, 3)}


def test_subscribed_categories_in_id_order_across_parts(spark, monkeypatch):
    from parkflow.operators import subscriptions as subs
    monkeypatch.setattr(subs, "ORDERED_PART_IDS", 2)
    signups = spark.createDataFrame(
        [(i, None, None, "hot@x.org" if i != 4 else " HOT@x.org", True, 1, "web", code, None, TS)
         for i, code in [(9, "KIDS"), (1, "NEWS"), (5, "NEWS"), (4, "EVENTS"), (2, " "), (7, "news"), (3, "KIDS")]]
        + [(8, None, None, "cold@x.org", False, 1, "web", "NEWS", None, TS)],
        SCHEMAS["subscription"])
    customers = spark.createDataFrame([(1, "u", "hot@x.org", None, True, False, 1, 0, 0, TS),
                                       (2, "v", "cold@x.org", None, True, False, 1, 0, 0, TS)],
                                      SCHEMAS["shop_customer"])
    got = {r["email"]: r["categories"] for r in subs.subscribed_categories(signups, customers).collect()}
    assert got == {"hot@x.org": "NEWS,KIDS,EVENTS,NEWS,news,KIDS"}
