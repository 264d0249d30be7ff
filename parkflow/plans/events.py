"""Batch jobs over the CRM change-event table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.functions.columns import stable_guid
from parkflow.operators import events as ev
from parkflow.operators import records
from parkflow.operators.merge import upsert
from parkflow.session import run_dir
from parkflow.sources.store import Store
from parkflow.sources.tables import Tables, table_pattern
from parkflow.streaming import consent
from parkflow.streaming import events as stream_events

STOCK_MESSAGE_COLUMNS = ["event_id", "message", "key", "shop_id", "delta", "active"]
STOCK_MESSAGE_SCHEMA = ("event_id bigint, message string, key bigint, shop_id bigint, "
                        "delta bigint, active boolean")


def case_links(cases: DataFrame) -> DataFrame:
    """Email-to-case links; the case id is derived from the email key, so reruns agree."""
    return cases.select("email_key",
                        stable_guid(F.concat(F.lit("Case:"), F.col("email_key").cast("string"))).alias("case_id"))


def _events(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).change_event


def outbound_filter_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.outbound_filter(_events(spark, base))


def contact_outbox_job(spark: SparkSession, base: str) -> DataFrame:
    out = ev.contact_outbox(_events(spark, base))
    store = Store(spark, run_dir(spark, "contact_outbox"))
    store.append("contact_outbox", out)
    return store.read("contact_outbox", out.schema)


def product_outbox_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.product_outbox(_events(spark, base))


def stock_outbox_job(spark: SparkSession, base: str) -> DataFrame:
    """The stock outbox built by the streaming job over the change-event table."""
    root = run_dir(spark, "stock_outbox")
    return stream_events.run_stock_outbox(spark, table_pattern(base, "change_event"), Store(spark, root), f"{root}/checkpoint")


def message_payloads_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.message_payloads(ev.stock_outbox(_events(spark, base)), STOCK_MESSAGE_COLUMNS)


def blackout_outbox_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.blackout_outbox(_events(spark, base))


def price_calendar_outbox_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.price_calendar_outbox(_events(spark, base))


def subscription_outbox_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.subscription_outbox(_events(spark, base))


def route_cases_job(spark: SparkSession, base: str) -> DataFrame:
    """Cases opened by the streaming job over the change-event table, each linked to its email."""
    store = Store(spark, run_dir(spark, "route_cases"))
    cases = stream_events.run_case_routing(spark, table_pattern(base, "change_event"), Tables(spark, base).shop_customer, store, store.path("checkpoint"))
    store.append("email_case_link", case_links(cases))
    return cases.drop("contact_id")


def consent_history_job(spark: SparkSession, base: str) -> DataFrame:
    store = Store(spark, run_dir(spark, "consent_history"))
    return consent.run_consent(spark, table_pattern(base, "list_page"), store, store.path("checkpoint"))


def latch_case_sla_job(spark: SparkSession, base: str) -> DataFrame:
    """The case latch kept by the streaming job over the change-event table."""
    root = run_dir(spark, "latch_case_sla")
    return stream_events.run_case_latch(spark, table_pattern(base, "change_event"), Store(spark, root), f"{root}/checkpoint")


def case_type_labels_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.case_type_labels(_events(spark, base))


def knowledge_articles_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.knowledge_articles(_events(spark, base))


def check_contacts_job(spark: SparkSession, base: str) -> DataFrame:
    return ev.check_contacts(_events(spark, base))


def check_date_ranges_job(spark: SparkSession, base: str, as_of: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    return ev.check_date_ranges(_events(spark, base), as_of)


def record_history_job(spark: SparkSession, base: str) -> DataFrame:
    return records.record_history(_events(spark, base))


def publish_products_job(spark: SparkSession, base: str) -> DataFrame:
    return records.publish_products(_events(spark, base), Tables(spark, base).crm_event)


def blackout_calendar_outbox_job(spark: SparkSession, base: str) -> DataFrame:
    out = records.blackout_calendar_outbox(Tables(spark, base).crm_event)
    store = Store(spark, run_dir(spark, "blackout_calendar_outbox"))
    store.append("blackout_calendar_outbox", out)
    return store.read("blackout_calendar_outbox", out.schema)


def link_case_senders(cases: DataFrame, customers: DataFrame, store: Store) -> DataFrame:
    """Link each case to its sender's contact and store each new contact once."""
    stored = store.read("sender_contact", "contact_id string, email string")
    linked = store.fixed("case_sender", records.case_senders(cases, customers, stored))
    store.append("sender_contact", linked.filter("created").select("contact_id", "email").distinct())
    customer = linked.select("email_key", "contact_id")
    store.merge_bucketed("case_customer", customer, "email_key", customer.schema, lambda old, new: upsert(old, new, "email_key", ["contact_id"]))
    return linked


def case_senders_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return link_case_senders(ev.route_cases(t.change_event), t.shop_customer, Store(spark, run_dir(spark, "case_senders")))
