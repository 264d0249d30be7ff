"""Newsletter sync: sign-ups with pending changes, and what their emails are subscribed to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.functions.columns import blank_as_null
from parkflow.operators.conform import conform_subscriptions
from parkflow.operators.merge import upsert
from parkflow.operators.subscriptions import category_lists, discover_categories
from parkflow.plans.contacts import add_contacts, email_slot, resolve_emails
from parkflow.plans.entities import KNOWN_CATEGORIES, campaign_purchases
from parkflow.plans.sync import AS_OF, append_acknowledged, read_pending
from parkflow.session import run_dir
from parkflow.sources.store import Store
from parkflow.sources.tables import Tables

CATEGORY_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("code_key", "code", "description")])

# What the CRM holds per email, besides the sign-ups themselves.
PROFILE_SCHEMA = T.StructType([T.StructField("slot", T.LongType()), T.StructField("email", T.StringType()), T.StructField("categories", T.StringType()),
                               T.StructField("purchase_date", T.DateType()), T.StructField("visit_date", T.DateType())])
SIGN_UP_COLUMNS = ["name", "email", "active", "first_name", "last_name", "category", "created_on", "contact_id", "state"]


def email_profiles(t: Tables, emails: DataFrame) -> DataFrame:
    """Categories and latest campaign purchase of each clean email; the rows of other emails are left out first."""
    latest = (campaign_purchases(t, emails=emails).groupBy("email")
              .agg(F.max_by(F.struct("purchase_date", "visit_date"), "order_id").alias("latest")).select("email", "latest.*"))
    return emails.join(category_lists(t.subscription, emails), "email", "left").join(latest, "email", "left")


def sync_subscriptions(t: Tables, store: Store, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Write newsletter sign-ups with pending changes; returns one row per sign-up.

    Each is linked to its contact, created once where none has the email. Categories and campaign dates are worked out
    again only for emails with a change. A sign-up without email is rejected, logged and stays pending. All tables change
    in one commit; after it the entries are acknowledged.
    """
    entries = read_pending(store, t.change_log, "newslettersubscription")
    rows = t.subscription.join(entries.select(F.col("entity_id").alias("id")).distinct(), "id", "left_semi")
    pending = store.fixed("pending_sign_ups", conform_subscriptions(rows))
    emails = pending.select("email").filter(F.col("email").isNotNull()).distinct()
    people = resolve_emails(emails, t.shop_customer, store).select("email", "contact_id", "created")
    people = store.fixed("sign_up_emails", people.join(email_profiles(t, emails), "email"))
    written = pending.filter("status = 'ok'").join(people, "email")

    codes = written.select(F.lower("category").alias("code_key")).distinct()
    known = store.read("category", CATEGORY_SCHEMA)
    unseen = t.subscription.withColumn("code_key", F.lower(blank_as_null("category"))).join(codes, "code_key", "left_semi")
    categories = store.fixed("new_categories", discover_categories(unseen, KNOWN_CATEGORIES).join(known, "code_key", "left_anti"))

    sign_ups = written.withColumn("state", F.lit(0)).select("source_id", *SIGN_UP_COLUMNS)
    with store.commit() as commit:
        add_contacts(commit, people.filter("created").select("email", "contact_id"))
        commit.merge("subscription", sign_ups, "source_id", sign_ups.schema,
                     lambda old, patch: upsert(old, patch, "source_id", SIGN_UP_COLUMNS, replace=("active", "category")))
        commit.merge("email_profile", people.select(email_slot(), *PROFILE_SCHEMA.fieldNames()[1:]), "slot", PROFILE_SCHEMA,
                     lambda old, new: old.join(new, "email", "left_anti").unionByName(new), width=1)
    store.append("category", categories)

    now = F.lit(as_of).cast("timestamp")
    store.append("error_log", pending.filter("status != 'ok'").select(now.alias("created_on"), F.lit("subscription").alias("target_table"),
                                                                   F.col("source_id").alias("entity_id"), F.lit("error").alias("kind"), F.lit("email required").alias("message")))
    append_acknowledged(store, entries.join(written.select(F.col("source_id").alias("entity_id")), "entity_id", "left_semi")
                        .select(F.col("id").alias("log_id"), F.lit("subscription").alias("table"), now.alias("acknowledged_on")))
    return pending.join(people, "email", "left").select(
        F.col("source_id").alias("subscription_id"), F.when(F.col("status") == "ok", "written").otherwise("rejected").alias("outcome"),
        "email", F.col("active").alias("subscribed"), "contact_id", "created", "categories", "purchase_date", "visit_date")


def sync_subscriptions_job(spark: SparkSession, base: str) -> DataFrame:
    return sync_subscriptions(Tables(spark, base), Store(spark, run_dir(spark, "sync_subscriptions")))
