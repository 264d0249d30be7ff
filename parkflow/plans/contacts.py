"""Contacts that syncs create for emails without a customer, each once over all runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.functions.columns import clean_email, stable_guid
from parkflow.sources.store import Commit, Store

# Emails have no order in time, so their rows are dealt to a fixed number of slots.
SLOTS = 64

NEW_CONTACT_SCHEMA = T.StructType([T.StructField("slot", T.LongType()), T.StructField("email", T.StringType()),
                                   T.StructField("contact_id", T.StringType())])


def email_slot():
    return F.pmod(F.xxhash64("email"), F.lit(SLOTS)).cast("bigint").alias("slot")


def resolve_emails(emails: DataFrame, customers: DataFrame, store: Store) -> DataFrame:
    """``email, customer_id, contact_id, created`` of clean ``emails``, one row each.

    The contact is the customer with the least id that has the email, else one created earlier, else a new one
    (``created``). Customers with other emails are left out before anything is grouped.
    """
    wanted = emails.select("email").filter(F.col("email").isNotNull()).distinct()
    held = (customers.select("id", clean_email("email").alias("email")).join(wanted, "email", "left_semi")
            .groupBy("email").agg(F.min("id").alias("customer_id")))
    known = store.current_bucketed("new_contact", NEW_CONTACT_SCHEMA).select("email", F.col("contact_id").alias("known_id"))
    own = stable_guid(F.concat(F.lit("Contact"), F.col("customer_id").cast("string")))
    new = stable_guid(F.concat(F.lit("Contact:"), F.col("email")))
    return wanted.join(held, "email", "left").join(known, "email", "left").select(
        "email", "customer_id", F.coalesce(own, "known_id", new).alias("contact_id"),
        (F.col("customer_id").isNull() & F.col("known_id").isNull()).alias("created"))


def add_contacts(commit: Commit, created: DataFrame) -> None:
    """Add the contacts (``email, contact_id``) to those created by earlier runs."""
    commit.merge("new_contact", created.select(email_slot(), "email", "contact_id"), "slot", NEW_CONTACT_SCHEMA,
                 lambda old, new: old.unionByName(new).dropDuplicates(["email"]), width=1)
