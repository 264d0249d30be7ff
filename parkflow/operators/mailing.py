"""Mailing-list members: reading exported pages and applying their status to the CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parkflow.functions.columns import blank_as_null, clean_email, stable_guid
from parkflow.operators.profiles import contacts

PAGE_SCHEMA = T.StructType([
    T.StructField("total_items", T.LongType()),
    T.StructField("members", T.ArrayType(T.StructType([
        T.StructField("email_address", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_changed", T.StringType()),
        T.StructField("merge_fields", T.MapType(T.StringType(), T.StringType())),
    ]))),
])


def read_list_members(spark: SparkSession, path: str) -> DataFrame:
    """One row per member of JSON-lines list pages: email, status, last change and merge fields."""
    pages = spark.read.schema(PAGE_SCHEMA).json(path)
    return (pages.select(F.explode("members").alias("m"))
            .select(clean_email("m.email_address").alias("email"), F.trim("m.status").alias("status"),
                    F.col("m.last_changed").try_cast("timestamp").alias("last_changed"),
                    F.col("m.merge_fields").alias("merge_fields"))
            .filter(F.col("email").isNotNull()))


def latest_members(members: DataFrame) -> DataFrame:
    """The latest record of each member email (by last change, then status text)."""
    return (members.groupBy("email")
            .agg(F.max_by(F.struct("status", "merge_fields"),
                          F.struct(F.col("last_changed"), F.col("status"))).alias("m"))
            .select("email", "m.status", "m.merge_fields"))


def apply_list_status(members: DataFrame, subscriptions: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set every subscription of a member's email to ``status == 'subscribed'``.

    Returns ``(subscriptions, new_contacts)``: all subscriptions with ``active``
    updated where their email is a member, and one new contact per member email
    that no shop customer has. First and last names come from the merge fields
    ``FNAME`` and ``LNAME`` and are never swapped.
    """
    latest = latest_members(members).select(
        "email", (F.col("status") == "subscribed").alias("_subscribed"), "merge_fields")
    subs = subscriptions.withColumn("_email", clean_email("email"))
    updated = (subs.join(latest.select(F.col("email").alias("_email"), "_subscribed"), "_email", "left")
               .withColumn("active", F.coalesce(F.col("_subscribed"), F.col("active")))
               .withColumn("status_source", F.when(F.col("_subscribed").isNotNull(), F.lit("list"))
                           .otherwise(F.lit("shop")))
               .drop("_email", "_subscribed"))
    known = contacts(customers).select("email")
    new_contacts = (latest.join(known, "email", "left_anti").select(
        stable_guid(F.concat(F.lit("Contact:"), F.col("email"))).alias("contact_id"), "email",
        blank_as_null(F.col("merge_fields")["FNAME"]).alias("first_name"),
        blank_as_null(F.col("merge_fields")["LNAME"]).alias("last_name"),
        F.col("_subscribed").alias("subscribed")))
    return updated, new_contacts


def apply_contact_consent(members: DataFrame, customers: DataFrame) -> DataFrame:
    """Contact-level consent: status and names on the first (least id) synced contact with the email.

    A synced contact has an account number; members matching none become new
    contacts (``created`` true) with an id derived from the email.
    """
    latest = latest_members(members)
    synced = (customers.filter(blank_as_null("account_number").isNotNull())
              .select(F.col("id").alias("customer_id"), clean_email("email").alias("email"))
              .filter(F.col("email").isNotNull())
              .groupBy("email").agg(F.min("customer_id").alias("customer_id")))
    joined = latest.join(synced, "email", "left")
    return joined.select(
        "email", "customer_id",
        F.coalesce(stable_guid(F.concat(F.lit("Contact"), F.col("customer_id").cast("string"))),
                   stable_guid(F.concat(F.lit("Contact:"), F.col("email")))).alias("contact_id"),
        (F.col("status") == "subscribed").alias("subscribed"),
        blank_as_null(F.col("merge_fields")["FNAME"]).alias("first_name"),
        blank_as_null(F.col("merge_fields")["LNAME"]).alias("last_name"),
        F.col("customer_id").isNull().alias("created"))


def deactivate_listed(stock: DataFrame, keys: DataFrame, key: str = "stock_id") -> DataFrame:
    """Stock rows with ``active`` false for the listed keys; other rows unchanged, none created."""
    listed = keys.select(F.col("key").alias(key), F.lit(True).alias("_listed")).distinct()
    return (stock.join(listed, key, "left")
            .withColumn("active", F.when(F.col("_listed"), F.lit(False)).otherwise(F.col("active")))
            .drop("_listed"))
