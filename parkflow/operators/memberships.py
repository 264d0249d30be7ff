"""Membership passes, their co-members and bookings, mapped to CRM records.

A pass names its member by email and its buyer by shop customer id. The member
is the first contact with that email, or a new contact when there is none; the
buyer must be an existing contact. Both matches are equi-joins, so matching "by
email or id" never becomes a nested-loop join on an OR condition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions.columns import age_years, blank_as_null, clean_email, convert_zone, map_codes, stable_guid

# Co-member gender as the shop stores it ("0", "1") to the CRM gender code.
CO_MEMBER_GENDER_CODES = {"0": 1, "1": 2}


def resolve_pass_holders(passes: DataFrame, contacts: DataFrame) -> DataFrame:
    """Member and buyer contact of each pass.

    ``passes``: ``id, email, customer_id``; ``contacts``: ``customer_id,
    contact_id, email`` (clean emails). The member is the least-id contact with
    the pass email, else a new contact ``stable_guid('Contact:' + email)``; a pass
    without email takes its buyer as member. The buyer is the contact of the shop
    customer id, null when that customer is not a contact.
    """
    by_email = contacts.groupBy("email").agg(F.min_by("contact_id", "customer_id").alias("_by_email"))
    by_id = contacts.select("customer_id", F.col("contact_id").alias("buyer_contact_id"))
    p = passes.select(F.col("id").alias("pass_id"), clean_email("email").alias("email"), "customer_id")
    joined = p.join(by_email, "email", "left").join(by_id, "customer_id", "left")
    has_email = F.col("email").isNotNull()
    new_contact = stable_guid(F.concat(F.lit("Contact:"), F.col("email")))
    member = F.when(has_email, F.coalesce("_by_email", new_contact)).otherwise(F.col("buyer_contact_id"))
    return joined.select("pass_id", "email", "customer_id", member.alias("member_contact_id"),
                         (has_email & F.col("_by_email").isNull()).alias("member_created"),
                         "buyer_contact_id")


def conform_passes(passes: DataFrame, holders: DataFrame, zone: str) -> DataFrame:
    """Passes as CRM membership records with an ``outcome`` and a ``reason``.

    Validity times are stored in UTC by the shop and shown in ``zone``'s wall clock
    by the CRM. A pass needs a positive id and a member; a buyer id that is not a
    contact is an error rather than a silent success.
    """
    reason = (F.when(F.coalesce(F.col("id"), F.lit(0)) <= 0, F.lit("no id"))
              .when(F.col("member_contact_id").isNull(), F.lit("no member"))
              .when((F.coalesce(F.col("customer_id"), F.lit(0)) > 0) & F.col("buyer_contact_id").isNull(),
                    F.lit("buyer not in target")))
    joined = passes.join(holders.drop("email", "customer_id").withColumnRenamed("pass_id", "id"), "id", "left")
    return joined.select(
        F.col("id").alias("source_id"), blank_as_null("pass_no").alias("name"),
        "member_contact_id", "member_created", "buyer_contact_id",
        blank_as_null("first_name").alias("first_name"), blank_as_null("last_name").alias("last_name"),
        convert_zone("valid_from", zone).alias("valid_from"),
        convert_zone("valid_until", zone).alias("valid_until"),
        F.coalesce(F.col("parking"), F.lit(False)).alias("parking"),
        F.when(reason.isNull(), F.lit("written")).otherwise(F.lit("rejected")).alias("outcome"),
        reason.alias("reason"))


def conform_co_members(co_members: DataFrame, as_of: dt.date) -> DataFrame:
    """Co-members with age (year-1 calendar rule) and gender code; a pass id is required."""
    birth = F.to_date("birth_date")
    reason = F.when(F.coalesce(F.col("pass_id"), F.lit(0)) <= 0, F.lit("no pass"))
    return co_members.filter(F.col("id") > 0).select(
        F.col("id").alias("source_id"), F.nullif(F.col("pass_id"), F.lit(0)).alias("pass_id"),
        blank_as_null("first_name").alias("first_name"), blank_as_null("last_name").alias("last_name"),
        clean_email("email").alias("email"), birth.alias("birth_date"),
        age_years(birth, F.lit(as_of)).cast("int").alias("age"),
        map_codes(F.trim("gender"), CO_MEMBER_GENDER_CODES).cast("int").alias("gender_code"),
        F.when(reason.isNull(), F.lit("ready")).otherwise(F.lit("rejected")).alias("outcome"),
        reason.alias("reason"))


def conform_bookings(bookings: DataFrame) -> DataFrame:
    """Member bookings: visit date, time slot, adult and child counts, deleted and redeemed.

    The deleted and redeemed flags are copied as they are; null stays unset.
    """
    return bookings.filter(F.col("id") > 0).select(
        F.col("id").alias("source_id"), F.nullif(F.col("customer_id"), F.lit(0)).alias("customer_id"),
        F.nullif(F.col("product_id"), F.lit(0)).alias("product_id"),
        F.to_date("visit_date").alias("visit_date"), blank_as_null("timing").alias("timing"),
        F.col("adults").cast("int").alias("adults"), F.col("children").cast("int").alias("children"),
        "deleted", "redeemed")
