"""Newsletter subscriptions: categories, contacts and mailing-list member records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions.columns import blank_as_null, clean_email, stable_guid, subscriber_hash
from parkflow.operators.profiles import contacts


def discover_categories(subscriptions: DataFrame, known: Sequence[str]) -> DataFrame:
    """Category codes not yet known (ignoring case), described from their newest row."""
    known_lower = [k.lower() for k in known]
    cand = subscriptions.select(
        blank_as_null("category").alias("code"), "created_on", "id", "source", "campaign", "store_id"
    ).filter(F.col("code").isNotNull() & ~F.lower("code").isin(*known_lower))
    order = F.struct(F.col("created_on"), F.col("id"))
    description = F.concat_ws("-", F.coalesce("source", F.lit("")), F.coalesce("campaign", F.lit("")),
                              F.coalesce(F.col("store_id").cast("string"), F.lit("")))
    return (cand.groupBy(F.lower("code").alias("code_key"))
            .agg(F.max_by(F.struct(F.col("code"), description.alias("description")), order).alias("n"))
            .select("code_key", "n.code", "n.description"))


# Subscription ids per part of the ordered category list of one email.
ORDERED_PART_IDS = 100_000


def category_lists(subscriptions: DataFrame, emails: DataFrame) -> DataFrame:
    """Per clean email of ``emails``, the category codes of its active subscriptions in id order, repeats kept."""
    rows = (subscriptions.filter(F.col("active"))
            .select(clean_email("email").alias("email"), "id", blank_as_null("category").alias("code"))
            .filter(F.col("email").isNotNull() & F.col("code").isNotNull())
            .join(emails, "email", "left_semi"))
    # Two stages, so a hot email is not collected whole into one task: each id
    # range of an email is joined on its own, then the parts are joined in order.
    part = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("id", "code"))),
                                    lambda e: e["code"]), ",")
    parts = (rows.groupBy("email", F.floor(F.col("id") / F.lit(ORDERED_PART_IDS)).alias("_part"))
             .agg(F.min("id").alias("_first"), part.alias("_text")))
    ordered = F.array_sort(F.collect_list(F.struct("_first", "_text")))
    return parts.groupBy("email").agg(
        F.array_join(F.transform(ordered, lambda e: e["_text"]), ",").alias("categories"))


def subscribed_categories(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per contact email, the category codes of its active subscriptions in id order."""
    return category_lists(subscriptions, contacts(customers).select("email").distinct())


def get_or_create_contacts(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """Link each subscriber email to the least-id contact with it, or create one contact per email.

    New contact ids are ``stable_guid('Contact:' + email)``, so a rerun creates the
    same ids and, once they are added, none at all.
    """
    existing = (contacts(customers).groupBy("email")
                .agg(F.min_by("contact_id", "customer_id").alias("contact_id")))
    emails = (subscriptions.select(clean_email("email").alias("email"))
              .filter(F.col("email").isNotNull()).distinct())
    joined = emails.join(existing, "email", "left")
    created = F.col("contact_id").isNull()
    return joined.select(
        "email",
        F.coalesce(F.col("contact_id"), stable_guid(F.concat(F.lit("Contact:"), F.col("email")))).alias("contact_id"),
        created.alias("created"))


def list_member_export(subscriptions: DataFrame) -> DataFrame:
    """Mailing-list member records keyed by the email hash.

    Status is ``subscribed`` when any sign-up of the email is active, so an
    opt-out is exported as such. Profile fields come from the newest sign-up
    where the field is filled.
    """
    rows = subscriptions.select(
        clean_email("email").alias("email"), "active", "created_on", "id",
        F.upper(blank_as_null("category")).alias("category"),
        *[blank_as_null(c).alias(c) for c in ("first_name", "last_name", "source", "campaign")]
    ).filter(F.col("email").isNotNull())
    order = F.struct(F.col("created_on"), F.col("id"))
    newest = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)
              for c in ("first_name", "last_name", "source", "campaign")]
    grouped = rows.groupBy("email").agg(
        F.bool_or("active").alias("_any_active"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("active"), F.col("category")))), ",").alias("tags"),
        *newest,
        F.to_date(F.min("created_on")).alias("signup_date"))
    return grouped.select(
        subscriber_hash("email").alias("member_key"), "email",
        F.when(F.col("_any_active"), "subscribed").otherwise("unsubscribed").alias("status"),
        "tags", "first_name", "last_name", "source", "campaign", "signup_date")
