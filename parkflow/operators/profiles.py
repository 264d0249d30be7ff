"""Customer profiles: pivoted attributes, contacts and addresses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions.columns import blank_as_null, clean_email, stable_guid

PROFILE_KEYS = ("FirstName", "LastName", "Gender", "DateOfBirth")
KEY_COLUMNS = {"FirstName": "first_name", "LastName": "last_name", "Gender": "gender",
               "DateOfBirth": "date_of_birth", "Company": "company"}


def pivot_attributes(attributes: DataFrame, keys: Sequence[str] = PROFILE_KEYS) -> DataFrame:
    """One row per customer with the greatest value of each profile key.

    Only ``key_group = 'Customer'`` rows count: other groups reuse the same entity
    ids for other things. The pivot values are listed, so it is one aggregation.
    """
    pivoted = (attributes
               .filter((F.col("key_group") == "Customer") & F.col("key").isin(*keys))
               .groupBy(F.col("entity_id").alias("customer_id"))
               .pivot("key", list(keys))
               .agg(F.max("value")))
    return pivoted.select("customer_id", *[F.col(k).alias(KEY_COLUMNS[k]) for k in keys])


def customer_names(attributes: DataFrame) -> DataFrame:
    """``customer_id, first_name, last_name, company``: greatest value of each key, trimmed."""
    names = pivot_attributes(attributes, ("FirstName", "LastName", "Company"))
    return names.select("customer_id", *[F.trim(c).alias(c)
                                         for c in ("first_name", "last_name", "company")])


def contacts(customers: DataFrame) -> DataFrame:
    """Shop customers that exist as CRM contacts: those with a non-blank email.

    ``contact_id`` is ``stable_guid('Contact' + id)``, so it is known without a lookup.
    """
    return (customers.filter(clean_email("email").isNotNull())
            .select(F.col("id").alias("customer_id"),
                    stable_guid(F.concat(F.lit("Contact"), F.col("id").cast("string"))).alias("contact_id"),
                    clean_email("email").alias("email")))


def full_name(first: str = "first_name", last: str = "last_name", email: str = "email"):
    """First and last name joined by a space, else the email, else null. Blank names are missing."""
    names = F.concat_ws(" ", blank_as_null(first), blank_as_null(last))
    return F.coalesce(F.nullif(names, F.lit("")), F.col(email))


def report_people(customers: DataFrame, attributes: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per customer: report name parts, email, and phone and country of the billing address."""
    people = customers.filter(F.col("id") > 0).select(
        F.col("id").alias("customer_id"), clean_email("email").alias("email"),
        "billing_address_id")
    billing = addresses.select(F.col("id").alias("billing_address_id"),
                               blank_as_null("phone").alias("phone"), "country_id")
    return (people
            .join(customer_names(attributes).select("customer_id", "first_name", "last_name"),
                  "customer_id", "left")
            .join(billing, "billing_address_id", "left")
            .select("customer_id", "first_name", "last_name", "email", "phone", "country_id"))


def first_customer_per_email(customers: DataFrame) -> DataFrame:
    """One row per normalized email: the least customer id with it and how many share it."""
    return (customers.select(clean_email("email").alias("email"), "id")
            .filter(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.min("id").alias("customer_id"), F.count("*").alias("customers")))
