"""Households: shop customers connected by the emails and addresses that they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions.columns import clean_email
from parkflow.operators.graph import components, over_key


def customer_households(customers: DataFrame, folder: str) -> DataFrame:
    """``customer_id``, the least id of its household and the number of ``members``.

    Customers belong together if they share an email with an @ (case and spaces ignored) or an address id, be it for
    billing or shipping; so do all who are connected through others. ``folder`` must be new and shared by all executors.
    """
    email, address = clean_email("email"), F.array("billing_address_id", "shipping_address_id")
    emails = customers.select("id", F.concat(F.lit("email "), email).alias("shared")).filter(F.col("shared").contains("@"))
    addresses = (customers.select("id", F.explode(address).alias("address"))
                 .filter(F.col("address") != 0).select("id", F.concat(F.lit("address "), F.col("address").cast("string")).alias("shared")))
    # Everyone is tied to the least customer who has the same, not to all others.
    links = over_key(emails.unionByName(addresses), "shared", "id", F.min, F.min, "least").selectExpr("id as a", "least as b")
    found = (customers.select("id").join(components(links, folder), "id", "left")
             .select(F.col("id").alias("customer_id"), F.coalesce("component", "id").alias("household_id")))
    return over_key(found, "household_id", "customer_id", F.count, F.sum, "members").select("customer_id", "household_id", "members")
