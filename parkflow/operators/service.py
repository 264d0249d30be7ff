"""Customer-service joins: refunds to cases, goodwill values, member orders, order notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions.columns import blank_as_null, clean_email
from parkflow.operators.changes import pending_entries
from parkflow.operators.profiles import customer_names

MONEY = "decimal(18,4)"


def value_freebies(freebies: DataFrame, prices: DataFrame) -> DataFrame:
    """Goodwill value of free items: unit price times quantity.

    ``freebies`` has ``id, product_id, quantity``; ``prices`` has ``product_id,
    price`` (one row per product). Without a product, a known price or a quantity
    the value is 0. The price table is a catalogue, so the planner broadcasts it
    by its size; a hot product then costs no skewed shuffle.
    """
    priced = freebies.join(prices.select("product_id", F.col("price").alias("_price")), "product_id", "left")
    value = F.coalesce(F.col("_price") * F.col("quantity"), F.lit(0)).cast(MONEY)
    return priced.select(F.col("id").alias("freebie_id"), "product_id", "quantity",
                         F.col("_price").cast(MONEY).alias("unit_price"), value.alias("value"))


def refund_customers(refunds: DataFrame, cases: DataFrame, attributes: DataFrame) -> DataFrame:
    """Each refund request with its case and the case's customer name.

    ``refunds``: ``id, case_id, amount``; ``cases``: ``case_id, customer_id`` (the
    current case rows); names come from the customer attributes. The case columns
    are null when the case is missing and the name is null when the case has no
    customer or the customer no name. Only the attributes of the cases' customers
    are pivoted: refunds are few next to the profile table.
    """
    needed = refunds.select("case_id").join(cases.select("case_id", F.col("customer_id").alias("entity_id")),
                                            "case_id").select("entity_id")
    attributes = attributes.join(needed, "entity_id", "left_semi")
    names = customer_names(attributes).select(
        "customer_id", F.nullif(F.concat_ws(" ", blank_as_null("first_name"), blank_as_null("last_name")),
                                F.lit("")).alias("customer_name"))
    known = cases.select("case_id", F.col("customer_id").alias("_cust"), F.lit(True).alias("_found"))
    return (refunds.join(known, "case_id", "left")
            .join(names.withColumnRenamed("customer_id", "_cust"), "_cust", "left")
            .select(F.col("id").alias("refund_id"), F.when(F.col("_found"), F.col("case_id")).alias("case_id"),
                    F.col("_cust").alias("customer_id"), "customer_name", "amount"))


def case_customers(images: DataFrame) -> DataFrame:
    """``case_id, customer_id`` of current cases from their latest images (``key, after``)."""
    return images.select(F.col("key").alias("case_id"),
                         F.trim(F.col("after")["customer_id"]).try_cast("bigint").alias("customer_id"))


def member_orders(passes: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders placed by shop customers whose email is a pass holder's email.

    Emails match trimmed and case-insensitively. One email can belong to several
    customers and several passes; every (pass, order) pair of a shared email is a
    result row, so the join is by email and then by customer, both equi-joins.
    """
    holders = (passes.select(F.col("id").alias("pass_id"), clean_email("email").alias("email"))
               .filter(F.col("email").isNotNull()))
    buyers = (customers.select(F.col("id").alias("customer_id"), clean_email("email").alias("email"))
              .filter(F.col("email").isNotNull()))
    placed = orders.filter(F.col("customer_id") > 0).select(
        F.col("id").alias("order_id"), "customer_id", "created_on", "total", "status")
    return (holders.join(buyers, "email").join(placed, "customer_id")
            .select("pass_id", "email", "customer_id", "order_id", "created_on", "total", "status"))


def conform_order_notes(notes: DataFrame) -> DataFrame:
    """Order notes as CRM note records: text, order, customer-visible flag and time.

    Blank notes are dropped and repeats of a note (the same id, as several log
    entries can list it) count once.
    """
    return (notes.filter(blank_as_null("note").isNotNull()).dropDuplicates(["id"])
            .select(F.col("id").alias("note_id"), "order_id", F.trim("note").alias("text"),
                    F.coalesce(F.col("display_to_customer"), F.lit(False)).alias("customer_visible"),
                    "created_on"))


def order_notes_of_changed(notes: DataFrame, orders: DataFrame, customers: DataFrame,
                           log: DataFrame, acknowledged: DataFrame | None = None) -> DataFrame:
    """Notes of orders that have a pending change and a customer with an email.

    A chain of semi-joins: pending order keys, then orders of customers with an
    email, then the notes of those orders.
    """
    pending = pending_entries(log, "order", acknowledged=acknowledged).select(
        F.col("entity_id").alias("order_id"))
    with_email = customers.filter(clean_email("email").isNotNull()).select(F.col("id").alias("customer_id"))
    eligible = (orders.select(F.col("id").alias("order_id"), "customer_id")
                .join(pending, "order_id", "left_semi")
                .join(with_email, "customer_id", "left_semi")
                .select("order_id"))
    return conform_order_notes(notes.join(eligible, "order_id", "left_semi"))
