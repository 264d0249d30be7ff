"""Jobs that conform, join, reconcile and summarise shop entities for the CRM."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parkflow.functions.columns import age_years, clean_email
from parkflow.functions.visit import with_visit_date
from parkflow.operators import catalog, conform, orders as ord_ops, profiles, reconcile, subscriptions as subs
from parkflow.operators.households import customer_households
from parkflow.session import run_dir
from parkflow.sources.sinks import export_batches
from parkflow.sources.tables import Tables

# Category codes the CRM already knows.
KNOWN_CATEGORIES = ("NEWS", "KIDS", "MEMBERS")

# Valid link targets: tag ids 1..30 and category ids 1..15.
LINK_ID_RANGES = {"tag": (1, 30), "category": (1, 15)}

# Campaign whose buyers get the campaign dates: its category and product families.
CAMPAIGN_CATEGORY = "EVENTS"
CAMPAIGN_FAMILIES = ("Night Trail Tour", "Sunset Dinner")
CAMPAIGN_AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
CAMPAIGN_LOOKBACK_DAYS = 2


def customer_ages(attributes: DataFrame, as_of: dt.date) -> DataFrame:
    """Age of each customer with a birth-date attribute, on the year-1 calendar."""
    dob = profiles.pivot_attributes(attributes, ("DateOfBirth",))
    text = F.trim("date_of_birth")
    parsed = F.coalesce(F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")),
                        F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "MM/dd/yyyy")))
    birth = F.when(parsed != F.lit("1900-01-01").cast("date"), parsed)
    rows = dob.filter(F.col("date_of_birth").isNotNull()).select("customer_id", birth.alias("birth_date"))
    return rows.select("customer_id", "birth_date",
                       age_years(F.col("birth_date"), F.lit(as_of)).cast("int").alias("age"))


def campaign_purchases(t: Tables, as_of: dt.datetime = CAMPAIGN_AS_OF,
                       category: str = CAMPAIGN_CATEGORY,
                       families: tuple[str, ...] = CAMPAIGN_FAMILIES,
                       lookback_days: int = CAMPAIGN_LOOKBACK_DAYS, emails: DataFrame | None = None) -> DataFrame:
    """Recent orders of the campaign's products whose buyer subscribed to the campaign.

    With ``emails`` (clean, one row each) only these buyers' orders and lines are read on.
    """
    start = as_of - dt.timedelta(days=lookback_days)
    fam = t.product.filter((F.col("type") == 10) & F.col("name").isin(*families)).select(
        F.col("id").alias("parent_id"))
    campaign_products = t.product.join(fam, "parent_id", "left_semi").select(F.col("id").alias("product_id"))
    subscribers = (t.subscription.filter(F.lower(F.trim("category")) == category.lower())
                   .select(clean_email("email").alias("email")).filter(F.col("email").isNotNull())
                   .distinct())
    if emails is not None:
        subscribers = subscribers.join(emails, "email", "left_semi")
    buyers = (t.shop_customer.select(F.col("id").alias("customer_id"), clean_email("email").alias("email"))
              .join(subscribers, "email", "left_semi"))
    orders = (t.shop_order
              .filter((F.col("created_on") >= F.lit(start)) & (F.col("created_on") < F.lit(as_of))
                      & F.col("status").isin(20, 30))
              .select(F.col("id").alias("order_id"), "customer_id", "created_on")
              .join(buyers, "customer_id"))
    first_line = (t.order_line.join(campaign_products, "product_id", "left_semi")
                  .select(F.col("id").alias("line_id"), "order_id", "attributes_xml")
                  .join(orders.select("order_id"), "order_id", "left_semi")
                  .groupBy("order_id").agg(F.min_by("attributes_xml", "line_id").alias("attributes_xml")))
    chosen = orders.join(first_line, "order_id")
    return (with_visit_date(chosen, "attributes_xml", F.lit(as_of.date()))
            .select("order_id", "email", F.to_date("created_on").alias("purchase_date"),
                    F.col("visit.visit_date").alias("visit_date")))


# Jobs over a folder of tables.

def conform_orders_job(spark: SparkSession, base: str) -> DataFrame:
    return conform.conform_orders(Tables(spark, base).shop_order).drop("customer_id")


def conform_order_lines_job(spark: SparkSession, base: str) -> DataFrame:
    return conform.conform_order_lines(Tables(spark, base).order_line).drop("product_id", "quantity")


def conform_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return conform.conform_customers(Tables(spark, base).shop_customer)


def conform_subscriptions_job(spark: SparkSession, base: str) -> DataFrame:
    return conform.conform_subscriptions(Tables(spark, base).subscription)


def conform_products_job(spark: SparkSession, base: str) -> DataFrame:
    return conform.conform_products(Tables(spark, base).product)


def price_list_items_job(spark: SparkSession, base: str) -> DataFrame:
    return conform.price_list_items(Tables(spark, base).product)


def pivot_attributes_job(spark: SparkSession, base: str) -> DataFrame:
    return profiles.pivot_attributes(Tables(spark, base).customer_attribute)


def customer_ages_job(spark: SparkSession, base: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    return customer_ages(Tables(spark, base).customer_attribute, as_of)


def first_customer_per_email_job(spark: SparkSession, base: str) -> DataFrame:
    return profiles.first_customer_per_email(Tables(spark, base).shop_customer)


def customer_households_job(spark: SparkSession, base: str) -> DataFrame:
    return customer_households(Tables(spark, base).shop_customer, run_dir(spark, "households"))


def get_or_create_contacts_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return subs.get_or_create_contacts(t.subscription, t.shop_customer)


def resolve_references_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ord_ops.resolve_references(t.shop_order, t.shop_customer)


def order_addresses_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ord_ops.order_addresses(t.shop_order, t.shop_customer, t.postal_address)


def order_line_details_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ord_ops.order_line_details(t.order_line, t.shop_order, t.product, t.shop_customer)


def product_states_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return catalog.product_states(t.product, t.product_link)


def publishable_products_job(spark: SparkSession, base: str) -> DataFrame:
    return catalog.publishable_products(Tables(spark, base).product)


def link_id_lists_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return catalog.link_id_lists(t.product_link, t.product, LINK_ID_RANGES)


def reconcile_tag_links_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile.reconcile_links(t.product_link, t.product, "tag", "tag_id")


def reconcile_category_links_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile.reconcile_links(t.product_link, t.product, "category", "category_id")


def reconcile_store_links_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return reconcile.reconcile_links(t.product_link, t.product, "store", "store_id", published_only=True)


def reconcile_discount_links_job(spark: SparkSession, base: str) -> DataFrame:
    links = Tables(spark, base).product_link
    return reconcile.reconcile_multiset(
        reconcile.link_pairs(links, "discount", "shop", "discount_id"),
        reconcile.link_pairs(links, "discount", "crm", "discount_id"),
        ["product_id", "discount_id"])


def discover_categories_job(spark: SparkSession, base: str) -> DataFrame:
    return subs.discover_categories(Tables(spark, base).subscription, KNOWN_CATEGORIES)


def subscribed_categories_job(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return subs.subscribed_categories(t.subscription, t.shop_customer)


def list_member_export_job(spark: SparkSession, base: str) -> DataFrame:
    return subs.list_member_export(Tables(spark, base).subscription)


def campaign_purchases_job(spark: SparkSession, base: str) -> DataFrame:
    return campaign_purchases(Tables(spark, base))


# Largest message file the CRM import accepts, in rows.
EXPORT_BATCH_ROWS = 250


def export_batches_job(spark: SparkSession, base: str) -> DataFrame:
    load = conform.conform_orders(Tables(spark, base).shop_order).drop("customer_id")
    return export_batches(load, run_dir(spark, "order_batches"), EXPORT_BATCH_ROWS)
