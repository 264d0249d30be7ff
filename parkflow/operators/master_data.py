"""Mapping of payments, discounts and master data (stores, places, categories) to CRM fields.

Like the other conform functions, each spec is one ``select``. Null in an output
column means *unset* (the target keeps its value) unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions.columns import blank_as_null, positive_or_null, undated_sentinel

MONEY = "decimal(18,4)"

# Payment status values the CRM knows; any other status is left unset.
KNOWN_PAYMENT_STATUSES = (10, 20, 30, 35, 40)


def _text_or_empty(c: str):
    """Text with null as ``""``: the CRM stores empty text, never null, for these fields."""
    return F.coalesce(F.trim(F.col(c)), F.lit(""))


def conform_payments(payments: DataFrame) -> DataFrame:
    """Payment transactions keyed by ``source_id``.

    The status is kept only when it is a known one, the amount only when positive,
    and null text becomes ``""``. Rows without a positive id are dropped.
    """
    status = F.col("status")
    return payments.filter(F.col("id") > 0).select(
        F.col("id").alias("source_id"),
        F.concat(F.lit("Payment# "), F.col("id").cast("string")).alias("name"),
        F.nullif(F.col("order_id"), F.lit(0)).alias("order_id"),
        F.when(status.isin(*KNOWN_PAYMENT_STATUSES), status).cast("int").alias("status"),
        positive_or_null("amount").cast(MONEY).alias("amount"),
        _text_or_empty("mode").alias("mode"),
        _text_or_empty("reference").alias("reference"),
        "paid_on",
    )


# Output columns shared by every master-data spec.
MASTER_COLUMNS = ("kind", "source_id", "name", "code", "parent_id", "url", "flag", "language_id")


def _master(df: DataFrame, kind: str, *, name, code=None, parent=None, url=None, flag=None,
            language=None) -> DataFrame:
    def lit_or(c, dtype):
        return (c if c is not None else F.lit(None)).cast(dtype)

    return df.filter(F.col("id") > 0).select(
        F.lit(kind).alias("kind"), F.col("id").cast("bigint").alias("source_id"),
        name.alias("name"), lit_or(code, "string").alias("code"),
        lit_or(parent, "bigint").alias("parent_id"), lit_or(url, "string").alias("url"),
        lit_or(flag, "boolean").alias("flag"), lit_or(language, "bigint").alias("language_id"))


def conform_stores(stores: DataFrame) -> DataFrame:
    """Stores (``id, name, url, ssl_enabled, language_id``): SSL defaults to false."""
    return _master(stores, "store", name=F.trim("name"), url=blank_as_null("url"),
                   flag=F.coalesce(F.col("ssl_enabled"), F.lit(False)),
                   language=F.nullif(F.col("language_id"), F.lit(0)))


def conform_countries(countries: DataFrame) -> DataFrame:
    """Countries (``id, name, iso2, iso3, published``): the code is ISO-2, else ISO-3."""
    return _master(countries, "country", name=F.trim("name"),
                   code=F.coalesce(blank_as_null("iso2"), blank_as_null("iso3")),
                   flag=F.coalesce(F.col("published"), F.lit(False)))


def conform_states(states: DataFrame) -> DataFrame:
    """States (``id, country_id, name, abbreviation``) under their country; no country, no parent."""
    return _master(states, "state", name=F.trim("name"), code=blank_as_null("abbreviation"),
                   parent=F.nullif(F.col("country_id"), F.lit(0)))


def conform_payment_gateways(gateways: DataFrame) -> DataFrame:
    """Payment gateways (``id, name, active``)."""
    return _master(gateways, "payment_gateway", name=F.trim("name"),
                   flag=F.coalesce(F.col("active"), F.lit(False)))


def conform_categories(categories: DataFrame) -> DataFrame:
    """Product categories (``id, name, parent_id``); a parent of 0 is none."""
    return _master(categories, "category", name=F.trim("name"),
                   parent=F.nullif(F.col("parent_id"), F.lit(0)))


def conform_tags(tags: DataFrame) -> DataFrame:
    """Product tags (``id, name``)."""
    return _master(tags, "tag", name=F.trim("name"))


MASTER_SPECS = {
    "store": conform_stores, "country": conform_countries, "state": conform_states,
    "payment_gateway": conform_payment_gateways, "category": conform_categories, "tag": conform_tags,
}


def conform_master_data(tables: dict[str, DataFrame]) -> DataFrame:
    """All master-data kinds given in ``tables`` (kind to table), one spec each, as one table."""
    parts = [MASTER_SPECS[kind](df) for kind, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def conform_discounts(discounts: DataFrame) -> DataFrame:
    """Discounts keyed by ``source_id``: zeros left unset, the 1900-01-01 sentinel as no date.

    ``uses_percentage`` is set when a positive percentage is given; a blank coupon
    code is unset, and ``requires_coupon`` tells whether there is one.
    """
    pct = positive_or_null("percentage").cast(MONEY)
    coupon = blank_as_null("coupon")
    return discounts.filter(F.col("id") > 0).select(
        F.col("id").alias("source_id"),
        F.trim("name").alias("name"),
        pct.alias("percentage"),
        pct.isNotNull().alias("uses_percentage"),
        positive_or_null("amount").cast(MONEY).alias("amount"),
        positive_or_null("max_amount").cast(MONEY).alias("max_amount"),
        undated_sentinel("starts").alias("starts"),
        undated_sentinel("ends").alias("ends"),
        coupon.alias("coupon"),
        coupon.isNotNull().alias("requires_coupon"),
    )


def conform_discount_usage(usage: DataFrame) -> DataFrame:
    """Discount usage facts (``id, discount_id, order_id, created_on``).

    A use without a positive discount or order id cannot be linked and is rejected
    with a reason; repeated identical rows count once.
    """
    missing = (F.when(F.coalesce(F.col("discount_id"), F.lit(0)) <= 0, F.lit("no discount"))
               .when(F.coalesce(F.col("order_id"), F.lit(0)) <= 0, F.lit("no order")))
    return usage.dropDuplicates(["id"]).select(
        F.col("id").alias("source_id"), "discount_id", "order_id", "created_on",
        F.when(missing.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        missing.alias("reason"))
