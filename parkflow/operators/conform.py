"""Mapping of shop rows to CRM fields.

Each conform function is one ``select``: renames, casts and the per-column rule
for a missing value. Three rules are used: a default (``""``, false), *unset*
(null in a patch means "keep the target's value", see ``merge.upsert``) and
*clear* (null overwrites). Money and counts are unset unless positive, so a zero
in the shop never overwrites a CRM value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.functions.columns import (
    GENDER_CODES, ORDER_STATUS_CODES, blank_as_null, clean_email, map_codes, positive_or_null,
    stable_guid, undated_sentinel,
)

MONEY = "decimal(18,4)"

# Price group the CRM uses when an order has none.
DEFAULT_PRICE_GROUP = 40


def conform_orders(orders: DataFrame, currency: str = "default") -> DataFrame:
    """Shop orders as CRM order patches keyed by ``source_id``."""
    return (orders.filter(F.col("id") > 0).select(
        F.col("id").alias("source_id"),
        F.concat(F.lit("Order# "), F.col("id").cast("string")).alias("name"),
        map_codes("status", ORDER_STATUS_CODES).cast("int").alias("crm_status"),
        F.when(F.coalesce(F.col("price_group_id"), F.lit(0)) == 0, F.lit(DEFAULT_PRICE_GROUP))
         .otherwise(F.col("price_group_id")).cast("bigint").alias("price_group"),
        *[positive_or_null(c).alias(c) for c in ("tax", "discount", "total", "refunded")],
        F.lit(currency).alias("currency"),
        "created_on",
        blank_as_null("ticketing_number").alias("ticketing_number"),
        "customer_id",
    ))


def _restore(unit: str, price: str, discount: str):
    """Pre-discount unit price and line total for one tax variant."""
    u, p, d, q = F.col(unit), F.col(price), F.col(discount), F.col("quantity")
    restore = (u > 0) & (d > 0) & q.isNotNull() & (q != 0)
    new_unit = F.when(restore, F.round(u + d / q.cast("decimal(10,0)"), 4)).otherwise(u)
    new_total = F.when(restore, p + d).otherwise(p)
    return new_unit.cast(MONEY), new_total.cast(MONEY)


def conform_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines with pre-discount unit prices and totals restored, or rejected.

    The shop stores the unit price after the line discount. The CRM wants the
    list price: ``unit + discount / quantity`` and ``price + discount`` of the same
    tax variant. A discounted line without a quantity cannot be restored and is
    rejected with a reason. Exact copies of a line (same id) count once.
    """
    distinct = lines.dropDuplicates(["id"])
    no_qty = ((F.col("discount_incl_tax") > 0) | (F.col("discount_excl_tax") > 0)) & (
        F.col("quantity").isNull() | (F.col("quantity") == 0))
    unit_in, total_in = _restore("unit_price_incl_tax", "price_incl_tax", "discount_incl_tax")
    unit_ex, total_ex = _restore("unit_price_excl_tax", "price_excl_tax", "discount_excl_tax")

    def ok(c):
        return F.when(~no_qty, c)

    return distinct.select(
        F.col("id").alias("line_id"), "order_id", "product_id", "quantity",
        F.when(no_qty, F.lit("rejected")).otherwise(F.lit("ok")).alias("status"),
        F.when(no_qty, F.lit("no quantity")).alias("reason"),
        ok(unit_in).alias("unit_incl_tax"), ok(unit_ex).alias("unit_excl_tax"),
        ok(total_in).alias("total_incl_tax"), ok(total_ex).alias("total_excl_tax"),
    )


def contact_state(active: str = "active", deleted: str = "deleted"):
    """(state, status) of a contact: (0, 1) when active and not deleted, else (1, 2)."""
    live = F.coalesce(F.col(active), F.lit(False)) & ~F.coalesce(F.col(deleted), F.lit(False))
    return (F.when(live, 0).otherwise(1).cast("int"), F.when(live, 1).otherwise(2).cast("int"))


def conform_customers(customers: DataFrame) -> DataFrame:
    """Shop customers as CRM contact patches keyed by ``source_id``."""
    state, status = contact_state()
    return customers.filter(F.col("id") > 0).select(
        F.col("id").alias("source_id"),
        clean_email("email").alias("email"),
        blank_as_null("account_number").alias("account_number"),
        state.alias("state"), status.alias("status"),
        F.lit("shop").alias("origin"),
        F.nullif(F.col("billing_address_id"), F.lit(0)).alias("billing_address_id"),
        F.nullif(F.col("shipping_address_id"), F.lit(0)).alias("shipping_address_id"),
        "store_id",
    )


def conform_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Newsletter sign-ups as CRM subscription records; rows without email are rejected.

    Inactive sign-ups are written (so opt-outs reach the CRM) and names are never swapped.
    """
    email = clean_email("email")
    ok = email.isNotNull()

    def keep(c):
        return F.when(ok, c)

    return subscriptions.select(
        F.col("id").alias("source_id"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        keep(F.concat(F.lit("News Letter #"), F.col("id").cast("string"))).alias("name"),
        keep(email).alias("email"),
        keep(F.col("active")).alias("active"),
        keep(blank_as_null("first_name")).alias("first_name"),
        keep(blank_as_null("last_name")).alias("last_name"),
        keep(blank_as_null("category")).alias("category"),
        keep(F.col("created_on")).alias("created_on"),
    )


PRODUCT_TYPE_FAMILY = 10
PRODUCT_TYPE_PRODUCT = 5


def conform_products(products: DataFrame) -> DataFrame:
    """Catalogue rows as CRM families and products.

    Products clear missing values in the target (``cleared``); families leave them
    unset. A product's parent is kept only when it is a family id.
    """
    families = products.filter(F.col("type") == PRODUCT_TYPE_FAMILY).select(
        F.col("id").alias("family_id"))
    kinds = products.filter(F.col("type").isin(PRODUCT_TYPE_FAMILY, PRODUCT_TYPE_PRODUCT))
    is_product = F.col("type") == PRODUCT_TYPE_PRODUCT
    joined = kinds.join(families, kinds["parent_id"] == families["family_id"], "left")
    return joined.select(
        F.col("id").alias("source_id"),
        F.when(is_product, F.lit("product")).otherwise(F.lit("family")).alias("kind"),
        F.when(is_product, F.col("family_id")).alias("parent_id"),
        F.trim("name").alias("name"),
        positive_or_null("price").alias("price"),
        positive_or_null("stock").alias("stock"),
        is_product.alias("cleared"),
        undated_sentinel("sales_from").alias("sales_from"),
        undated_sentinel("sales_to").alias("sales_to"),
        "published",
    )


def price_list_items(products: DataFrame) -> DataFrame:
    """Base price-list item of each product, keyed by ``stable_guid('Base' + id)``.

    A price of 0 is kept (a free item is still priced); a missing price is 0.
    """
    return products.filter(F.col("type") == PRODUCT_TYPE_PRODUCT).select(
        stable_guid(F.concat(F.lit("Base"), F.col("id").cast("string"))).alias("item_id"),
        F.col("id").alias("product_id"),
        F.lit("base").alias("price_list"),
        F.coalesce(F.col("price"), F.lit(0)).cast(MONEY).alias("price"),
    )


def group_price_items(group_prices: DataFrame) -> DataFrame:
    """Price-group items (``id, product_id, price_group_id, price``) keyed by ``stable_guid(id)``.

    The product and price group are set only when positive and the price only
    when not negative, so a bad value leaves the CRM's field unset. Rows without a
    positive id are dropped.
    """
    return group_prices.filter(F.col("id") > 0).select(
        stable_guid(F.col("id").cast("string")).alias("item_id"), F.col("id").alias("source_id"),
        F.when(F.col("product_id") > 0, F.col("product_id")).alias("product_id"),
        F.when(F.col("price_group_id") > 0, F.col("price_group_id")).alias("price_group"),
        F.when(F.col("price") >= 0, F.col("price")).cast(MONEY).alias("price"),
    )


def gender_code(c):
    return map_codes(c, GENDER_CODES).cast("int")


def _image(field: str):
    return F.try_element_at(F.col("after"), F.lit(field))


def _number(field: str, dtype: str = "bigint"):
    return F.trim(_image(field)).try_cast(dtype)


def conform_event_stock(images: DataFrame) -> DataFrame:
    """Event stock rows from their latest CRM images (``key, after``).

    Quantity and used are set only when positive and reserved when not negative,
    so a zero or a bad value never overwrites the shop's figure.
    """
    quantity, used, reserved = _number("quantity", "int"), _number("used", "int"), _number("reserved", "int")
    return images.select(
        F.col("key").alias("stock_id"), _number("shop_id").alias("shop_id"),
        F.when(quantity > 0, quantity).alias("quantity"), F.when(used > 0, used).alias("used"),
        F.when(reserved >= 0, reserved).alias("reserved"),
        (F.lower(F.trim(_image("active"))) == "true").alias("active"))
