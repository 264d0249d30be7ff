"""Declared schemas of the shop and CRM tables, and a reader that applies them.

Schemas are declared rather than inferred so that a scan over many files reads
no footers up front and a drifting file fails loudly instead of silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
STR_MAP = T.MapType(T.StringType(), T.StringType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, S, B, TS = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "shop_customer": _schema(
        ("id", L), ("username", S), ("email", S), ("account_number", S), ("active", B),
        ("deleted", B), ("store_id", L), ("billing_address_id", L), ("shipping_address_id", L),
        ("created_on", TS)),
    "postal_address": _schema(
        ("id", L), ("first_name", S), ("last_name", S), ("email", S), ("line1", S), ("line2", S),
        ("city", S), ("zip", S), ("phone", S), ("country_id", L), ("state_id", L)),
    "customer_attribute": _schema(
        ("id", L), ("entity_id", L), ("key_group", S), ("key", S), ("value", S)),
    "shop_order": _schema(
        ("id", L), ("store_id", L), ("customer_id", L), ("billing_address_id", L),
        ("shipping_address_id", L), ("status", I), ("payment_status", I), ("price_group_id", L),
        ("tax", MONEY), ("discount", MONEY), ("total", MONEY), ("refunded", MONEY),
        ("ticketing_number", S), ("created_on", TS)),
    "order_line": _schema(
        ("id", L), ("order_id", L), ("product_id", L), ("quantity", I),
        ("unit_price_incl_tax", MONEY), ("unit_price_excl_tax", MONEY),
        ("price_incl_tax", MONEY), ("price_excl_tax", MONEY),
        ("discount_incl_tax", MONEY), ("discount_excl_tax", MONEY),
        ("attribute_description", S), ("attributes_xml", S)),
    "product": _schema(
        ("id", L), ("type", I), ("parent_id", L), ("name", S), ("sku", S), ("price", MONEY),
        ("stock", I), ("published", B), ("sales_from", TS), ("sales_to", TS)),
    "product_link": _schema(
        ("link_kind", S), ("source", S), ("product_id", L), ("other_id", L), ("published", B)),
    "change_log": _schema(
        ("id", L), ("entity_name", S), ("entity_id", L), ("record_state", S),
        ("updated_by_id", L), ("date_sync", TS)),
    "subscription": _schema(
        ("id", L), ("first_name", S), ("last_name", S), ("email", S), ("active", B),
        ("store_id", L), ("source", S), ("category", S), ("campaign", S), ("created_on", TS)),
    "change_event": _schema(
        ("event_id", L), ("entity", S), ("key", L), ("seq", L), ("ts", TS), ("op", S),
        ("changed", T.ArrayType(S)), ("before", STR_MAP), ("after", STR_MAP)),
    "audit_entry": _schema(
        ("audit_guid", S), ("entity", S), ("object_guid", S), ("action", I), ("user_name", S),
        ("created_on", TS), ("mask", S), ("old_values", STR_MAP), ("new_values", STR_MAP)),
    "audit_column": _schema(
        ("entity", S), ("number", I), ("name", S), ("label", S), ("type", S)),
}
SCHEMAS["crm_event"] = SCHEMAS["change_event"]
SCHEMAS["membership_log"] = SCHEMAS["change_log"]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_pattern(base: str, name: str) -> str:
    """A pattern that matches only the table's path: streams read it whether it is one file or a folder."""
    return f"{table_path(base, name)[:-1]}[t]"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder of tables (``<base>/<name>.parquet``) with its schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).shop_order``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
