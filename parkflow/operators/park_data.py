"""The shop's ticket stock, price calendars and blackout calendars, mapped to CRM fields.

All of them are rows of the shop's record table, told apart by ``kind``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkflow.functions.columns import blank_as_null, positive_or_null

# Offset of the park's wall clock, in which the shop stores the times of events.
PARK_OFFSET = "+08:00"


def _utc(field: str, offset: str) -> Column:
    """A park-local wall time as an instant; text that is no time is unset."""
    return F.to_utc_timestamp(F.try_to_timestamp(F.trim(field), F.lit("yyyy-MM-dd HH:mm:ss")), offset)


def conform_event_stock(records: DataFrame, offset: str = PARK_OFFSET) -> DataFrame:
    """Ticket stock: quantity and used are set only when positive, reserved when not negative, codes unless 0.

    A missing active flag is false. Local times become UTC.
    """
    return records.filter((F.col("kind") == "event_stock") & (F.col("id") > 0)).select(
        F.col("id").alias("source_id"), *[positive_or_null(c).alias(c) for c in ("event_id", "event_type", "resource", "segment", "quantity", "used")],
        F.when(F.col("reserved") >= 0, F.col("reserved")).alias("reserved"),
        F.coalesce(F.col("ticket_code"), F.lit("")).alias("ticket_code"), F.coalesce(F.col("active").cast("boolean"), F.lit(False)).alias("active"),
        _utc("starts_at", offset).alias("starts_on"), _utc("off_sale_at", offset).alias("off_sale_on"))


def conform_price_calendar(records: DataFrame) -> DataFrame:
    """Price calendar days: which price group holds in a park on a date. Missing values leave the CRM's."""
    return records.filter((F.col("kind") == "price_calendar") & (F.col("id") > 0)).select(
        F.col("id").alias("source_id"), F.concat(F.lit("Price Calendar# "), F.col("id").cast("string")).alias("name"),
        F.to_date("calendar_date").alias("calendar_date"), positive_or_null("park_id").alias("park_id"), positive_or_null("price_group_id").alias("price_group"))


def conform_blackouts(records: DataFrame) -> DataFrame:
    """Blackout calendars, their date ranges and the products they close, told apart by ``record``.

    A range's missing dates clear those in the CRM; calendars and products of a row are set only when positive.
    """
    kinds = {"blackout_calendar": "calendar", "blackout_range": "range", "blackout_product": "product"}
    record = F.when(F.lit(False), F.lit(""))
    for kind, name in kinds.items():
        record = record.when(F.col("kind") == kind, F.lit(name))
    named, calendar = F.col("record") != "product", F.col("record") == "calendar"
    return records.filter(F.col("kind").isin(*kinds) & (F.col("id") > 0)).withColumn("record", record).select(
        "record", F.col("id").alias("source_id"), F.when(~calendar, positive_or_null("calendar_id")).alias("calendar_id"),
        F.when(F.col("record") == "product", positive_or_null("product_id")).alias("product_id"),
        F.when(named, F.coalesce(F.col("name"), F.lit(""))).alias("name"), F.when(calendar, F.coalesce(blank_as_null("remarks"), F.lit(""))).alias("remarks"),
        "date_from", "date_to", "created_on")
