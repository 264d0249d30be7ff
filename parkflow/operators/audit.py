"""CRM audit trail flattened to one row per changed field, and rendered for reading.

An audit record names the changed columns in a mask such as ``,3,17,`` and holds
old and new values in two maps keyed by column name. Column numbers resolve to
names, labels and types through the (small, fixed) column catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Entities whose audit is exported; system users are left out.
AUDITED_ENTITIES = ("contact", "salesorder", "product", "incident", "email", "eventstock")


def mask_numbers(mask: Column) -> Column:
    """Distinct integer tokens of a comma-separated mask; other tokens are skipped."""
    tokens = F.transform(F.split(F.coalesce(mask, F.lit("")), ","),
                         lambda x: F.trim(x).try_cast("int"))
    return F.array_distinct(F.filter(tokens, lambda x: x.isNotNull()))


def flatten_audit(audit: DataFrame, columns: DataFrame,
                  entities: Sequence[str] = AUDITED_ENTITIES) -> DataFrame:
    """One row per (audit record, changed column) with label, old and new value."""
    catalogue = columns.dropDuplicates(["entity", "number"]).select(
        "entity", F.col("number").alias("column_number"), F.col("name").alias("attribute"),
        "label", "type")
    rows = (audit.filter(F.col("entity").isin(*entities))
            .select("audit_guid", "object_guid", "entity", "action", "user_name", "created_on",
                    "old_values", "new_values",
                    F.explode(mask_numbers(F.col("mask"))).alias("column_number")))
    joined = rows.join(catalogue, ["entity", "column_number"], "left")
    return joined.select(
        "audit_guid", "object_guid", "entity", "action", "column_number", "attribute", "label",
        F.when(F.col("attribute").isNotNull(), F.try_element_at("old_values", F.col("attribute"))).alias("old_value"),
        F.when(F.col("attribute").isNotNull(), F.try_element_at("new_values", F.col("attribute"))).alias("new_value"),
        "user_name", "created_on", "type")


def render_value(value: Column, kind: Column) -> Column:
    """Readable text of one audit value by column type; never fails."""
    amount = F.trim(value).try_cast("decimal(38,10)")
    money = F.coalesce(F.round(amount, 2).cast("decimal(38,2)").cast("string"), value)
    boolean = F.when(value == "True", "Yes").when(value == "False", "No").otherwise(value)
    lookup = F.substring_index(value, ",", 1)
    party = F.array_join(F.transform(F.split(value, ";"), lambda x: F.concat(x, F.lit(","))), "")
    rendered = (F.when(kind == "money", money)
                 .when(kind == "boolean", boolean)
                 .when(kind == "lookup", lookup)
                 .when(kind == "partylist", party)
                 .otherwise(value))
    missing = F.when(kind == "partylist", F.lit("")).otherwise(F.lit("NULL"))
    return F.when(value.isNull(), missing).otherwise(rendered)


def render_audit_values(flat: DataFrame) -> DataFrame:
    return flat.select("audit_guid", "column_number", "type",
                       render_value(F.col("old_value"), F.col("type")).alias("old_text"),
                       render_value(F.col("new_value"), F.col("type")).alias("new_text"))
