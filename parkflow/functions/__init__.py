"""Column expressions shared by the operators. All are built-in Spark expressions."""

from parkflow.functions.columns import (
    age_years, blank_as_null, case_type_label, clean_email, convert_zone, first_by_order,
    format_date, map_codes, month_name, positive_or_null, shorten_labels, stable_guid,
    subscriber_hash, undated_sentinel,
)

__all__ = [
    "age_years", "blank_as_null", "case_type_label", "clean_email", "convert_zone",
    "first_by_order", "format_date", "map_codes", "month_name", "positive_or_null",
    "shorten_labels", "stable_guid", "subscriber_hash", "undated_sentinel",
    
]
