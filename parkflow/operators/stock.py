"""Event stock joined to its event, event type, ticket codes and resource."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def event_stock_details(stock: DataFrame, events: DataFrame, types: DataFrame, codes: DataFrame,
                        resources: DataFrame) -> DataFrame:
    """One row per ticket code of the stock's event type; every link is an inner join.

    ``stock``: ``stock_id, event_id, quantity, used, reserved, active, segment``;
    ``events``: ``event_id, event_type_id, resource_id, starts, off_sale``;
    ``types``: ``event_type_id, event_type``; ``codes``: ``code, event_type_id``;
    ``resources``: ``resource_id, resource``. Each table joins on its own key, so a
    stock row without an event, type, code or resource yields nothing. Several
    codes can serve one stock row; ``primary_code`` marks the greatest, which wins
    when the rows are merged into one record per stock.
    """
    joined = (stock.join(events, "event_id").join(types, "event_type_id")
              .join(codes, "event_type_id").join(resources, "resource_id"))
    greatest = joined.groupBy("stock_id").agg(F.max("code").alias("_top"))
    return joined.join(greatest, "stock_id").select(
        "stock_id", "event_id", "quantity", "used", "reserved", "active", "segment", "event_type_id",
        "event_type", "starts", "off_sale", "code", "resource_id", "resource",
        (F.col("code") == F.col("_top")).alias("primary_code"))
