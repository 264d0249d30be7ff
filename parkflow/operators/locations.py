"""Dependent location codes: park, then area under the park, then sub-area under the area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_dependent_codes(rows: DataFrame, parks: DataFrame, areas: DataFrame, sub_areas: DataFrame) -> DataFrame:
    """``rows`` with each code nulled when it is not allowed under its (checked) parent.

    ``parks``: ``park``; ``areas``: ``park, area``; ``sub_areas``: ``area,
    sub_area``. A park not listed becomes null; an area is kept only under a kept
    park that allows it, and a sub-area only under a kept area that allows it, so
    a dropped code clears everything below it. ``changed`` tells whether any code
    was nulled. Each level is one left join on the allowed pairs.
    """
    p = parks.select(F.col("park").alias("_park")).distinct().withColumn("_park_ok", F.lit(True))
    a = areas.select(F.col("park").alias("_park"), F.col("area").alias("_area")).distinct() \
        .withColumn("_area_ok", F.lit(True))
    s = sub_areas.select(F.col("area").alias("_area"), F.col("sub_area").alias("_sub")).distinct() \
        .withColumn("_sub_ok", F.lit(True))
    out = (rows.withColumn("_park", F.col("park")).join(p, "_park", "left")
           .withColumn("_park", F.when(F.col("_park_ok"), F.col("_park")))
           .withColumn("_area", F.col("area")).join(a, ["_park", "_area"], "left")
           .withColumn("_area", F.when(F.col("_area_ok"), F.col("_area")))
           .withColumn("_sub", F.col("sub_area")).join(s, ["_area", "_sub"], "left")
           .withColumn("_sub", F.when(F.col("_sub_ok"), F.col("_sub"))))
    changed = (~F.col("park").eqNullSafe(F.col("_park")) | ~F.col("area").eqNullSafe(F.col("_area"))
               | ~F.col("sub_area").eqNullSafe(F.col("_sub")))
    keep = [c for c in rows.columns if c not in ("park", "area", "sub_area")]
    return out.select(*keep, F.col("_park").alias("park"), F.col("_area").alias("area"),
                      F.col("_sub").alias("sub_area"), changed.alias("changed"))
