"""Reconciliation of code lists (allocation segments, event types, resources).

Each list is given as a full snapshot of ``(list, code, label)`` on both sides.
A code only in the wanted snapshot is inserted, one with another label is
relabelled, one only in the current list is deleted. Deleting on absence is only
right for a full snapshot; a changes-only extract would delete everything it
omits, so callers must pass the whole list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_code_lists(wanted: DataFrame, current: DataFrame) -> DataFrame:
    """One row per (list, code) on either side with ``action`` and old and new label.

    Labels are compared after trimming; a code listed twice on one side keeps its
    greatest label. A list with no wanted rows at all is left alone, so a missing
    snapshot never empties a list.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return (df.filter(F.col("code").isNotNull())
                .groupBy("list", "code").agg(F.max(F.trim("label")).alias(name)))

    w, c = side(wanted, "new_label"), side(current, "old_label")
    lists = wanted.select("list").distinct().withColumn("_list_given", F.lit(True))
    joined = w.join(c, ["list", "code"], "full_outer").join(lists, "list", "left")
    given = F.coalesce("_list_given", F.lit(False))
    action = (F.when(F.col("old_label").isNull() & F.col("new_label").isNotNull(), F.lit("insert"))
              .when(F.col("new_label").isNull() & ~given, F.lit("keep"))
              .when(F.col("new_label").isNull(), F.lit("delete"))
              .when(~F.col("new_label").eqNullSafe(F.col("old_label")), F.lit("relabel"))
              .otherwise(F.lit("keep")))
    return joined.select("list", "code", "old_label", "new_label", action.alias("action"))
