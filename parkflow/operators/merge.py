"""Keyed merges of patches into target tables.

A patch carries only the fields the source set. Null in a patch column means
*unset* (keep the target's value) unless the column is listed in ``replace``
(its null clears the target) or the patch row is flagged as clearing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, patches: DataFrame, key: str, columns: Sequence[str],
           replace: Sequence[str] = (), clear_flag: str | None = None) -> DataFrame:
    """Insert or update ``target`` rows by ``key``; unset patch columns keep their value.

    One full outer join on the key; target rows without a patch pass unchanged.
    Applying the same patches twice gives the same table.
    """
    t = target.select(key, *[F.col(c).alias(f"_t_{c}") for c in columns])
    p_cols = [F.col(c).alias(f"_p_{c}") for c in columns]
    if clear_flag:
        p_cols.append(F.col(clear_flag).alias("_p_clear"))
    p = patches.select(key, F.lit(True).alias("_p_present"), *p_cols)
    joined = t.join(p, key, "full_outer")
    present = F.coalesce(F.col("_p_present"), F.lit(False))
    clears = F.coalesce(F.col("_p_clear"), F.lit(False)) if clear_flag else F.lit(False)
    out = [F.col(key)]
    for c in columns:
        new, old = F.col(f"_p_{c}"), F.col(f"_t_{c}")
        if c in replace:
            value = F.when(present, new).otherwise(old)
        else:
            value = F.when(present & clears, new).when(present, F.coalesce(new, old)).otherwise(old)
        out.append(value.alias(c))
    return joined.select(*out)


def merge_restricted(target: DataFrame, patches: DataFrame, key: str, mode: str) -> DataFrame:
    """Insert-only or update-only merge with an ``outcome`` column.

    ``insert``: target rows are ``kept`` unchanged (a patch for them is reported as
    ``kept``, not applied) and new keys are ``inserted``. ``update``: patches for
    existing keys replace them (``updated``), other target rows are ``kept`` and
    patches for unknown keys are reported as ``rejected`` and not applied.
    """
    cols = [c for c in target.columns]
    keys = target.select(key)
    if mode == "insert":
        new = patches.join(keys, key, "left_anti").select(*cols).withColumn("outcome", F.lit("inserted"))
        return target.withColumn("outcome", F.lit("kept")).unionByName(new)
    if mode == "update":
        hits = patches.join(keys, key, "left_semi").select(*cols)
        kept = target.join(hits.select(key), key, "left_anti").withColumn("outcome", F.lit("kept"))
        missed = (patches.join(keys, key, "left_anti").select(*cols)
                  .withColumn("outcome", F.lit("rejected")))
        return kept.unionByName(hits.withColumn("outcome", F.lit("updated"))).unionByName(missed)
    raise ValueError(f"unknown merge mode {mode!r}")


def soft_delete(target: DataFrame, tombstones: DataFrame, key: str = "source_id",
                state: str = "state", deleted_state: int = 1) -> DataFrame:
    """Set ``state`` to ``deleted_state`` for target rows named by tombstones; creates nothing."""
    hits = tombstones.select(F.col("entity_id").alias(key), F.lit(True).alias("_hit")).distinct()
    joined = target.join(hits, key, "left")
    return joined.withColumn(
        state, F.when(F.col("_hit"), F.lit(deleted_state)).otherwise(F.col(state))).drop("_hit")
