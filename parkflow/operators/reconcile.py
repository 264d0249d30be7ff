"""Reconciliation of a wanted state (the shop) against the CRM's current state.

Each diff is one full outer join on the pair, giving an action per pair, so the
two sides are shuffled once and never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconcile_pairs(wanted: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set diff of distinct pairs: ``add`` (wanted only), ``keep`` (both), ``remove`` (current only).

    An empty wanted side means the extract failed or is partial, so nothing is
    removed: every current pair is kept.
    """
    keys = list(keys)
    w = wanted.select(*keys).distinct().withColumn("_w", F.lit(True))
    c = current.select(*keys).distinct().withColumn("_c", F.lit(True))
    wanted_empty = w.limit(1).count() == 0
    joined = w.join(c, keys, "full_outer")
    in_w, in_c = F.col("_w").isNotNull(), F.col("_c").isNotNull()
    if wanted_empty:
        action = F.lit("keep")
    else:
        action = F.when(in_w & in_c, "keep").when(in_w, "add").otherwise("remove")
    return joined.select(*keys, action.alias("action"))


def reconcile_multiset(wanted: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Multiset diff: counts per pair on both sides and how many to add or remove.

    Surplus duplicates on the current side are removed; an empty wanted side
    removes every current row.
    """
    keys = list(keys)
    w = wanted.groupBy(*keys).agg(F.count("*").alias("wanted_count"))
    c = current.groupBy(*keys).agg(F.count("*").alias("current_count"))
    joined = w.join(c, keys, "full_outer")
    wc = F.coalesce("wanted_count", F.lit(0)).cast("bigint")
    cc = F.coalesce("current_count", F.lit(0)).cast("bigint")
    return joined.select(*keys, wc.alias("wanted_count"), cc.alias("current_count"),
                         F.greatest(wc - cc, F.lit(0)).alias("to_add"),
                         F.greatest(cc - wc, F.lit(0)).alias("to_remove"))


def link_pairs(links: DataFrame, kind: str, source: str, other: str) -> DataFrame:
    return (links.filter((F.col("link_kind") == kind) & (F.col("source") == source))
            .select("product_id", F.col("other_id").alias(other)))


def reconcile_links(links: DataFrame, products: DataFrame, kind: str, other: str,
                    published_only: bool = False) -> DataFrame:
    """Diff shop links of one kind against the CRM's; wanted links need an existing product.

    With ``published_only`` only published products count on the wanted side, so
    unpublished products lose their links.
    """
    existing = products.filter(F.col("published")) if published_only else products
    wanted = link_pairs(links, kind, "shop", other).join(
        existing.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    current = link_pairs(links, kind, "crm", other)
    return reconcile_pairs(wanted, current, ["product_id", other])
