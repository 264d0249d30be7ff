"""Connected components of a link table, by stars that shrink to one per component."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts into which the rows of one key are dealt, so that a hub's neighbours never meet in one task.
PARTS = 64


def over_key(rows: DataFrame, key: str, other: str, aggregate: Callable[[Column], Column], whole: Callable[[Column], Column], name: str) -> DataFrame:
    """``rows`` with an aggregate of ``other`` over each ``key``, joined back without bringing a key's rows together.

    Each key's rows are dealt to parts by ``other``. ``aggregate`` runs within the parts and ``whole`` over their results.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(other), F.lit(PARTS)))
    found = (dealt.groupBy(key, "_part").agg(aggregate(F.col(other)).alias("_value"))
             .select(key, "_part", whole(F.col("_value")).over(Window.partitionBy(key)).alias(name)))
    return dealt.join(found, [key, "_part"]).drop("_part")


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of every node to the least of them: the larger ones, or the smaller ones and the node."""
    near = links.select("a", "b") if not large else links.select("a", "b").unionByName(links.selectExpr("b as a", "a as b"))
    tied = over_key(near, "a", "b", F.min, F.min, "least").withColumn("least", F.least("a", "least"))
    moved = tied.where("b > a" if large else "b != least").selectExpr("b as a", "least as b")
    return (moved if large else moved.unionByName(tied.selectExpr("a", "least as b"))).where("a != b").distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component) for every id that occurs in the links a, b; component is its least connected id.

    Each round is written below ``folder``, so lost executors cost one round at most. Rounds grow with
    the logarithm of the longest chain.
    """
    spark = links.sparkSession
    links.selectExpr("greatest(a, b) as a", "least(a, b) as b").where("a != b").distinct().write.parquet(f"{folder}/0")
    state, turn = None, 0
    while True:
        links = spark.read.parquet(f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.selectExpr("a as id", "b as component").unionByName(links.selectExpr("b as id", "b as component").distinct())
        state, turn = now, turn + 1
        _star(_star(links, True), False).write.parquet(f"{folder}/{turn}")
