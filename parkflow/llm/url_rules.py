"""Block and allow rules for URLs by a sort-merge range join, in DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The part after the first :// up to /, ? or #, with A to Z lower-cased; "" without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ? or #; "" without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Reversed host labels, then the path; 0x01 sorts before every character of either."""
    return F.concat(F.array_join(labels, "\x01"), F.lit("\x01\x01"), path)


def judge_urls(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url", default: str = "allow", slices: int = 64) -> DataFrame:
    """The longest rule that fits each URL, and its verdict.

    rules: host, path, verdict. A rule fits its host and all subdomains if the URL's path starts
    with its path. Of several, the longest host and path together wins, then the longest host.
    Rules with a null host or path fit nothing; of rules with equal host and path, the least
    verdict holds.

    With the host's labels reversed, everything that a rule fits lies in one interval of keys: the
    rule's key is their prefix. A URL has one key for each of its host's suffixes. Keys and rules
    are sorted together and swept in order. Each rule carries the stack of rules whose interval
    holds it, so the last rule before a key, or the nearest of its stack, is the longest that fits.
    URLs are dealt to `slices` sweeps by hash, each of which has every rule; a host with many pages
    is no hot key, and each distinct URL is swept once per page id.

    Null URLs and those without :// have an empty host and path and get the default. Repeated rows
    stay. An empty rule table gives all the default.
    """
    clean = rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    clean = clean.withColumn("key", _key(F.reverse(F.split("host", r"\.")), F.col("path")))
    inner, outer = clean.alias("inner"), clean.alias("outer")
    # A rule's stack: the rules on the same host whose path is a prefix of its own, itself included.
    stacks = inner.join(outer, F.expr("inner.host = outer.host and startswith(inner.path, outer.path)")).groupBy("inner.key").agg(
        F.array_sort(F.collect_list(F.struct(F.length("outer.key").alias("size"), F.col("outer.key").alias("key"), F.col("outer.host").alias("host"), F.col("outer.path").alias("path"), F.col("outer.verdict").alias("verdict")))).alias("stack"))
    stacks = stacks.select(F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "key", F.lit(0).alias("kind"), "stack",
                           *[F.lit(None).cast(t).alias(c) for c, t in (("id", pages.schema[page_id].dataType), ("host", "string"), ("path", "string"), ("copies", "long"))])
    distinct = pages.select(F.col(f"`{page_id}`").alias("id"), url_host(F.col(f"`{url}`")).alias("host"), url_path(F.col(f"`{url}`")).alias("path")) \
        .groupBy("id", "host", "path").agg(F.count("*").alias("copies"))
    labels = F.reverse(F.split("host", r"\."))
    points = distinct.withColumn("key", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: _key(F.slice(labels, 1, n), F.col("path")))))
    points = points.select(F.pmod(F.xxhash64("id", "host", "path"), F.lit(slices)).cast("int").alias("slice"), "key", F.lit(1).alias("kind"),
                           F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack"), "id", "host", "path", "copies")
    sweep = Window.partitionBy("slice").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = stacks.unionByName(points).withColumn("open", F.last("stack", ignorenulls=True).over(sweep)).where("kind = 1")
    nearest = F.try_element_at(F.filter("open", lambda rule: F.startswith(F.col("key"), rule["key"])), F.lit(-1))
    length = F.when(F.col("fit").isNotNull(), F.struct(F.length(F.concat("fit.host", "fit.path")), F.length("fit.host")))
    best = swept.withColumn("fit", nearest).groupBy("id", "host", "path").agg(F.max("copies").alias("copies"), F.max_by("fit", length).alias("fit"))
    return best.select(F.col("id").alias(page_id), "host", "path", F.concat("fit.host", "fit.path").alias("rule"), F.coalesce("fit.verdict", F.lit(default)).alias("verdict"),
                       F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")).drop("copy")
