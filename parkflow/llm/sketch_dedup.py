"""Near-duplicate documents by banded min-hashes, odd sketches and a check on full sets.

1. One pass over the texts gives every document the hash of its n-gram set and keys of bands of
   min-hashes. Equal sets become one, and only sets that share a band with another go on.
2. These get an odd sketch: the parity of a thousand min-hashes in 256 bytes. Sets of one band are
   compared by sketches. Every set proposes its most similar partner, and the proposals that hold on the
   full sets tie most copies together.
3. What shares a band but is not connected yet is compared once more, in places of bounded size. Only
   rows outside a band's main component ask, so a large group of copies is not compared with itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm.ngram_join import shingles
from parkflow.llm.text import mix
from parkflow.operators.graph import components

SKETCH_BITS = 2048
SKETCH_SAMPLES = 1024
#: Rows of a band that are compared in one place.
PLACE = 1024
BAND_ROWS = 5


def band_count(percent: int) -> int:
    """How many bands of min-hashes find all but one in a million pairs at the threshold."""
    return math.ceil(math.log(1e-6) / math.log1p(-((percent / 100 - 1e-9) ** BAND_ROWS)))


def most_bits(percent: int) -> int:
    """Bits in which the odd sketches of a pair at the threshold differ at most, by five standard deviations."""
    same, half = percent / 100, SKETCH_BITS / 2
    differ = SKETCH_SAMPLES * (1 - same)
    stay = math.exp(-2 * differ / half)  # how far one more difference still shows
    spread = math.hypot(2 * stay * math.sqrt(differ * same), math.sqrt(half / 2 * (1 - stay * stay) * (1 - stay)))
    return math.ceil(half * (1 - stay) + 5 * spread)


def min_hashes(sets: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """`count` min-hashes of every set; none of the sets is empty."""
    factors = np.random.default_rng(20).integers(1 << 20, 1 << 32, count, np.uint32) | np.uint32(1)
    out = np.empty((len(rows) - 1, count), np.uint32)
    short = (mix(sets) >> np.uint64(32)).astype(np.uint32)
    lo = 0
    while lo < len(rows) - 1:  # runs of sets that fit the processor's cache
        hi = max(lo + 1, int(np.searchsorted(rows, rows[lo] + (1 << 16), "right")) - 1)
        part, at = short[rows[lo] : rows[hi]], rows[lo:hi] - rows[lo]
        for k, factor in enumerate(factors):
            out[lo:hi, k] = np.minimum.reduceat(part * factor, at)
        lo = hi
    return out


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """The parity of how many (sample, value) pairs fall on each bit, in 64-bit words."""
    n, k = samples.shape
    bits = mix(samples.astype(np.uint64) + (np.arange(k, dtype=np.uint64) << np.uint64(32))) >> np.uint64(32)
    cell = (bits % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(n)[:, None] * SKETCH_BITS
    odd = np.bincount(cell.ravel(), minlength=n * SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64).reshape(n, -1)


def band_keys(samples: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for every `rows` min-hashes and their place."""
    n, k = samples.shape
    parts = samples.reshape(n, k // rows, rows).astype(np.uint64)
    key = np.broadcast_to(np.arange(k // rows, dtype=np.uint64), parts.shape[:2])
    for r in range(rows):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, r])
    return key.view(np.int64)


SIGNED = "doc_id long, text_hash long, n_shingles long, set_hash binary, bands array<long>"


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """n_shingles, set_hash and bands of every document (doc_id, text, text_hash); null but for the first without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, rows = shingles(pa.Table.from_batches([batch]), size)
            n = np.diff(rows)
            hashes, bands = np.full(len(n), None, object), np.full(len(n), None, object)
            full = np.flatnonzero(n)
            if len(full):
                at = rows[np.append(full, len(n))]
                whole = np.stack([np.bitwise_xor.reduceat(mix(sets * np.uint64(f)), at[:-1]) for f in (2654435769, 3266489917)], 1)
                for i, own, keys in zip(full, whole, band_keys(min_hashes(sets, at, band_count(percent) * BAND_ROWS), BAND_ROWS)):
                    hashes[i], bands[i] = own.tobytes(), keys
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], pa.array(n, pa.int64()), pa.array(hashes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                             names=["doc_id", "text_hash", "n_shingles", "set_hash", "bands"])

    return docs.select("doc_id", "text", "text_hash").mapInArrow(sign, SIGNED)


def sketched(texts: DataFrame, size: int) -> DataFrame:
    """The n-grams and the odd sketch of every text (id, text); each has words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, rows = shingles(pa.Table.from_batches([batch]), size)
            odd = odd_sketches(min_hashes(sets, rows, SKETCH_SAMPLES)) if batch.num_rows else ()
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(sets.view(np.int64))), pa.array([o.tobytes() for o in odd], pa.binary())],
                                             names=["id", "grams", "sketch"])

    return texts.select("id", "text").mapInArrow(sketch, "id long, grams array<long>, sketch binary")


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The rows of each place (band, place), which lie together; a place has a bounded number of rows."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        starts = _starts(table)
        yield from _columns(table.slice(0, starts[-1]), starts)
        held = table.slice(starts[-1])
    if held is not None and held.num_rows:
        yield from _columns(held, np.array([0, held.num_rows]))


def _starts(table: pa.Table) -> np.ndarray:
    band, place = table["band"].to_numpy(), table["place"].to_numpy()
    return np.flatnonzero(np.append(True, (band[1:] != band[:-1]) | (place[1:] != place[:-1]))[: len(band)]) if len(band) else np.zeros(1, np.int64)


def _columns(table: pa.Table, starts: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    if not table.num_rows:
        return
    columns = [table[c].to_numpy() for c in ("band", "id", "part", "asks", "held")]
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(table.num_rows, -1)
    bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    for lo, hi in zip(starts, np.append(starts[1:], table.num_rows)):
        if hi - lo > 1:
            yield (*(c[lo:hi] for c in columns), sketches[lo:hi], bands[lo:hi])


def propose(members: DataFrame, limit: int, best_only: bool) -> DataFrame:
    """Pairs (a, b) of sets in one place, of different parts, whose sketches differ in `limit` bits at most, with that distance.

    Rows with `asks` are compared with those that are `held`. With best_only a row proposes its nearest partner of a lower id alone;
    else a pair is proposed in the first band that it shares.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for band, ids, parts, asks, held, sketches, bands in _places(batches):
            ask, hold = np.flatnonzero(asks), np.flatnonzero(held)
            for at in range(0, len(ask), 128):
                rows = ask[at : at + 128]
                far = np.bitwise_count(sketches[rows, None] ^ sketches[None, hold]).sum(2, dtype=np.int32)
                far[parts[rows, None] == parts[None, hold]] = SKETCH_BITS + 1
                if best_only:
                    far[ids[rows, None] <= ids[None, hold]] = SKETCH_BITS + 1
                    near = far.argmin(1)
                    i = np.flatnonzero(far[np.arange(len(rows)), near] <= limit)
                    j = near[i]
                else:
                    i, j = np.nonzero(far <= limit)
                    first = (bands[rows[i]] == bands[hold[j]]).argmax(1)
                    here = bands[rows[i], first] == band[0]
                    i, j = i[here], j[here]
                if len(i):
                    yield pa.RecordBatch.from_arrays([pa.array(ids[rows[i]]), pa.array(ids[hold[j]]), pa.array(far[i, j])], names=["a", "b", "far"])

    dealt = members.repartition("band", "place").sortWithinPartitions("band", "place")
    return dealt.mapInArrow(compare, "a long, b long, far int")


def near_duplicates(docs: DataFrame, folder: str, size: int = 5, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every document.

    Two documents link when their sets of `size`-word n-grams (A to Z lower-cased) have a Jaccard similarity of
    `percent` or more; a shorter text is one n-gram. component_id is the least doc_id reachable by links, and
    the document that has it is kept. A pair at the threshold is found with a probability of all but about one in
    a million, a closer one more surely; what is linked is checked on the full sets. A null or empty text links with nothing. A
    document with a null id lends its links to others, but has a null component unless it shares one with an id, and
    is not kept then. Repeated rows stay. `folder` must be new and shared by all executors; tables go there.
    """
    spark, limit = docs.sparkSession, most_bits(percent)

    def saved(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    signed = saved(signatures(rows, size, percent), "signed")
    sets = saved(signed.where("set_hash is not null").groupBy("set_hash")
                 .agg(F.min(F.struct("doc_id", "text_hash")).alias("holder"), F.min("bands").alias("bands"))
                 .withColumn("id", F.monotonically_increasing_id()), "sets")

    # Bands that several sets share.
    banded = sets.select("id", F.explode("bands").alias("band"))
    crowded = banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    near = saved(banded.join(crowded, "band"), "near")

    # Their n-grams and sketches, from one document each.
    chosen = sets.join(near.select("id").distinct(), "id", "left_semi").select("id", "holder.*")
    texts = rows.join(chosen, rows.doc_id.eqNullSafe(chosen.doc_id) & (rows.text_hash == chosen.text_hash)).select("id", "text")
    compared = saved(sketched(texts, size).dropDuplicates(["id"]), "compared")
    sketches = compared.select("id", "sketch").join(sets.select("id", "bands"), "id")

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = compared.select(F.col("id").alias("a"), F.col("grams").alias("left"))
        right = compared.select(F.col("id").alias("b"), F.col("grams").alias("right"))
        both = F.size(F.array_intersect("left", "right"))
        return (pairs.select("a", "b").join(left, "a").join(right, "b")
                .where(100 * both >= percent * (F.size("left") + F.size("right") - both)).select("a", "b"))

    # First every set and its nearest partner. A crowded band is dealt to several places.
    place = F.pmod(F.xxhash64("id"), F.ceil(F.col("members") / PLACE)).alias("place")
    alone = near.select("band", place, "id", F.col("id").alias("part"), F.lit(True).alias("asks"), F.lit(True).alias("held")).join(sketches, "id")
    first = propose(alone, limit, True).groupBy("a").agg(F.min_by("b", F.struct("far", "b")).alias("b"))
    links = saved(confirmed(first), "links")
    parts = components(links, f"{folder}/parts")

    # Then whatever lies outside the main part of its band, against all of the band.
    placed = near.join(parts, "id", "left").select("band", "id", F.coalesce("component", "id").alias("part"))
    sizes = placed.groupBy("band", "part").agg(F.count("*").alias("rows"))
    mixed = (sizes.groupBy("band").agg(F.max_by("part", F.struct("rows", "part")).alias("main"), F.sum("rows").alias("all"), F.max("rows").alias("most"))
             .where("most < all").selectExpr("band", "main", "ceil(all / {0}) as held_places".format(PLACE), "ceil((all - most) / {0}) as ask_places".format(PLACE)))
    open_rows = saved(placed.join(mixed, "band"), "open")
    own = F.pmod(F.xxhash64("id"), F.col("held_places"))
    other = F.pmod(F.xxhash64("id"), F.col("ask_places"))
    held = open_rows.select("band", "id", "part", F.lit(False).alias("asks"), F.lit(True).alias("held"),
                            F.explode(F.transform(F.sequence(F.lit(0), F.col("ask_places") - 1), lambda i: own * F.col("ask_places") + i)).alias("place"))
    asks = open_rows.where("part != main").select("band", "id", "part", F.lit(True).alias("asks"), F.lit(False).alias("held"),
                                                  F.explode(F.transform(F.sequence(F.lit(0), F.col("held_places") - 1), lambda i: i * F.col("ask_places") + other)).alias("place"))
    later = propose(held.unionByName(asks).join(sketches, "id"), limit, False)
    later = saved(later.selectExpr("greatest(a, b) as a", "least(a, b) as b", "far").distinct(), "later")
    whole = components(links.unionByName(confirmed(later)), f"{folder}/whole")

    named = sets.select("id", "set_hash", "holder.doc_id").join(whole, "id", "left").withColumn("component", F.coalesce("component", "id"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("set_hash", "component_id")
    return (signed.join(named, "set_hash", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
