"""Phrases whose words belong together, mined in shards and then counted exactly.

A phrase with enough occurrences overall has its share of them in at least one shard. Every shard is mined
completely at that lower support, by hashes of its phrases, so rare phrases never travel as text. What is
frequent in any shard is a candidate, and all candidates are counted over the whole corpus, as text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parkflow.llm.memory import then_release
from parkflow.llm.text import lower, mix, ragged, rows_of, slices, span_hashes, window_hashes, word_spans

SHARDS = 3
BLOCK_BYTES = 12 << 20
#: Small slices keep the arrays of all their phrases small.
SLICE_BYTES = 1 << 20
#: Blocks for each bucket of hashes, so that their exchange has few rows.
BLOCKS_PER_BUCKET = 4

#: Characters that end a piece of text; no phrase crosses one.
ENDS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
IN_WORD = ~ENDS & ~np.isin(np.arange(256), list(b" \t"))


class Phrases:
    """All phrases of a run of rows: their hashes, first words and lengths in words.

    `lang` numbers the language of each row; `salt` sets equal words of different languages apart.
    """

    def __init__(self, buf: np.ndarray, offsets: np.ndarray, lang: np.ndarray, salt: np.ndarray, longest: int):
        self.buf = lower(buf)
        self.starts, self.ends, rows = word_spans(self.buf, offsets, IN_WORD)
        row = rows_of(rows)
        self.lang = lang[row].astype(np.int32)
        piece = np.cumsum(ENDS[self.buf])[self.starts] + row * (len(buf) + 1)
        words = span_hashes(self.buf, self.starts, self.ends) ^ salt[self.lang]
        firsts = [np.flatnonzero(piece[: max(0, len(piece) - n + 1)] == piece[n - 1 :]) for n in range(1, longest + 1)]
        self.first = np.concatenate(firsts).astype(np.int32)
        self.size = np.repeat(np.arange(1, longest + 1, dtype=np.int8), [len(f) for f in firsts])
        self.hash = np.concatenate([mix(window_hashes(words, n)[f] + np.uint64(n)) for n, f in enumerate(firsts, 1)])

    def texts(self, at: np.ndarray) -> pa.Array:
        """The words of the phrases at these places, joined by one space each."""
        length = self.ends - self.starts + 1
        after = np.cumsum(length)
        spaced = self.buf[np.minimum(ragged(self.starts, length), len(self.buf) - 1)]
        spaced[after - 1] = ord(" ")
        lo, hi = (after - length)[self.first[at]], after[self.first[at] + self.size[at] - 1] - 1
        bounds = np.concatenate([[0], np.cumsum(hi - lo)])
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(spaced[ragged(lo, hi - lo)])).cast(pa.string())


def read_phrases(docs: pa.Table, longest: int) -> Iterator[tuple[list[str], Phrases]]:
    """The languages of a block, and the phrases of each run of its rows."""
    langs = pa.chunked_array([pa.concat_arrays([c.cast(pa.string()) for c in docs["lang"].chunks])]).combine_chunks().dictionary_encode()
    names = langs.dictionary.to_pylist()
    salt = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names], np.uint64)
    for lo, hi, buf, offsets in slices(docs["text"], SLICE_BYTES):
        yield names, Phrases(buf, offsets, langs.indices.to_numpy()[lo:hi], salt, longest)


def add_up(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ones of ordered keys, the sum of each one's counts (or how often it occurs), and where it begins."""
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    if counts is None or not len(keys):
        return keys[first], np.diff(np.append(first, len(keys))), first
    return keys[first], np.add.reduceat(counts, first), first


def different(docs: pa.Table, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The different phrase hashes of a block in order, and how often each occurs."""
    every = np.concatenate([np.empty(0, np.uint64), *(part.hash for _, part in read_phrases(docs, longest))])
    every.sort()
    return add_up(every)[:2]


def counted(docs: pa.Table, longest: int, chosen: np.ndarray) -> pa.Table:
    """lang, words, phrase and n of a block's phrases with the chosen hashes, in order, and with 0 words of all words of a language.

    Phrases are made anew for one run of rows after the other, so those that are not chosen take no memory for long.
    """
    counts, found, words = np.zeros(len(chosen), np.int64), [], [COUNTS.empty_table()]
    for names, part in read_phrases(docs, longest):
        order = np.argsort(part.hash)
        keys, n, first = add_up(part.hash[order])
        own = among(keys, chosen)
        number, at = np.searchsorted(chosen, keys[own]), order[first[own]]
        new = counts[number] == 0
        counts[number] += n[own]
        at = at[new]
        found.append((number[new], names, part.lang[part.first[at]], part.size[at], part.texts(at)))
        lang, n = np.unique(part.lang, return_counts=True)
        words.append(_table(names, lang, np.zeros(len(lang), np.int8), pa.array([""] * len(lang), pa.string()), n))
    return pa.concat_tables([*words, *(_table(*columns, counts[number]) for number, *columns in found)])


def _table(names: list[str], lang: np.ndarray, size: np.ndarray, text: pa.Array, n: np.ndarray) -> pa.Table:
    return pa.table([pa.array(names, pa.string()).take(pa.array(lang)), pa.array(size).cast(pa.int32()), text, pa.array(n, pa.int64())], schema=COUNTS)


COUNTS = pa.schema([("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])


def among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values occur in an ordered array."""
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values if len(ordered) else np.zeros(len(values), bool)


def in_buckets(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, int, int]]:
    """Bucket, start and end of the keys of every bucket that has some; a bucket is a range of hashes."""
    cuts = np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)).tolist()
    return ((b, lo, hi) for b, lo, hi in zip(range(buckets), [0, *cuts], [*cuts, len(keys)]) if hi > lo)


def frequent_in_a_shard(blocks: np.ndarray, keys: list[np.ndarray], counts: list[np.ndarray], support: int) -> np.ndarray:
    """The keys of a bucket that reach the support in one shard or more, in order."""
    found = [np.empty(0, np.uint32)]
    for shard in range(SHARDS):
        own = np.flatnonzero(blocks % SHARDS == shard)
        if len(own):
            every, n = np.concatenate([keys[i] for i in own]), np.concatenate([counts[i] for i in own]).astype(np.int32)
            order = np.argsort(every)
            different, n, _ = add_up(every[order], n[order])
            found.append(different[n >= support])
    return np.unique(np.concatenate(found))


def count_phrases(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """lang, words, phrase and n of all phrases with `least` occurrences or more; words 0 has all words of a language."""
    docs = docs.select(F.xxhash64("doc_id", "text").alias("place"), F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    blocks = max(1, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES))
    buckets, support = -(-blocks // BLOCKS_PER_BUCKET), -(-least // SHARDS)
    dealt = docs.select("lang", "text", F.pmod("place", F.lit(blocks)).cast("int").alias("block"))

    def ask(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        keys, counts = different(rows, longest)
        out = [(key[0].as_py(), b, keys[lo:hi].astype(np.uint32).tobytes(), np.minimum(counts[lo:hi], support).astype(np.uint8).tobytes()) for b, lo, hi in in_buckets(keys, buckets)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], names=["block", "bucket", "keys", "counts"])

    # Here half of a hash may stand for two phrases; the exact count tells them apart.
    def mine(_: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        keys, counts = ([np.frombuffer(k.as_buffer(), t) for k in rows[c]] for c, t in (("keys", np.uint32), ("counts", np.uint8)))
        frequent = frequent_in_a_shard(rows["block"].to_numpy(), keys, counts, support)
        return pa.table({"block": rows["block"], "bucket": rows["bucket"], "frequent": pa.array([np.packbits(among(k, frequent)).tobytes() for k in keys], pa.binary())})

    def count(_: tuple[pa.Scalar, ...], rows: pa.Table, answers: pa.Table) -> pa.Table:
        flags = dict(zip(answers["bucket"].to_pylist(), answers["frequent"]))
        keys = different(rows, longest)[0]
        chosen = [keys[lo:hi][np.unpackbits(np.frombuffer(flags[b].as_buffer(), np.uint8), count=hi - lo).astype(bool)] for b, lo, hi in in_buckets(keys, buckets)]
        del keys
        return counted(rows, longest, np.concatenate([np.empty(0, np.uint64), *chosen]))

    answers = (dealt.groupBy("block").applyInArrow(lambda key, rows: then_release(ask, key, rows), "block int, bucket int, keys binary, counts binary")
               .groupBy("bucket").applyInArrow(lambda key, rows: then_release(mine, key, rows), "block int, bucket int, frequent binary"))
    found = dealt.groupBy("block").cogroup(answers.groupBy("block")) \
        .applyInArrow(lambda key, rows, answers: then_release(count, key, rows, answers), "lang string, words int, phrase string, n long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def collocations(docs: DataFrame, folder: str, least: int = 10, longest: int = 3, top: int = 2000) -> DataFrame:
    """The `top` phrases of every language whose words occur together most, of two to `longest` words.

    Reads doc_id, lang and text of docs. A to Z are lower-cased; a phrase lies within one piece of text, ended by
    punctuation or a line's end. A phrase with a occurrences, cut into parts with l and r, scores a * a / (l * r) in
    millionths, at its lowest cut. A phrase that is half the time or more part of a longer one gives way to it.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. A null language is `und`; null and
    empty texts have no words; repeated rows count each time. `folder` must be new and shared by all executors.
    """
    count_phrases(docs, least, longest).write.parquet(f"{folder}/phrases")
    counted = docs.sparkSession.read.parquet(f"{folder}/phrases")
    known = counted.where("words > 0").select("lang", "phrase", "n")
    candidates = counted.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))

    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select("lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("left"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, char_length(left) + 2)"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    # Decimals keep the products exact.
    score = F.expr("(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(15,0)) * cast(r as decimal(15,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.expr("flatten(transform(sequence(2, words - 1), m -> transform(sequence(1, words - m + 1), i -> array_join(slice(split(phrase, ' '), i, m), ' '))))")
    inside = candidates.where("words > 2").select("lang", "a", F.explode(spans).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a").select("lang", "phrase", "a", "cut.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    words = counted.where("words = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
