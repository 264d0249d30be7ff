"""Questions that blocks of documents ask each other about shared content.

Documents are dealt to blocks by ranges of their id, so "an earlier document" is one in an earlier
block or earlier in the same block. A block sends its distinct content keys, packed in arrays and
dealt to buckets by hash; a bucket sees each key once per block, however often the key occurs, and
answers every block. Key exchange and answers stay small, and no key is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm.memory import then_release

BLOCK_BYTES = 6 << 20


def to_blocks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = BLOCK_BYTES, carry: bool = False) -> tuple[DataFrame, int]:
    """doc_id, text and block, and the number of blocks. Null ids come after all others.

    With carry, a column `others` holds the columns of docs but the text.
    """
    rows, n, assign = block_ranges(docs, doc_id, text, block_bytes)
    if carry:
        others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
        rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"), others.alias("others"))
    return assign(rows), n


def block_ranges(docs: DataFrame, doc_id: str, text: str, block_bytes: int = BLOCK_BYTES, least: int = 1) -> tuple[DataFrame, int, Callable[[DataFrame], DataFrame]]:
    """doc_id and text, the number of blocks, and a function that adds the block to a table with a doc_id."""
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    place = F.coalesce(F.col("doc_id"), F.lit(2**63 - 1)).cast("double")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(least, -(-total // block_bytes))
    cuts = sorted(set(rows.select(place.alias("place")).approxQuantile("place", [i / n for i in range(1, n)], 0.1 / n))) if n > 1 else []
    cut = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="place", outputCol="at")
    return rows, n, lambda table: cut.transform(table.withColumn("place", place)).withColumn("block", F.col("at").cast("int")).drop("place", "at")


def in_order(docs: pa.Table) -> pa.Table:
    """The documents of a block by id (null last), then text."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]) if docs.num_rows else docs


def deal(keys: np.ndarray, buckets: int, *more: np.ndarray) -> Iterator[tuple]:
    """(bucket, keys, ...) for sorted 64-bit keys; a bucket is a range of keys."""
    cuts = np.searchsorted(keys, np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64))
    for b, lo, hi in zip(range(buckets), [0, *cuts], [*cuts, len(keys)]):
        if hi > lo:
            yield (b, keys[lo:hi], *(m[lo:hi] for m in more))


def ask(blocks: DataFrame, answers: DataFrame | None, questions: Callable, judge: Callable, buckets: int) -> DataFrame:
    """One exchange: every block asks, every bucket judges.

    questions(docs, answers) gives (bucket, payload) pairs for a block, where `answers` holds the
    payloads of an earlier exchange by bucket. judge(blocks, payloads) gives one payload, or None,
    for each of a bucket's blocks. Returns rows of block, bucket and payload.
    """

    def send(docs: pa.Table, got: dict[int, bytes], block: int) -> pa.Table:
        rows = [(block, bucket, payload) for bucket, payload in questions(in_order(docs), got)]
        return _rows(rows)

    def first(key: tuple[pa.Scalar, ...], docs: pa.Table) -> pa.Table:
        return then_release(send, docs, {}, key[0].as_py())

    if answers is None:
        asked = blocks.groupBy("block").applyInArrow(first, ROW)
    else:
        asked = with_answers(blocks, answers, send, ROW)

    def reply(rows: pa.Table, bucket: int) -> pa.Table:
        rows = rows.sort_by("block")
        own = rows["block"].to_pylist()
        found = judge(own, [p.as_buffer() for p in rows["payload"]])
        return _rows([(b, bucket, p) for b, p in zip(own, found) if p is not None])

    def decide(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return then_release(reply, rows, key[0].as_py())

    return asked.groupBy("bucket").applyInArrow(decide, ROW)


def with_answers(blocks: DataFrame, answers: DataFrame, work: Callable, schema: str) -> DataFrame:
    """work(docs, answers by bucket, block) for every block that has documents."""

    def both(key: tuple[pa.Scalar, ...], docs: pa.Table, got: pa.Table) -> pa.Table:
        return then_release(work, docs, dict(zip(got["bucket"].to_pylist(), (p.as_buffer() for p in got["payload"]))), key[0].as_py())

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(both, schema)


ROW = "block int, bucket int, payload binary"


def _rows(rows: list[tuple]) -> pa.Table:
    block, bucket, payload = zip(*rows) if rows else ((), (), ())
    return pa.table({"block": pa.array(block, pa.int32()), "bucket": pa.array(bucket, pa.int32()), "payload": pa.array(payload, pa.binary())})


def shared_keys(blocks: list[int], payloads: list, dtype=np.uint32) -> list[bytes | None]:
    """For each block, the positions' flags of those of its keys that another block has too."""
    keys = [np.frombuffer(p, dtype) for p in payloads]
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    same = every[order[1:]] == every[order[:-1]]
    twice = np.zeros(len(every), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return [np.packbits(t).tobytes() if t.any() else None for t in np.split(twice, np.cumsum([len(k) for k in keys])[:-1])]


def keys_seen_earlier(blocks: list[int], payloads: list) -> list[bytes | None]:
    """For each block, flags of those of its 64-bit keys that an earlier block has too."""
    keys = [np.frombuffer(p, np.uint64) for p in payloads]
    every = np.concatenate(keys)
    order = np.argsort(every, kind="stable")
    later = np.zeros(len(every), bool)
    later[order[1:][every[order[1:]] == every[order[:-1]]]] = True
    return [np.packbits(t).tobytes() if t.any() else None for t in np.split(later, np.cumsum([len(k) for k in keys])[:-1])]


def flags(dealt: Iterator[tuple], answers: dict[int, bytes], length: int) -> np.ndarray:
    """The answers to all keys of a block, in the order in which they were dealt."""
    parts = [np.unpackbits(np.frombuffer(answers[b], np.uint8), count=len(k)).astype(bool) if b in answers else np.zeros(len(k), bool) for b, k, *_ in dealt]
    return np.concatenate(parts) if parts else np.zeros(length, bool)
