"""Cross-entropy difference of documents between a target and a background language model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm.blocks import ROW, ask, block_ranges, deal, in_order, with_answers
from parkflow.llm.text import lower, slices, span_hashes, word_spans

UNKNOWN, FIRST = np.uint64(0), np.uint64(1)
#: Word frequencies travel as one byte each: minus their logarithm, in steps of 0.1. The last value marks unknown words.
STEP, UNSURE = 0.1, 255
#: Frequency of an unknown word where a model has no count to go by.
UNSEEN = np.uint8(-np.log(0.01) / STEP)
#: Larger blocks hold fewer distinct word pairs in all.
PAIR_BLOCK_BYTES = 12 << 20
_TARGETS = -1
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _words(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words, rows, total = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for _, _, buf, offsets in slices(docs["text"]):
        buf = lower(buf)
        starts, ends, per_row = word_spans(buf, offsets)
        words.append(span_hashes(buf, starts, ends))
        rows.append(per_row[1:] + total)
        total += len(starts)
    return np.concatenate(words), np.concatenate(rows)


def other_half(blocks: list[int], sizes: list[int], number: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each entry of a bucket, the count of its key in the blocks of the other half (odd or even)."""
    half = np.repeat(np.array(blocks) % 2, sizes)
    totals = np.stack([np.bincount(number, counts * (half != h)) for h in (0, 1)])
    return totals[half, number]


class Models:
    """Two bigram models over one vocabulary: the words that the target texts hold twice or more.

    A word's probability after another mixes the counts of the pair with `smoothing` imaginary
    occurrences, dealt by the word's own frequency. total: words of all documents, about.
    Blocks with odd and even numbers are scored by each other's counts, so no document meets its own.
    """

    def __init__(self, buckets: int, share: float, smoothing: float, total: float):
        self.buckets, self.share, self.smoothing, self.total = buckets, share, smoothing, total

    def words(self, docs, answers):
        """Word hashes, document offsets, and 1 for each word of a target document."""
        words, rows = _words(docs)
        ids = np.array([-1 if i is None else i for i in docs["doc_id"].to_pylist()], np.int64)
        target = np.isin(ids, np.frombuffer(answers.get(_TARGETS, b""), np.int64))
        return words, rows, np.repeat(target, np.diff(rows)).astype(np.int64)

    def ask_words(self, docs, answers):
        words, _, target = self.words(docs, answers)
        keys, number = np.unique(words, return_inverse=True)
        every, own = np.bincount(number, minlength=len(keys)), np.bincount(number, target, len(keys))
        for bucket, k, a, t in deal(keys, self.buckets, every, own):
            yield bucket, np.stack([k & ~_HIGH, a, t]).astype(np.uint32).tobytes()

    def judge_words(self, blocks, payloads):
        """For each word, its frequency in the target and in the background, or that it is unknown."""
        parts = [np.frombuffer(p, np.uint32).reshape(3, -1) for p in payloads]
        keys, every, own = np.concatenate(parts, axis=1)
        number, sizes = np.unique(keys, return_inverse=True)[1], [p.shape[1] for p in parts]
        known = np.bincount(number, own)[number] >= 2
        every, own = (other_half(blocks, sizes, number, c) for c in (every, own))
        logs = np.log(np.stack([np.maximum(own, 0.5) / self.share, np.maximum(every, 0.5)]) * 2 / self.total)
        logs = np.clip(np.round(-logs / STEP), 0, UNSURE - 1)
        logs[:, ~known] = UNSURE
        return [x.astype(np.uint8).tobytes() for x in np.split(logs, np.cumsum(sizes)[:-1], axis=1)]

    def bigrams(self, docs, answers):
        """Distinct bigrams (half the hash of the first word, half of the second) with the frequencies
        of the second word, their number at each word, offsets and targets."""
        words, rows, target = self.words(docs, answers)
        keys, number = np.unique(words, return_inverse=True)
        logs = np.concatenate([np.empty((2, 0), np.uint8), *(np.frombuffer(answers[b], np.uint8).reshape(2, -1) for b, _ in deal(keys, self.buckets))], axis=1)
        known = logs[0] != UNSURE
        words, logs = np.where(known[number], words, UNKNOWN), np.where(known, logs, UNSEEN)[:, number]
        before = np.concatenate([[FIRST << np.uint64(32)], words[:-1]])[: len(words)]
        before[rows[:-1][rows[:-1] < len(words)]] = FIRST << np.uint64(32)
        keys, at, number = np.unique(before & _HIGH | words >> np.uint64(32), return_index=True, return_inverse=True)
        return keys, logs[:, at], number, rows, target

    def ask_bigrams(self, docs, answers):
        keys, logs, number, _, target = self.bigrams(docs, answers)
        every, own = np.bincount(number, minlength=len(keys)), np.bincount(number, target, len(keys))
        for bucket, *parts in deal(keys, self.buckets, every.astype(np.uint32), own.astype(np.uint32), *logs):
            yield bucket, b"".join(p.tobytes() for p in parts)

    def judge_bigrams(self, blocks, payloads):
        """For each bigram, its loss in the target model less that in the background model."""
        sizes = [len(p) // 18 for p in payloads]

        def column(kind, skip):
            return np.concatenate([np.frombuffer(p, kind, n, skip * n) for p, n in zip(payloads, sizes)])

        keys = column(np.uint64, 0)
        number, context = (np.unique(k, return_inverse=True)[1] for k in (keys, keys >> np.uint64(32)))
        # Counts of all documents are brought to the size of the target, so smoothing weighs the same.
        loss = []
        for counts, word in ((column(np.uint32, 12), 16), (column(np.uint32, 8) * self.share, 17)):
            before, pair = (other_half(blocks, sizes, k, counts) for k in (context, number))
            loss.append(np.log((before + self.smoothing) / (pair + self.smoothing * np.exp(-STEP * column(np.uint8, word)))))
        return [x.tobytes() for x in np.split((loss[0] - loss[1]).astype(np.float16), np.cumsum(sizes)[:-1])]


def cross_entropy_difference(docs: DataFrame, targets: DataFrame, smoothing: float = 20.0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words and score: mean loss per word in the target model less that in the background model.

    The lower the score, the more a document reads like the target texts, which are the documents whose
    ids `targets` (doc_id) lists; the background is all documents. Both are bigram models over the same
    vocabulary with the same smoothing; other words count as one. Nothing is sampled or capped: counts
    and losses travel between blocks of documents, and no model has to fit one machine.
    A document without words, null text included, and every document if there are no targets, scores 0.
    Repeated rows stay; null ids are never targets.
    """
    rows, n, assign = block_ranges(docs, doc_id, text, PAIR_BLOCK_BYTES, least=2)
    wanted = targets.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    share = wanted.count() / max(1, docs.count())
    if not share:
        return docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.size(F.filter(F.split(F.coalesce(F.col(f"`{text}`"), F.lit("")), "[ \t-\r]+"), lambda w: w != "")).cast("long").alias("n_words"), F.lit(0.0).alias("score"))
    total = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / 6 + 1
    blocks, models = assign(rows), Models(n, share, smoothing, total)

    def listed(key: tuple[pa.Scalar, ...], ids: pa.Table) -> pa.Table:
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "bucket": pa.array([_TARGETS], pa.int32()), "payload": pa.array([ids["doc_id"].to_numpy().tobytes()], pa.binary())})

    marked = assign(wanted).groupBy("block").applyInArrow(listed, ROW)
    known = marked.unionByName(ask(blocks, marked, models.ask_words, models.judge_words, n))
    losses = ask(blocks, known, models.ask_bigrams, models.judge_bigrams, n).selectExpr("block", f"bucket + {n} as bucket", "payload")

    def work(docs: pa.Table, answers: dict, _: int) -> pa.Table:
        docs = in_order(docs)
        keys, _, number, rows, _ = models.bigrams(docs, answers)
        loss = np.concatenate([np.empty(0, np.float16), *(np.frombuffer(answers[b + n], np.float16) for b, _ in deal(keys, n))])
        total = np.concatenate([[0.0], np.cumsum(loss[number], dtype=np.float64)])
        return pa.table({"doc_id": docs["doc_id"], "n_words": np.diff(rows), "score": (total[rows[1:]] - total[rows[:-1]]) / np.maximum(np.diff(rows), 1)})

    return with_answers(blocks, known.unionByName(losses), work, "doc_id long, n_words long, score double")
