"""Removal of repeated word passages by anchors at the positions of a difference cover.

Words 0, 1, 3 and 9 of every 13 form a difference cover: for any two positions there is a shift
below 13 that brings both onto it. So two equal runs of 20 words share an aligned anchor of 8 words,
though only 4 of 13 positions are hashed. Documents whose anchors all are unique hold no repeats.
Only around shared anchors are matches extended to whole windows and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parkflow.llm.blocks import ask, deal, flags, in_order, keys_seen_earlier, shared_keys, to_blocks, with_answers
from parkflow.llm.text import covered, ragged, slices, span_hashes, window_hashes, window_starts, word_spans

PERIOD, COVER = 13, (0, 1, 3, 9)


def _words(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and each document's offsets."""
    hashes, rows, total = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)], 0
    for _, _, buf, offsets in slices(docs["text"]):
        starts, ends, per_row = word_spans(buf, offsets)
        hashes.append(span_hashes(buf, starts, ends))
        rows.append(per_row[1:] + total)
        total += len(starts)
    return np.concatenate(hashes), np.concatenate(rows)


class PassageRules:
    """What one block asks and decides; `size` is the least number of words of a repeat."""

    def __init__(self, size: int, buckets: int):
        self.size, self.buckets, self.anchor = size, buckets, size - PERIOD + 1

    def anchors(self, words, rows):
        """Positions of the anchors, their distinct hashes, and each anchor's number among these."""
        at = window_starts(rows, self.anchor)
        at = at[np.isin((at - np.repeat(rows[:-1], np.diff(rows))[at]) % PERIOD, COVER)]
        keys, number, count = np.unique(window_hashes(words, self.anchor)[at], return_inverse=True, return_counts=True)
        return at, keys, number, count

    def ask_anchors(self, docs, _):
        _, keys, _, _ = self.anchors(*_words(docs))
        for bucket, part in deal(keys, self.buckets):
            yield bucket, (part & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes()

    def windows(self, words, rows, answers):
        """Starts of the windows that hold a shared anchor, and the distinct hashes of these windows."""
        at, keys, number, count = self.anchors(words, rows)
        shared = (flags(deal(keys, self.buckets), answers, len(keys)) | (count > 1))[number]
        near = np.zeros(len(words) + 1, np.int32)
        np.add.at(near, np.maximum(at[shared] - PERIOD + 1, 0), 1)
        np.add.at(near, at[shared] + 1, -1)
        starts = window_starts(rows, self.size)
        starts = starts[np.cumsum(near)[starts] > 0]
        keys, first, number = np.unique(window_hashes(words, self.size)[starts] if len(starts) else np.empty(0, np.uint64), return_index=True, return_inverse=True)
        return starts, keys, first, number


def find_repeats(docs: DataFrame, size: int = 20, doc_id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame, PassageRules]:
    """Blocks of documents, answers to all their questions, and the rules to read them by."""
    blocks, n = to_blocks(docs, doc_id, text)
    rules = PassageRules(size, n)
    anchors = ask(blocks, None, rules.ask_anchors, shared_keys, n)

    def ask_windows(docs, answers):
        _, keys, _, _ = rules.windows(*_words(docs), answers)
        for bucket, part in deal(keys, n):
            yield bucket, part.tobytes()

    windows = ask(blocks, anchors, ask_windows, keys_seen_earlier, n)
    both = anchors.unionByName(windows.selectExpr("block", f"bucket + {n} as bucket", "payload"))
    return blocks, both, rules


def remove_repeated_passages(docs: DataFrame, size: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word covered by a run of `size` words that also starts earlier.

    Earlier is a smaller doc_id, or the same document further in front. All runs are judged on the
    input. Words are what white space separates. Returns doc_id, n_words, n_removed and the kept
    words joined by one space (kept_text). Null and empty texts have no words. Repeated rows
    of one id count as separate documents, the later ones being repeats. Null ids come last.
    """
    blocks, answers, rules = find_repeats(docs, size, doc_id, text)

    def work(docs: pa.Table, got: dict[int, bytes], _: int) -> pa.Table:
        docs = in_order(docs)
        words, rows = _words(docs)
        anchors = {b: p for b, p in got.items() if b < rules.buckets}
        windows = {b - rules.buckets: p for b, p in got.items() if b >= rules.buckets}
        starts, keys, first, number = rules.windows(words, rows, anchors)
        again = flags(deal(keys, rules.buckets), windows, len(keys))[number]
        own = np.ones(len(starts), bool)
        own[first] = False
        gone = covered(len(words), starts[again | own], size)
        texts, done = [], 0
        for _, _, buf, offsets in slices(docs["text"]):
            s, e, per_row = word_spans(buf, offsets)
            texts += kept_words(buf, s, e, per_row, ~gone[done : done + len(s)])
            done += len(s)
        removed = np.concatenate([[0], np.cumsum(gone)])[rows]
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(np.diff(rows), pa.int64()), "n_removed": pa.array(np.diff(removed), pa.int64()),
                         "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})

    return with_answers(blocks, answers, work, "doc_id long, n_words long, n_removed long, kept_text string")


def kept_words(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray, per_row: np.ndarray, keep: np.ndarray) -> list[bytes]:
    """The kept words of each row, joined by one space."""
    lengths = np.where(keep, ends - starts + 1, 0)
    total = np.concatenate([[0], np.cumsum(lengths)])
    out = np.append(buf, np.uint8(32))[ragged(starts, lengths)]
    out[total[1:][keep] - 1] = 32
    out = out.tobytes()
    return [out[a : b - 1] if b > a else b"" for a, b in zip(total[per_row[:-1]].tolist(), total[per_row[1:]].tolist())]
