"""Removal of repeated byte strings by suffix arrays over the text around shared anchors.

Each window of 50 bytes holds one anchor, the least-hashed 16 bytes in it, so equal windows share an
anchor at the same place. A run of windows with one anchor is a segment of at most 84 bytes. Blocks of
documents exchange 16 bytes per segment: most segments are new, or whole copies of an earlier one, which
their 64-bit hashes tell. A window reaches at least 17 bytes beyond its anchor on one side, so segments that differ
can share one only if they agree that far on that side. Only these are sent as text, and each text is sent once. They
are cut into pieces of up to 8 windows, dealt to buckets by the 43 bytes that all windows of a piece hold, so a common line
with a different text behind it in every document does not fill one bucket. The suffixes of one bucket at a time are then
sorted, and neighbours with 50 equal bytes are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm.blocks import ask, deal, in_order, to_blocks, with_answers
from parkflow.llm.text import mix, ragged, slices, span_hashes, window_starts

GRAM = 16
#: Windows in a piece, at most; each has a bit in a byte.
PIECE = 8
#: Small slices keep the arrays in memory that is used again.
SLICE_BYTES = 1 << 16
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _eight(text: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    padded = np.concatenate([text, np.zeros(7, np.uint8)])
    return np.ndarray((len(text),), f"{order}u8", padded, strides=(1,))


def _in_order(major: np.ndarray, *minor: np.ndarray) -> np.ndarray:
    """Order by `major`, and by the others, the most important first, where it ties."""
    order = np.argsort(major)
    same = major[order[1:]] == major[order[:-1]]
    tied = np.flatnonzero(np.append(same, False) | np.append(False, same)) if len(order) else order
    rows = order[tied]
    order[tied] = rows[np.lexsort([x[rows] for x in (*reversed(minor), major)])]
    return order


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dense ranks of pairs of ranks below 2**32."""
    return np.unique(first << np.uint64(32) | second, return_inverse=True)[1].astype(np.uint64)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of `text` ordered by the bytes from there on, to `depth` bytes at least.

    Positions 1 and 2 of every 3 are a difference cover. Their ranks come first, by doubling. The
    other third is sorted by one byte and the rank behind it. Any two suffixes reach ranked positions
    within two bytes, so both parts merge by binary search, without comparing long ties.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    head = _eight(text, ">").astype(np.uint64)
    cover = np.flatnonzero(np.arange(n) % 3)
    rank = np.zeros(n + 2 * depth + 8, np.uint64)
    reach = 6
    rank[cover] = np.unique(head[cover] >> np.uint64(16), return_inverse=True)[1] + 1
    while reach < depth:
        rank[cover] = _ranks(rank[cover], rank[cover + reach]) + np.uint64(1)
        reach *= 2
    byte, pair = (head >> np.uint64(56)) << np.uint64(32), (head >> np.uint64(48)) << np.uint64(32)
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(byte[rest] | rank[rest + 1], kind="stable")]
    cover = cover[np.argsort(rank[cover], kind="stable")]
    one, two = cover[cover % 3 == 1], cover[cover % 3 == 2]
    before = np.searchsorted(byte[one] | rank[one + 1], byte[rest] | rank[rest + 1]) + np.searchsorted(pair[two] | rank[two + 2], pair[rest] | rank[rest + 2])
    # Suffixes that agree beyond the depth may be found out of order; any order among them will do.
    out, place = np.empty(n, np.int64), np.arange(len(rest)) + np.maximum.accumulate(before)
    out[place] = rest
    free = np.ones(n, bool)
    free[place] = False
    out[free] = cover
    return out


def classify(owner: np.ndarray, anchor: np.ndarray, segment: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """1: a smaller owner has the same segment. 2: first owner of a segment that may share a window with another owner's other segment. Else 0.

    sides: a column for the bytes before the anchor and one for those behind it, 0 where no window reaches that far.
    """
    order = _in_order(anchor, segment, owner)
    a, s, o = anchor[order], segment[order], owner[order]
    if not len(a):
        return np.empty(0, np.uint8)
    new_a = np.append(True, a[1:] != a[:-1])
    new_s = new_a | np.append(True, s[1:] != s[:-1])
    at_a, at_s = np.flatnonzero(new_a), np.flatnonzero(new_s)
    size_a = np.diff(np.append(at_a, len(a)))
    first = np.repeat(o[at_s], np.diff(np.append(at_s, len(a))))
    several = np.repeat((np.minimum.reduceat(o, at_a) != np.maximum.reduceat(o, at_a)) & (np.add.reduceat(new_s, at_a, dtype=np.int64) > 1), size_a)
    out = np.zeros(len(a), np.uint8)
    out[order[o > first]] = 1
    asked = order[several]
    for side in sides.T:
        own = asked[side[asked] > 0]
        key = anchor[own].astype(np.uint64) << np.uint64(16) | side[own]
        by_key = np.argsort(key)
        own, key = own[by_key], key[by_key]
        at = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        if len(at):
            differ = [np.minimum.reduceat(x[own], at) != np.maximum.reduceat(x[own], at) for x in (owner, segment)]
            near = own[np.repeat(differ[0] & differ[1], np.diff(np.append(at, len(own))))]
            out[near[out[near] == 0]] = 2
    return out


def earlier_windows(owner: np.ndarray, windows: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """For each segment, a bit for each of its windows that a smaller owner's segment holds too.

    text: the segments' bytes one after another; a segment of w windows has w + size - 1 bytes.
    """
    lengths = windows + size - 1
    begin = np.cumsum(lengths) - lengths
    number = np.full(len(text), -1, np.int64)
    number[ragged(begin, windows)] = np.repeat(np.arange(len(windows)), windows)
    order = suffix_array(text, size)
    order = order[number[order] >= 0]
    head = _eight(text)
    same = np.ones(max(0, len(order) - 1), bool)
    for shift in [*range(0, size - 8, 8), size - 8]:
        same &= head[order[1:] + shift] == head[order[:-1] + shift]
    out = np.zeros(len(windows), np.uint64)
    if not len(order):
        return out
    groups = np.flatnonzero(np.append(True, ~same))
    own = owner[number[order]]
    least = np.repeat(np.minimum.reduceat(own, groups), np.diff(np.append(groups, len(order))))
    at = order[own > least]
    np.bitwise_or.at(out, number[at], np.uint64(1) << (at - begin[number[at]]).astype(np.uint64))
    return out


def _sides(head: np.ndarray, anchor: np.ndarray, first: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """For each segment, hashes of half a window's other bytes before its anchor and behind it; 0 if none of its windows has them.

    head: the eight bytes from each position on. first, last: where the segment's first and last window start.
    """
    half = (size - GRAM + 1) // 2
    out = np.zeros((len(anchor), 2), np.uint16)
    for side, reach, start in ((0, anchor - first, anchor - half), (1, last + size - anchor - GRAM, anchor + GRAM + half - 8)):
        has = np.flatnonzero(reach >= half)
        at, key = start[has], np.zeros(len(has), np.uint64)
        for shift in range(0, half, 8):
            key = (key ^ head[at - shift if side else at + shift]) * _A
            key ^= key >> np.uint64(32)
        out[has, side] = np.maximum(mix(key) >> np.uint64(48), np.uint64(1))
    return out


class Segments:
    """The segments of a block: where each run of windows with one anchor lies, and its hashes."""

    def __init__(self, docs: pa.Table, size: int):
        parts, rows, total = [np.empty(0, np.uint8)], [np.zeros(1, np.int64)], 0
        found = []
        for _, _, buf, offsets in slices(docs["text"], SLICE_BYTES):
            parts.append(buf)
            rows.append(offsets[1:] + total)
            starts = window_starts(offsets, size)
            if len(starts):
                head = _eight(buf).astype(np.uint64)
                gram = head[: len(buf) - GRAM + 1] * _A + head[8 : len(buf) - 7] * _B
                gram ^= gram >> np.uint64(29)
                least = (gram * _B) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(gram), dtype=np.uint64)
                span, reach = size - GRAM + 1, 1
                while 2 * reach <= span:
                    least = np.minimum(least[:-reach], least[reach:])
                    reach *= 2
                if span > reach:
                    least = np.minimum(least[: reach - span], least[span - reach :])
                at = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
                new = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)))
                first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
                key = np.zeros(len(new), np.uint64)
                for edge in (first, last):
                    for shift in [*range(0, size - 8, 8), size - 8]:
                        key = (key ^ head[edge + shift]) * _A
                        key ^= key >> np.uint64(32)
                found.append((first + total, at[new] + total, last - first + 1, mix(gram[at[new]]), mix(key + (last - first).astype(np.uint64)), _sides(head, at[new], first, last, size)))
            total += len(buf)
        self.size, self.text, self.rows = size, np.concatenate(parts), np.concatenate(rows)
        none = (*[np.empty(0, np.int64)] * 3, np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty((0, 2), np.uint16))
        self.first, self.at, self.windows, self.anchor, self.segment, self.sides = (np.concatenate(x) for x in zip(none, *found))
        order = _in_order(self.anchor, self.segment)
        a, s = self.anchor[order], self.segment[order]
        new = np.append(True, (a[1:] != a[:-1]) | (s[1:] != s[:-1])) if len(a) else np.empty(0, bool)
        #: One occurrence of each distinct segment in order of anchors, and the number of each occurrence's.
        self.distinct = order[new]
        self.number = np.empty(len(order), np.int64)
        self.number[order] = np.cumsum(new) - 1

    def texts(self, which: np.ndarray) -> np.ndarray:
        return self.text[ragged(self.first[which], self.windows[which] + self.size - 1)]


class Pieces:
    """Some segments of a block in pieces of windows with about the same distance from the anchor.

    Equal windows have their anchor at the same place, so they lie in pieces with the same core, the bytes that all of a piece's windows hold.
    """

    def __init__(self, own: Segments, which: np.ndarray):
        first, at = own.first[which], own.at[which]
        last = first + own.windows[which] - 1
        near, far = (at - last) // PIECE, (at - first) // PIECE
        #: For each piece: the number of its segment, and the place of its first window there.
        self.segment = np.repeat(np.arange(len(which)), far - near + 1)
        core = at[self.segment] - PIECE * ragged(near, far - near + 1)
        begin = np.maximum(first[self.segment], core - PIECE + 1)
        self.place = begin - first[self.segment]
        self.windows = np.minimum(last[self.segment], core) - begin + 1
        self.begin, self.core = begin, core - begin
        key = span_hashes(own.text, core, core + own.size - PIECE + 1)
        whole = span_hashes(own.text, begin, begin + self.windows + own.size - 1)
        order = _in_order(key, whole)
        new = np.append(True, (key[order[1:]] != key[order[:-1]]) | (whole[order[1:]] != whole[order[:-1]]))[: len(order)]
        #: One occurrence of each distinct piece in order of keys, their keys, and the number of each piece's.
        self.distinct = order[new]
        self.keys = key[self.distinct]
        self.number = np.empty(len(order), np.int64)
        self.number[order] = np.cumsum(new) - 1


def earlier_pieces(owner: np.ndarray, windows: np.ndarray, core: np.ndarray, text: np.ndarray, size: int) -> np.ndarray:
    """For each piece, a bit for each of its windows that a smaller owner's piece holds too. core: where in a piece its core begins."""
    lengths = windows + size - 1
    begin = np.cumsum(lengths) - lengths
    whole = span_hashes(text, begin, begin + lengths)
    order = _in_order(whole, owner)
    new = np.append(True, whole[order[1:]] != whole[order[:-1]])[: len(order)]
    one, number = order[new], np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    # Copies of a piece are whole repeats of the first one. Of the others, only those with the same core can share a window.
    at = begin[one] + core[one]
    _, back, count = np.unique(span_hashes(text, at, at + size - PIECE + 1), return_inverse=True, return_counts=True)
    several = np.flatnonzero(count[back] > 1)
    shared, some = np.zeros(len(one), np.uint64), one[several]
    shared[several] = earlier_windows(owner[some], windows[some], text[ragged(begin[some], lengths[some])], size)
    every = (np.uint64(1) << windows.astype(np.uint64)) - np.uint64(1)
    return np.where(owner > owner[one][number], every, shared[number]).astype(np.uint8)


class ByteRules:
    """What one block asks and decides about strings of `size` bytes."""

    def __init__(self, size: int, buckets: int):
        self.size, self.buckets = size, buckets

    def ask_segments(self, docs, _):
        """16 bytes per distinct segment: its whole hash, since one anchor can have very many segments, half of the anchor's, and its sides."""
        own = Segments(docs, self.size)
        for bucket, a, s, sides in deal(own.anchor[own.distinct], self.buckets, own.segment[own.distinct], own.sides[own.distinct]):
            yield bucket, s.tobytes() + a.astype(np.uint32).tobytes() + sides.tobytes()

    def judge_segments(self, blocks, payloads):
        sizes = [len(p) // 16 for p in payloads]
        segment = np.concatenate([np.frombuffer(p, np.uint64, n) for p, n in zip(payloads, sizes)])
        anchor = np.concatenate([np.frombuffer(p, np.uint32, n, 8 * n) for p, n in zip(payloads, sizes)])
        sides = np.concatenate([np.frombuffer(p, np.uint16, 2 * n, 12 * n) for p, n in zip(payloads, sizes)]).reshape(-1, 2)
        found = classify(np.repeat(blocks, sizes), anchor, segment, sides)
        return [x.tobytes() if x.any() else None for x in np.split(found, np.cumsum(sizes)[:-1])]

    def codes(self, own: Segments, answers) -> np.ndarray:
        """The answer to each distinct segment."""
        return np.concatenate([np.empty(0, np.uint8), *(np.frombuffer(answers[b], np.uint8) if b in answers else np.zeros(len(a), np.uint8)
                                                        for b, a in deal(own.anchor[own.distinct], self.buckets))])

    def ask_texts(self, docs, answers):
        own = Segments(docs, self.size)
        pieces = Pieces(own, own.distinct[self.codes(own, answers) == 2])
        for bucket, _, part in deal(pieces.keys, self.buckets, pieces.distinct):
            windows = pieces.windows[part]
            yield bucket, b"".join([np.int64(len(part)).tobytes(), windows.astype(np.uint8).tobytes(), pieces.core[part].astype(np.uint8).tobytes(),
                                    own.text[ragged(pieces.begin[part], windows + self.size - 1)].tobytes()])

    def judge_texts(self, blocks, payloads):
        sizes = [int(np.frombuffer(p, np.int64, 1)[0]) for p in payloads]
        windows, core = (np.concatenate([np.frombuffer(p, np.uint8, n, 8 + k * n) for p, n in zip(payloads, sizes)]).astype(np.int64) for k in (0, 1))
        text = np.concatenate([np.frombuffer(p, np.uint8, offset=8 + 2 * n) for p, n in zip(payloads, sizes)])
        found = earlier_pieces(np.repeat(blocks, sizes), windows, core, text, self.size)
        return [x.tobytes() if x.any() else None for x in np.split(found, np.cumsum(sizes)[:-1])]

    def repeated(self, own: Segments, names: np.ndarray, codes_by_bucket, masks_by_bucket) -> np.ndarray:
        """Which bytes of a block a document with a smaller id has in the same window."""
        code = self.codes(own, codes_by_bucket)
        mask = np.zeros(len(own.distinct), np.uint64)
        asked = np.flatnonzero(code == 2)
        if len(asked):
            pieces = Pieces(own, own.distinct[asked])
            bits = np.concatenate([np.frombuffer(masks_by_bucket[b], np.uint8) if b in masks_by_bucket else np.zeros(len(k), np.uint8)
                                   for b, k in deal(pieces.keys, self.buckets)])
            np.bitwise_or.at(mask, asked[pieces.segment], bits[pieces.number].astype(np.uint64) << pieces.place.astype(np.uint64))
        whole, mask = (code == 1)[own.number], mask[own.number]
        # The same questions among the documents of the block.
        owner = names[np.searchsorted(own.rows, own.first, "right") - 1]
        local = classify(owner, own.anchor, own.segment, own.sides)
        whole |= local == 1
        sent = np.flatnonzero(local == 2)
        if len(sent):
            # Copies within one document are looked at once, by their distinct number.
            _, one, back = np.unique(own.number[sent], return_index=True, return_inverse=True)
            one = sent[one]
            mask[sent] |= earlier_windows(owner[one], own.windows[one], own.texts(one), self.size)[back]
        mask[whole] = ~np.uint64(0)
        edge = np.zeros(len(own.text) + 1, np.int32)
        part = np.flatnonzero(mask)
        for bit in range(int(own.windows.max(initial=0))):
            at = own.first[part[(mask[part] >> np.uint64(bit) & np.uint64(1)).astype(bool) & (own.windows[part] > bit)]] + bit
            edge[at] += 1
            edge[at + self.size] -= 1
        return np.cumsum(edge[:-1]) > 0


def remove_repeated_bytes(docs: DataFrame, size: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each byte covered by a string of `size` bytes that also starts in a document with a smaller id.

    size: 24 to 78. Strings are judged on the input and never cross documents. Returns doc_id, n_bytes, n_removed, n_spans
    (maximal removed runs) and kept, the remaining bytes, which may cut characters apart. A null
    text is empty. Rows with equal ids are not repeats of each other. Null ids come last.
    """
    blocks, n = to_blocks(docs, doc_id, text)
    return _remove(blocks, n, size, None)


def drop_repeated_bytes(docs: DataFrame, size: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without the strings that `remove_repeated_bytes` removes.

    Characters that would be cut apart go as a whole. A document of which only white space is left goes;
    one that lost nothing stays as it is, a null text included.
    """
    blocks, n = to_blocks(docs, doc_id, text, carry=True)
    kept = _remove(blocks, n, size, blocks.schema["others"].dataType.simpleString())
    whole = kept.where(F.expr("n_removed = 0 or kept_text rlike '[^ \\\\t-\\\\r]'"))
    return whole.select(*[F.col("kept_text").alias(c) if c == text else F.col(f"others.`{c}`") for c in docs.columns])


def _remove(blocks: DataFrame, n: int, size: int, others: str | None) -> DataFrame:
    rules = ByteRules(size, n)
    # Dealt here, the codes are found once for both of their uses.
    codes = ask(blocks, None, rules.ask_segments, rules.judge_segments, n).repartition("block")
    masks = ask(blocks, codes, rules.ask_texts, rules.judge_texts, n)
    answers = codes.unionByName(masks.selectExpr("block", f"bucket + {n} as bucket", "payload"))

    def work(docs: pa.Table, got: dict[int, bytes], _: int) -> pa.Table:
        docs = in_order(docs)
        own = Segments(docs, size)
        ids = docs["doc_id"].to_pylist()
        names = np.cumsum([0, *(a != b for a, b in zip(ids[1:], ids))]) if ids else np.empty(0, np.int64)
        gone = rules.repeated(own, names, {b: p for b, p in got.items() if b < n}, {b - n: p for b, p in got.items() if b >= n})
        first = gone.copy()
        first[1:] &= ~gone[:-1]
        inner = own.rows[1:-1][np.diff(own.rows[1:]) > 0]
        first[inner] = gone[inner]
        removed, spans = (np.concatenate([[0], np.cumsum(x)])[own.rows] for x in (gone, first))
        kept = own.text[~gone].tobytes()
        offsets = own.rows - removed
        out = {"doc_id": docs["doc_id"], "n_bytes": np.diff(own.rows), "n_removed": np.diff(removed), "n_spans": np.diff(spans)}
        texts = [kept[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        if others is None:
            return pa.table({**out, "kept": pa.array(texts, pa.binary())})
        null = docs["text"].is_null().to_pylist()
        return pa.table({**out, "kept_text": pa.array([None if x else t.decode("utf-8", "ignore") for t, x in zip(texts, null)], pa.string()), "others": docs["others"]})

    return with_answers(blocks, answers, work, "doc_id long, n_bytes long, n_removed long, n_spans long, " + ("kept binary" if others is None else f"kept_text string, others {others}"))
