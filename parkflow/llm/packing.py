"""Packing of token sequences into training windows by multiway differencing."""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm.encoding import TextEncoder
from parkflow.llm.memory import releasing
from parkflow.llm.text import slices

#: Small slices keep the encoder's arrays small.
SLICE_BYTES = 1 << 20


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items to `windows` windows of near-equal size (Karmarkar-Karp differencing).

    Every item starts as a partial partition with one filled window. The two partitions with the
    largest imbalance merge again and again: the fullest windows of one meet the emptiest of the
    other, and what all windows hold in common no longer counts. Returns the items of each window.
    """
    heap = [(-size, i, [(size, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)
        alone, b_alone = len(a) - shared, len(b) - shared
        # Sizes fall, so the smallest of a meet the smallest of b in opposite order; the rest stay alone.
        merged = a[:alone] + b[:b_alone] + [(x + y, i + j) for (x, i), (y, j) in zip(a[alone:], reversed(b[b_alone:]))]
        merged.sort(key=itemgetter(0), reverse=True)
        least = merged[-1][0] if len(merged) == windows else 0
        if least:
            merged = [(x - least, items) for x, items in merged]
        heapq.heappush(heap, (-merged[0][0], tie, merged))
    return [items for _, items in heap[0][2]] if heap else []


def pack(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of at most `capacity` tokens that hold all items, as (item, start, length) pieces.

    Differencing starts with the fewest windows that could hold all items. While it fills one beyond its
    capacity, the largest piece there is cut at the excess, the number of windows rises by one and half a
    percent, and all pieces are dealt anew. The small pieces from the cuts even out the next deal, so few
    windows are added.
    """
    pieces = [(i, 0, size) for i, size in enumerate(sizes)]
    windows = -(-sum(sizes) // capacity)
    while True:
        dealt = [[pieces[k] for k in window] for window in balance([length for _, _, length in pieces], windows)]
        pieces, full = [], True
        for window in dealt:
            excess = sum(length for _, _, length in window) - capacity
            if excess > 0:
                full = False
                window.sort(key=lambda piece: piece[2])
                # A window's largest piece may be smaller than the excess.
                i, start, length = window.pop()
                cut = max(0, length - excess)
                window += [(i, at, n) for at, n in ((start, cut), (start + cut, length - cut)) if n]
            pieces += window
        if full:
            return dealt
        windows += 1 + windows // 200


def pack_documents(docs: DataFrame, tokenizer_json: bytes, end_id: int, capacity: int = 1024, group: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pack all texts, each with `end_id` behind it, into windows of `capacity` tokens.

    Whole windows are cut off long texts first. The rest of about `group` neighbouring documents of a
    partition is balanced over as few windows as take it evenly, about one in a hundred more than its
    tokens fill, and nothing is shuffled. Returns one row per piece: doc_id, start and length in the
    document, ids_crc32, doc_tokens, sequence_id (unique, not gapless), offset in the window, and the
    ids. A null or empty text is its end id alone; repeated rows are packed each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # It ends with the task, as its words would take memory from what runs next in this worker.
        ids_of = TextEncoder(tokenizer_json)
        sequence = TaskContext.get().partitionId() << 33
        names, texts = [], []

        def flush() -> pa.RecordBatch:
            nonlocal sequence
            rows = []

            def put(i: int, start: int, length: int, offset: int) -> None:
                rows.append((names[i], start, length, zlib.crc32(texts[i][start : start + length]), len(texts[i]), sequence, offset, texts[i][start : start + length]))

            for i, ids in enumerate(texts):
                for start in range(0, len(ids) - capacity + 1, capacity):
                    put(i, start, capacity, 0)
                    sequence += 1
            rest = [i for i, ids in enumerate(texts) if len(ids) % capacity]
            for window in pack([len(texts[i]) % capacity for i in rest], capacity):
                offset = 0
                for k, start, length in window:
                    i = rest[k]
                    put(i, len(texts[i]) // capacity * capacity + start, length, offset)
                    offset += length
                sequence += 1
            *plain, ids = zip(*rows)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *plain[2]]), pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
            names.clear()
            texts.clear()
            return pa.RecordBatch.from_arrays([pa.array(plain[0], kind), *(pa.array(x, pa.int64()) for x in plain[1:]), lists], names=columns)

        size = 0
        for batch in batches:
            kind = batch["doc_id"].type
            for lo, hi, buf, offsets in slices(batch["text"], SLICE_BYTES):
                ids, at = ids_of.encode(buf, offsets)
                names += batch["doc_id"][lo:hi].to_pylist()
                texts += [np.append(ids[a:b], np.uint32(end_id)).astype("<u4") for a, b in zip(at[:-1], at[1:])]
                size += len(ids)
                if len(texts) >= group or size > 8_000_000:
                    yield flush()
                    size = 0
        if texts:
            yield flush()

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).mapInArrow(
        releasing(run), f"doc_id {kind}, " + ", ".join(f"{c} long" for c in columns[1:-1]) + ", ids array<int>")
