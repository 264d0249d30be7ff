"""Removal of benchmark passages by a suffix automaton of the test items."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkflow.llm.memory import releasing
from parkflow.llm.text import ALPHANUMERIC, lower, slices, span_hashes, word_spans

#: Bytes of test items in one automaton; more items make more automata, used one after another.
PART_BYTES = 16 << 20


class ItemAutomaton:
    """Generalised suffix automaton over the words of test items.

    `match` streams words through it and follows the length of the longest suffix that occurs
    in an item. A window is `size` neighbouring words of an item, or a whole shorter item.
    """

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.size = size
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        column = pa.array([text for _, text in items], pa.large_binary())
        hashes, words = [], []
        for _, _, buf, offsets in slices(column):
            buf = lower(buf)
            starts, ends, rows = word_spans(buf, offsets, ALPHANUMERIC)
            h = span_hashes(buf, starts, ends)
            hashes.append(h)
            words += [h[a:b] for a, b in zip(rows[:-1], rows[1:])]
        self.vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64)
        numbered = [np.searchsorted(self.vocabulary, w).tolist() for w in words]
        pairs = {a << 32 | b for w in numbered for a, b in zip(w, w[1:])}
        self.pairs = np.array(sorted(pairs), np.int64)
        for item in numbered:
            state = 0
            for word in item:
                state = self._extend(state, word)
        # The items that hold the window (or are the short item) whose text ends in a state.
        self.holders: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for (name, _), item in zip(items, numbered):
            state = 0
            for i, word in enumerate(item):
                state = self.next[state][word]
                if i + 1 >= min(size, len(item)):
                    width = min(size, len(item))
                    self.holders[self._of_length(state, width)][width].add(name)
        self.shortest = min([size, *(len(w) for w in numbered if w)])

    def _of_length(self, state: int, length: int) -> int:
        """The state of a state's suffix of the given length."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _state(self, length: int, link: int, follow: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(follow)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for the strings that reach `target` from `state`, apart from longer ones."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def match(self, words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in an occurring window, and the items found in each row."""
        hit, found = np.zeros(len(words), bool), defaultdict(set)
        if not len(self.vocabulary) or not len(words):
            return hit, found
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        # Only runs of known neighbours can hold a window; the others need no streaming.
        joined = np.zeros(len(words) + 1, bool)
        if len(self.pairs):
            key = at[:-1] << 32 | at[1:]
            place = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            joined[1:-1] = (self.pairs[place] == key) & known[:-1] & known[1:]
        inner = rows[(rows > 0) & (rows < len(words))]
        joined[inner] = False
        begins = np.flatnonzero(known & ~joined[:-1])
        ends = np.flatnonzero(known & ~joined[1:]) + 1
        long = ends - begins >= self.shortest
        for a, b in zip(begins[long].tolist(), ends[long].tolist()):
            row = int(np.searchsorted(rows, a, "right")) - 1
            state = length = 0
            for i, word in enumerate(at[a:b].tolist(), a + 1):
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if word in self.next[state]:
                    state, length = self.next[state][word], length + 1
                up = state
                while up and self.length[up] >= self.shortest:
                    for width, names in self.holders.get(up, {}).items():
                        if width <= length:
                            hit[i - width : i] = True
                            found[row] |= names
                    up = self.link[up]
        return hit, found


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str, bytes], ...], size: int) -> ItemAutomaton:
    return ItemAutomaton(items, size)


def item_parts(items: DataFrame, item_id: str = "item_id", text: str = "text", part_bytes: int = PART_BYTES) -> list[tuple[tuple[str, bytes], ...]]:
    """The test items in parts of about `part_bytes`. Null texts hold no words and are left out."""
    rows = items.select(F.col(f"`{item_id}`").cast("string").alias("item"), F.col(f"`{text}`").cast("binary").alias("text")).where("text is not null")
    parts, size = [[]], 0
    for row in rows.toLocalIterator():
        if size > part_bytes:
            parts.append([])
            size = 0
        parts[-1].append((row.item or "", bytes(row.text)))
        size += len(row.text)
    return [tuple(sorted(part)) for part in parts]


def _matches(batch: pa.RecordBatch, text: str, parts, size: int):
    """For each slice of a batch: bytes, offsets, word spans, hit words and found items."""
    for lo, _, buf, offsets in slices(batch[text]):
        small = lower(buf)
        starts, ends, rows = word_spans(small, offsets, ALPHANUMERIC)
        words = span_hashes(small, starts, ends)
        hit, found = np.zeros(len(words), bool), defaultdict(set)
        for part in parts:
            more, items = _automaton(part, size).match(words, rows)
            hit |= more
            for row, names in items.items():
                found[row] |= names
        yield lo, buf, offsets, starts, ends, rows, hit, found


def contamination_report(docs: DataFrame, items: DataFrame, size: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Words, hit words and items of every document; the documents are read once and not shuffled.

    Words are runs of letters, digits and non-ASCII characters, A to Z lower-cased. A null or
    empty text, and an empty item table, give no hits; repeated rows give repeated results.
    items_sha256 is the hash of the sorted, comma-joined item ids (of "" if there are none).
    """
    parts = item_parts(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, names = [], [], []
            for _, _, _, _, _, rows, hit, found in _matches(batch, "text", parts, size):
                total = np.concatenate([[0], np.cumsum(hit)])
                n_words += np.diff(rows).tolist()
                n_hit += (total[rows[1:]] - total[rows[:-1]]).tolist()
                names += [sorted(found.get(i, ())) for i in range(len(rows) - 1)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array([len(x) for x in names], pa.int64()),
                pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in names], pa.string()),
                pa.array([n > 0 for n in n_hit], pa.bool_()), pa.array(names, pa.list_(pa.string()))],
                names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>")


def remove_benchmark_spans(docs: DataFrame, items: DataFrame, size: int = 10, max_coverage: float = 0.5, text: str = "text") -> DataFrame:
    """Cut benchmark passages out of the texts and drop documents that mostly consist of them.

    A passage reaches from its first hit word to its last. A document goes when more than
    `max_coverage` of its words are hit. Texts without hits, null and empty ones included, and all
    other columns stay as they are.
    """
    parts = item_parts(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, changed = np.ones(batch.num_rows, bool), {}
            for lo, buf, offsets, starts, ends, rows, hit, found in _matches(batch, text, parts, size):
                for row in found:
                    a, b = rows[row], rows[row + 1]
                    keep[lo + row] = hit[a:b].mean() <= max_coverage
                    at = np.flatnonzero(hit[a:b]) + a
                    breaks = np.flatnonzero(np.diff(at) > 1)
                    cut = offsets[row]
                    pieces = []
                    for s, e in zip(at[np.append(0, breaks + 1)], at[np.append(breaks, len(at) - 1)]):
                        pieces.append(buf[cut : starts[s]])
                        cut = ends[e]
                    changed[lo + row] = np.concatenate([*pieces, buf[cut : offsets[row + 1]]]).tobytes().decode()
            if changed:
                texts = batch[text].to_pylist()
                for row, value in changed.items():
                    texts[row] = value
                batch = batch.set_column(batch.schema.get_field_index(text), batch.schema.field(text), pa.array(texts, batch.schema.field(text).type))
            yield batch.filter(pa.array(keep))

    return docs.mapInArrow(releasing(run), docs.schema)
