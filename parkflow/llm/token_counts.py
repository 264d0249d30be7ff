"""Token counts of a subword vocabulary by rank-synchronous merging of arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from parkflow.llm.text import ragged, slices, span_hashes, sums, word_spans

_NONE = np.iinfo(np.int32).max
BLOCK_WORDS = 16384
#: Texts are cut at spaces and line ends, which no piece of more than one character holds inside.
_PIECE_BYTES = np.array([b not in (0x20, 0x0A) for b in range(256)])


class MergeCounter:
    """Counts BPE tokens of words: all words of a batch are ragged arrays of symbols, and each
    round merges the lowest-rank pair of every word at once (the leftmost among equals).

    Characters without a piece count as their UTF-8 bytes. The model must keep texts as they
    are, but for the space put in front; others raise ValueError.
    """

    def __init__(self, model: bytes, max_words: int = 3_000_000):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        if sp.normalize("ﬁ  A\n") != "▁ﬁ▁▁A\n":
            raise ValueError("the model changes texts before it splits them")
        ids = range(len(sp))
        pieces = {sp.id_to_piece(i).replace("▁", " "): sp.get_score(i) for i in ids
                  if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        if any(" " in p.lstrip(" ") or "\n" in p and len(p) > 1 for p in pieces):
            raise ValueError("the model has pieces that hold several words")
        number = {p: i for i, p in enumerate(sorted({*pieces, *(c for p in pieces for c in p)}))}
        self.symbol = np.full(0x110000, -1, np.int64)
        self.cost = np.array([1] * 0x80 + [2] * 0x780 + [3] * 0xF800 + [4] * 0x100000, np.int32)
        for p, i in number.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
                if p in pieces:
                    self.cost[ord(p)] = 1
        rank = {s: r for r, s in enumerate(sorted(set(pieces.values()), reverse=True))}
        pairs = sorted((number[p[:k]] << 32 | number[p[k:]], rank[s], number[p]) for p, s in pieces.items()
                       for k in range(1, len(p)) if p[:k] in number and p[k:] in number)
        self.pairs, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.max_words = max_words
        self.keys, self.counts = np.empty(0, np.uint64), np.empty(0, np.int32)

    def _find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Few pairs are distinct, so each is looked up once. An unknown character's -1 makes the key negative.
        codes, keys = pd.factorize(left << 32 | right)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], _NONE)[codes], self.merged[at][codes]

    def merge(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each word; codes: the words' characters, one after another."""
        symbols, cost = self.symbol[codes], self.cost[codes]
        total = np.zeros(len(lengths), np.int64)
        word = np.repeat(np.arange(len(lengths)), lengths)
        np.add.at(total, word, cost)
        rank = np.full(len(codes), _NONE, np.int64)
        into = np.zeros(len(codes), np.int64)
        same = np.flatnonzero(word[1:] == word[:-1])
        rank[same], into[same] = self._find(symbols[same], symbols[same + 1])
        while len(word):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            size = np.diff(np.append(first, len(word)))
            least = np.minimum.reduceat(rank, first)
            going = least < _NONE
            if not going.all():  # words without a pair left are done
                keep = np.repeat(going, size)
                word, symbols, rank, into, cost = (x[keep] for x in (word, symbols, rank, into, cost))
                if not len(word):
                    break
                size, least = size[going], least[going]
                first = np.cumsum(size) - size
            hits = np.flatnonzero(rank == np.repeat(least, size))
            hit = hits[np.searchsorted(hits, first)]
            np.add.at(total, word[hit], 1 - cost[hit] - cost[hit + 1])
            symbols[hit], cost[hit] = into[hit], 1
            keep = np.ones(len(word), bool)
            keep[hit + 1] = False
            word, symbols, rank, into, cost = (x[keep] for x in (word, symbols, rank, into, cost))
            hit -= np.arange(len(hit))
            rank[hit] = _NONE
            for left in (hit, hit[hit > 0] - 1):
                left = left[left + 1 < len(word)]
                left = left[word[left] == word[left + 1]]
                rank[left], into[left] = self._find(symbols[left], symbols[left + 1])
        return total

    def count(self, buf: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each row of a slice of texts."""
        mark = np.flatnonzero((buf[:-2] == 0xE2) & (buf[1:-1] == 0x96) & (buf[2:] == 0x81)) if len(buf) > 2 else []
        if len(mark):  # the model's own sign for a space stands for one in a text too
            buf = buf.copy()
            buf[mark] = 32
            buf = np.delete(buf, np.concatenate([mark + 1, mark + 2]))
            offsets = offsets - 2 * np.searchsorted(mark, offsets)
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            return np.zeros(len(offsets) - 1, np.int64)
        # One space in front of each text, as the model puts it there.
        front = np.zeros(len(offsets) - 1, np.int64)
        front[full] = 1
        shifted = offsets + np.concatenate([[0], np.cumsum(front)])
        buf = np.insert(buf, offsets[:-1][full], 32)
        starts, ends, _ = word_spans(buf, shifted, _PIECE_BYTES)
        # A word takes the run of spaces before it; spaces before a line end or the end stand alone.
        space = buf == 32
        runs, run_ends, _ = word_spans(space.astype(np.uint8), shifted, np.arange(256) == 1)
        at = np.searchsorted(starts, run_ends)
        at_word = np.minimum(at, max(0, len(starts) - 1))
        row_end = shifted[np.searchsorted(shifted, runs, "right")]
        joins = (starts[at_word] == run_ends) & (run_ends < row_end) if len(starts) else np.zeros(len(runs), bool)
        starts[at_word[joins]] = runs[joins]
        starts, ends = np.concatenate([starts, runs[~joins]]), np.concatenate([ends, run_ends[~joins]])
        codes, words = pd.factorize(span_hashes(buf, starts, ends))
        if len(self.keys) > self.max_words:
            self.keys, self.counts = self.keys[:0], self.counts[:0]
        at = np.searchsorted(self.keys, words)
        new = np.flatnonzero(np.append(self.keys, 0)[at] != words) if len(self.keys) else np.arange(len(words))
        new = new[np.argsort(words[new])]
        if len(new):
            seen = np.empty(len(words), np.int64)
            seen[codes[::-1]] = np.arange(len(codes))[::-1]
            s, e = starts[seen[new]], ends[seen[new]]
            text = buf[ragged(s, e - s)]
            chars = sums((text & 0xC0) != 0x80, np.concatenate([[0], np.cumsum(e - s)]))
            points = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32)
            where = np.searchsorted(self.keys, words[new])
            # Some thousand words at a time keep the arrays in the processor's cache.
            edge = np.concatenate([[0], np.cumsum(chars)])
            counts = [self.merge(points[edge[i] : edge[min(i + BLOCK_WORDS, len(chars))]], chars[i : i + BLOCK_WORDS])
                      for i in range(0, len(chars), BLOCK_WORDS)]
            self.counts = np.insert(self.counts, where, np.concatenate(counts))
            self.keys = np.insert(self.keys, where, words[new])
        each = self.counts[np.searchsorted(self.keys, words)][codes]
        rows = np.searchsorted(shifted, starts, "right") - 1
        lines = sums(buf == 10, shifted)
        return lines + np.bincount(rows, each, minlength=len(offsets) - 1).astype(np.int64)


@lru_cache(maxsize=2)
def counter(model: bytes) -> MergeCounter:
    """One counter per Python worker, so that later tasks find its words."""
    return MergeCounter(model)


def count_tokens(docs: DataFrame, model: bytes, text: str = "text", limit: int = 4096) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit (more than `limit` tokens) to every document.

    Nothing is shuffled. A null or empty text has no bytes and no tokens; repeated rows stay;
    other columns pass through, but for earlier ones of the three names, which are replaced.
    """
    added = ["n_bytes", "n_tokens", "over_limit"]
    kept = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(model)
        for batch in batches:
            parts = [(np.diff(o), tokens.count(b, o)) for _, _, b, o in slices(batch[text], 1 << 20)]
            n_bytes, n = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*parts)) if parts else ([], [])
            columns = [pa.array(n_bytes, pa.int64()), pa.array(n, pa.int64()), pa.array(np.asarray(n) > limit, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *added])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "n_bytes long, n_tokens long, over_limit boolean"])
    return kept.mapInArrow(run, schema)
