"""Byte-level BPE ids of many texts, each distinct word encoded once.

A byte-level BPE tokenizer cuts text in front of the last white-space character
before a word, and merges never cross such a cut. So the ids of a text are the ids
of its words (each with that one character) and of longer white-space runs. Every
distinct word is encoded once per task, and arrays join the ids. Rows in which this
rule could fail (special tokens as text, white space outside ASCII) are encoded
whole by the tokenizers library. Words go through tiktoken, which gives the same ids
several times faster, if the file numbers its tokens in merge order.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pandas as pd

from parkflow.llm.text import NOT_SPACE, ragged, span_hashes, word_spans

#: White space outside ASCII.
_WIDE_SPACE = ["\x85", "\xa0", "\u1680", *map(chr, range(0x2000, 0x200B)), "\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]


_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _ranked(tokenizer_json: bytes):
    """A tiktoken encoding with the file's ids, or None if they are not merge ranks."""
    import tiktoken

    model = json.loads(tokenizer_json)["model"]
    vocab = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    if any(vocab[a + b] != 256 + i for i, (a, b) in enumerate(merges)):
        return None
    # Printable bytes stand for themselves; the others are numbered from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if i < 256 + len(merges)}
    return tiktoken.Encoding("words", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})


class TextEncoder:
    """Encodes slices of texts to ids; keeps up to `max_words` distinct words between slices."""

    def __init__(self, tokenizer_json: bytes, max_words: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = np.zeros(max(vocab.values()) + 1, np.int64)
        self.width[list(vocab.values())] = [len(t) for t in vocab]
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join(map(re.escape, [*special, *_WIDE_SPACE])).encode())
        self.lead = np.zeros(256, bool)
        self.lead[[0xC2, 0xE1, 0xE2, 0xE3, *(t.encode()[0] for t in special)]] = True
        self.ranked = _ranked(tokenizer_json)
        self.newline = self._word_ids("\n")
        self.max_words = max_words
        self._clear()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _word_ids(self, text: str) -> np.ndarray:
        return self.ranked.encode_to_numpy(text) if self.ranked else self._ids(text)

    def _clear(self) -> None:
        self.keys, self.slots = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.offsets = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts, and the offsets of each row's ids."""
        starts, ends, per_row = word_spans(buf, offsets)
        row_start = np.repeat(offsets[:-1], np.diff(per_row))
        starts = np.where(starts > row_start, starts - 1, starts)
        # White space that no word takes: before a word, and at the end of a row.
        before = row_start.copy()
        before[1:] = np.maximum(before[1:], ends[:-1])
        gap = np.flatnonzero(starts > before)
        row_end = offsets[:-1].copy()
        some = np.flatnonzero(np.diff(per_row))
        row_end[some] = ends[per_row[some + 1] - 1]
        tail = np.flatnonzero(offsets[1:] > row_end)
        at = np.concatenate([per_row[tail + 1], gap])
        if len(at):
            order = np.argsort(at, kind="stable")
            at = at[order]
            starts, ends = (np.insert(old, at, np.concatenate(new)[order]) for old, new in (
                (starts, (row_end[tail], before[gap])), (ends, (offsets[tail + 1], starts[gap]))))
            per_row = np.searchsorted(starts, offsets)
        codes, words = pd.factorize(span_hashes(buf, starts, ends))
        slots = self._slots(buf, starts, ends, codes, words)[codes]
        lengths = self.offsets[slots + 1] - self.offsets[slots]
        ids = self.ids[ragged(self.offsets[slots], lengths)]
        ids_per_row = np.concatenate([[0], np.cumsum(lengths)])[per_row]
        return self._whole_rows(buf, offsets, ids, ids_per_row)

    def _whole_rows(self, buf, offsets, ids, per_row):
        rows = np.unique(np.searchsorted(offsets, np.flatnonzero(self.lead[buf]), "right") - 1)
        texts = {r: t for r in rows if self.whole.search(t := buf[offsets[r] : offsets[r + 1]].tobytes())}
        if not texts:
            return ids, per_row
        parts, last, lengths = [], 0, np.diff(per_row)
        for r, text in texts.items():
            own = self._ids(text.decode("utf-8", "replace"))
            parts += [ids[last : per_row[r]], own]
            last, lengths[r] = per_row[r + 1], len(own)
        return np.concatenate([*parts, ids[last:]]), np.concatenate([[0], np.cumsum(lengths)])

    def _slots(self, buf, starts, ends, codes, words) -> np.ndarray:
        """The store's slot of each distinct word; words not seen before are encoded now."""
        if len(self.keys) > self.max_words:
            self._clear()
        at = np.minimum(np.searchsorted(self.keys, words), max(0, len(self.keys) - 1))
        known = self.keys[at] == words if len(self.keys) else np.zeros(len(words), bool)
        new = np.flatnonzero(~known)
        if len(new):
            first = np.empty(len(words), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            self._add(buf, starts[first[new]], ends[first[new]], words[new])
            at = np.searchsorted(self.keys, words)
        return self.slots[at]

    def _add(self, buf, starts, ends, words) -> None:
        runs = ~NOT_SPACE[buf[ends - 1]]
        word = np.flatnonzero(~runs)
        # A word at the start of a text has no white space before it: encode it behind a line end.
        bare = NOT_SPACE[buf[starts[word]]]
        size = ends[word] - starts[word] + bare
        joined = np.full(int(size.sum()), 10, np.uint8)
        begin = np.cumsum(size) - size
        joined[ragged(begin + bare, size - bare)] = buf[ragged(starts[word], size - bare)]
        ids = self._word_ids(joined.tobytes().decode("utf-8", "replace")) if len(word) else np.empty(0, np.uint32)
        place = np.concatenate([[0], np.cumsum(self.width[ids])])
        lo = np.searchsorted(place, begin)
        hi = np.append(lo[1:], len(ids))
        lo = lo + bare * len(self.newline)
        spaces = [self._word_ids(buf[s:e].tobytes().decode()) for s, e in zip(starts[runs], ends[runs])]
        lengths = np.concatenate([hi - lo, [len(x) for x in spaces]]).astype(np.int64)
        added = np.concatenate([ids[ragged(lo, hi - lo)], *spaces])
        slots = len(self.offsets) - 1 + np.arange(len(words))
        keys = np.concatenate([words[word], words[np.flatnonzero(runs)]])
        self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, added])
        order = np.argsort(keys)
        where = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, where, keys[order])
        self.slots = np.insert(self.slots, where, slots[order])


@lru_cache(maxsize=2)
def encoder(tokenizer_json: bytes) -> TextEncoder:
    """One encoder per Python worker, so that later tasks find its words."""
    return TextEncoder(tokenizer_json)
