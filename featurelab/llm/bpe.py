"""Byte-level BPE as a streaming transducer with bounded lookahead.

A token boundary depends only on a limited stretch of text after it. That length
is computed once from the merge list; the encoder then reads a text in pieces,
emits the tokens whose right context is complete and goes on after them, so its
memory does not grow with the text, not even for a single word of any length.
The decoder turns ids into bytes and bytes into text piece by piece.
"""

from __future__ import annotations

import codecs
import heapq
import json
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Contractions, words, numbers and symbols with one leading space, and white space
# (all but its last character when text follows).
_WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
)
# The same split for texts of Latin characters only, where the faster ``re`` can state it.
_LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_LATIN_WORDS = re.compile(
    rf" ?[{_LETTERS}]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+"
)
_NOT_LATIN = re.compile(r"[\x1c-\x1f\xb2\xb3\xb9\xbc-\xbe\u0250-\U0010ffff]")
# A space between two visible characters always starts a new word.
_CUT = regex.compile(rf"(?<=[^{_WHITE}]) (?=[^{_WHITE}])")
_PIECE = 1 << 16
_SHORT = 32
# Words whose ids a worker remembers: about 250 bytes each.
_MEMO = 200_000
# Rows that a worker hands back at once.
_ROWS = 256


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], sizes: dict[int, int]) -> int:
    """Bytes after a token that settle where it ends, for merges (left, right, result) by rank.

    A token lasts unless a merge takes it together with the token to its right,
    and that one must itself be there and not be taken by an earlier merge. Ranks
    fall along such a chain, so one pass in rank order finds the longest.
    """
    reach: dict[int, int] = {}
    for left, right, result in merges:
        beyond = reach.get(right, 0)
        reach[left] = max(reach.get(left, 0), sizes[right] + beyond)
        reach[result] = max(reach.get(result, 0), beyond)
    return max(reach.values(), default=0)


class _WordIds(dict):
    """Packed token ids by word, worked out for each new word; short words are remembered.

    It holds no reference to its codec: a worker frees both as soon as a task ends,
    not only when Python looks for circular references.
    """

    def __init__(self, merges: list[tuple[int, int, int]], base: dict[int, int], pieces: dict[int, bytes]):
        super().__init__()
        self.merges, self.base, self._pieces = merges, base, pieces
        self.ranks = {(a, b): rank for rank, (a, b, _) in reversed(list(enumerate(merges)))}
        self.lookahead = sufficient_lookahead(merges, {i: len(p) for i, p in pieces.items()})

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.encode_word(word.encode("utf-8", "replace")), dtype="<u4").tobytes()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode_word(self, data: bytes) -> list[int]:
        """Token ids of one word: the whole of a short one, a sliding window over a long one."""
        if len(data) <= _SHORT:
            return self._merge_short([self.base[b] for b in data])
        ids: list[int] = []
        start, window = 0, 4 * self.lookahead + 4096
        while start < len(data):
            part = data[start : start + window]
            last, room = start + window >= len(data), len(part)
            for token in self._merge_long([self.base[b] for b in part]):
                size = len(self._pieces[token])
                if not last and size + self.lookahead > room:
                    break
                ids.append(token)
                start += size
                room -= size
        return ids

    def _merge_short(self, ids: list[int]) -> list[int]:
        """Apply the first-ranked merge, leftmost first, until none is left."""
        rank, results, none = self.ranks.get, self.merges, len(self.merges)
        found = [rank(pair, none) for pair in pairwise(ids)]
        while found and (first := min(found)) < none:
            k = found.index(first)
            ids[k : k + 2] = [results[first][2]]
            del found[k]
            if k:
                found[k - 1] = rank((ids[k - 1], ids[k]), none)
            if k < len(found):
                found[k] = rank((ids[k], ids[k + 1]), none)
        return ids

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        """The same merges, with a queue of (rank, position) over linked positions."""
        n, ranks = len(ids), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [(ranks[pair], k) for k, pair in enumerate(pairwise(ids)) if pair in ranks]
        heapq.heapify(queue)
        while queue:
            rank, k = heapq.heappop(queue)
            left, right, merged = self.merges[rank]
            j = after[k]
            if ids[k] != left or j >= n or ids[j] != right:
                continue  # taken by an earlier merge
            ids[k], ids[j] = merged, None
            after[k] = after[j]
            if after[j] < n:
                before[after[j]] = k
            for at in (before[k], k):
                if at >= 0 and after[at] < n and (pair := (ids[at], ids[after[at]])) in ranks:
                    heapq.heappush(queue, (ranks[pair], at))
        return [i for i in ids if i is not None]


class BytePairCodec:
    """Encoder and decoder for one vocabulary file of the ``tokenizers`` format (byte-level BPE)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        symbols = byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.pieces = {i: bytes(symbols[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.pieces |= {i: token.encode() for token, i in self.special.items()}
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.base = {b: vocab[c] for c, b in symbols.items() if c in vocab}
        self._open()

    def _open(self) -> None:
        self._table = [self.pieces.get(i, b"") for i in range(max(self.pieces) + 1)]
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    @cached_property
    def _word_ids(self) -> _WordIds:
        return _WordIds(self.merges, self.base, self.pieces)

    def __getstate__(self):
        return self.special, self.pieces, self.merges, self.base

    def __setstate__(self, state):
        self.special, self.pieces, self.merges, self.base = state
        self._open()

    def _ordinary(self, text: str) -> Iterator[bytes]:
        start = 0
        words = _WORDS if _NOT_LATIN.search(text) else _LATIN_WORDS
        while start < len(text):
            cut = _CUT.search(text, start + _PIECE) if len(text) - start > _PIECE else None
            end = cut.start() if cut else len(text)
            yield b"".join(map(self._word_ids.__getitem__, words.findall(text, start, end)))
            if len(self._word_ids) > _MEMO:
                self._word_ids.clear()
            start = end

    def encode(self, text: str | None) -> bytes:
        """Token ids of the whole text as little-endian unsigned 32-bit integers."""
        text, start, out = text or "", 0, []
        for found in self._special.finditer(text):
            out += self._ordinary(text[start : found.start()])
            out.append(self.special[found[0]].to_bytes(4, "little"))
            start = found.end()
        out += self._ordinary(text[start:] if start else text)
        return b"".join(out)

    def decode(self, ids: bytes | None) -> str:
        """Text of packed ids, special tokens included; malformed bytes become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        numbers = np.frombuffer(ids or b"", dtype="<u4")
        out = [
            state.decode(b"".join(map(self._table.__getitem__, numbers[k : k + _PIECE].tolist())))
            for k in range(0, len(numbers), _PIECE)
        ]
        return "".join(out) + state.decode(b"", final=True)


def _row_by_row(convert: Callable, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """``convert`` applied to each value, handed back a few hundred rows at a time.

    A batch holds up to 10,000 whole texts; its results need not wait for each other.
    """
    for batch in batches:
        for k in range(0, len(batch), _ROWS):
            yield pd.Series([convert(value) for value in batch.iloc[k : k + _ROWS]], dtype=object)
        del batch  # not kept while the next one is read


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """``docs`` with ``token_ids``: each whole text's ids, packed as 4-byte little-endian integers.

    NULL and empty texts give an empty value; every row is kept.
    """

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from _row_by_row(codec.encode, batches)

    return docs.withColumn("token_ids", encode("text"))


def decode_texts(encoded: DataFrame, codec: BytePairCodec, column: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ``token_ids`` in ``column``."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from _row_by_row(codec.decode, batches)

    return encoded.withColumn(column, decode("token_ids"))
