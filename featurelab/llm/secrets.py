"""Secret scan: fixed patterns, and a conditional random field for what they miss.

The field tags every token of a text as the beginning of a secret, as inside one or as
outside. It weighs the token's shape (length, character classes, changes between letters
and digits), the words around it and how much of the text is not prose, and decodes the
best sequence with the Viterbi algorithm. It learns from a bounded sample of the corpus,
labelled by the patterns, with made-up secrets of other formats put among the words.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, islice
from operator import ne

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "model")
SPANS = "array<struct<kind:string,start:int,end:int>>"
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# A run of letters, digits and the marks inside keys, with base64 padding, or one other character.
_TOKEN = re.compile(r"[\w+/.-]+={0,2}(?!\w)|\S")
_SPACE = re.compile(r"\s")
_PIECE = 1_000_000  # Characters cut into tokens at once.
OUTSIDE, BEGIN, INSIDE = range(3)
_LENGTHS, _CLASSES, _CHANGES = 12, 16, 8
_FILE_KINDS = 6


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of everything the fixed patterns find, in order."""
    found = [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    lowered = text.lower()
    if any(word in lowered for word in _KEYWORDS):
        found += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _shape(token: str) -> int:
    """Length, character classes and letter-digit changes of a token as one number."""
    changes, has_digit = 0, False
    if not token.isalpha():
        digits = [c.isdigit() for c in token[:64]]
        changes = min(sum(map(ne, digits, digits[1:])), _CHANGES - 1)
        has_digit = any(map(str.isdigit, token))
    classes = has_digit + 2 * (token != token.upper()) + 4 * (token != token.lower()) + 8 * (not token.isalnum())
    length = len(token) if len(token) <= 8 else min(8 + len(token) // 12, _LENGTHS - 1)
    return (length * _CLASSES + classes) * _CHANGES + changes


class _TokenCodes(dict):
    """Shape and word number of each token seen, worked out once; at most ``limit`` are kept."""

    def __init__(self, words: dict[str, int], limit: int = 200_000):
        super().__init__()
        self.words, self.limit = words, limit

    def __missing__(self, token: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        code = _shape(token) * (len(self.words) + 1) + self.words.get(token.lower(), 0)
        self[token] = code
        return code


class SecretTagger:
    """Linear-chain field over token features; ``weights`` has one row per feature and a column per tag."""

    def __init__(self, words: dict[str, int]):
        self.words = words
        n = len(words) + 1
        sizes = [_LENGTHS, _CLASSES, _CHANGES, n, n, n, n, _FILE_KINDS]
        self.offsets = np.cumsum([0, *sizes])
        self.weights = np.zeros((self.offsets[-1], 3))
        self.moves = np.zeros((3, 3))
        self._codes = _TokenCodes(words)

    def __getstate__(self):
        return {**self.__dict__, "_codes": _TokenCodes(self.words)}

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Shape and word number of every token, read in pieces that end at white space."""
        codes, start = [], 0
        while start < len(text):
            space = _SPACE.search(text, start + _PIECE)
            end = space.start() if space else len(text)
            tokens = _TOKEN.findall(text, start, end)
            codes.append(np.fromiter(map(self._codes.__getitem__, tokens), dtype=np.int32, count=len(tokens)))
            start = end
        joined = np.concatenate(codes) if codes else np.zeros(0, dtype=np.int32)
        return np.divmod(joined, len(self.words) + 1)

    def features(self, shapes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Row numbers in ``weights`` of the eight features of every token."""
        padded = np.pad(words, (2, 1))
        rest, changes = np.divmod(shapes, _CHANGES)
        lengths, classes = np.divmod(rest, _CLASSES)
        around = [words, padded[1:-2], padded[:-3], padded[3:]]
        file_kind = np.full(len(words), _file_kind(classes))
        return np.stack([lengths, classes, changes, *around, file_kind], axis=1) + self.offsets[:-1]

    def tag(self, text: str) -> np.ndarray:
        """The most likely tag of every token."""
        shapes, words = self.encode(text)
        if not len(words):
            return np.zeros(0, dtype=np.int8)
        w = [self.weights[a:b].astype(np.float32) for a, b in zip(self.offsets, self.offsets[1:])]
        by_shape = (w[0][:, None, None] + w[1][:, None] + w[2]).reshape(-1, 3)
        classes = shapes // _CHANGES % _CLASSES
        scores = by_shape[shapes] + w[3][words] + w[7][_file_kind(classes)]
        scores[1:] += w[4][words[:-1]]
        scores[2:] += w[5][words[:-2]]
        scores[:-1] += w[6][words[1:]]
        return best_tags(scores, self.moves)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """(start, end) of every secret the tags mark."""
        tags = self.tag(text)
        found, at = [], 0
        marked = np.flatnonzero(tags)
        if not len(marked):
            return found
        tokens, last = _TOKEN.finditer(text), -2
        for i in marked:
            token = next(islice(tokens, int(i) - at, None))
            at = int(i) + 1
            if found and last == i - 1 and tags[i] == INSIDE:
                found[-1] = (found[-1][0], token.end())
            else:
                found.append(token.span())
            last = i
        return found


def _file_kind(classes: np.ndarray) -> int:
    """How much of a text is not plain words, from none (0) to most of it (5)."""
    return min(int(10 * np.mean((classes == 0) | (classes % 2 == 1) | (classes >= 8))), _FILE_KINDS - 1)


def best_tags(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best tag sequence for token ``scores`` and ``moves`` between neighbouring tags.

    Where 'outside' leads by more than two moves can ever make up for, it is certainly
    part of the best sequence. Only the stretches between such tokens are decoded.
    """
    tags = np.zeros(len(scores), dtype=np.int8)
    lead = scores[:, OUTSIDE] - scores[:, BEGIN:].max(axis=1)
    unsure = np.flatnonzero(lead <= 2 * (moves.max() - moves.min()) + 1e-3)
    for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1):
        if not len(run):
            continue
        best = scores[run[0]] + (moves[OUTSIDE] if run[0] else 0.0)
        came_from = []
        for i in run[1:]:
            paths = best[:, None] + moves
            came_from.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + scores[i]
        if run[-1] + 1 < len(scores):
            best = best + moves[:, OUTSIDE]
        tag = int(best.argmax())
        for i, previous in zip(run[::-1], [*came_from[::-1], None]):
            tags[i] = tag
            if previous is not None:
                tag = int(previous[tag])
    return tags


def marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities of each token and summed probabilities of each move, for a stack of sequences.

    Each step is scaled to a sum of one, so long sequences don't underflow.
    """
    length = scores.shape[1]
    tokens, move = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(moves)
    forward, backward = np.empty_like(scores), np.ones_like(scores)
    state = tokens[:, 0]
    for t in range(length):
        if t:
            state = (state @ move) * tokens[:, t]
        scale = state.sum(axis=1, keepdims=True)
        state = state / scale
        forward[:, t] = state
        tokens[:, t] /= scale
    for t in range(length - 2, -1, -1):
        backward[:, t] = (tokens[:, t + 1] * backward[:, t + 1]) @ move.T
    pairs = np.tensordot(forward[:, :-1], (tokens * backward)[:, 1:], axes=([0, 1], [0, 1])) * move
    return forward * backward, pairs


def _made_up_secret(rng: random.Random) -> tuple[str, str]:
    """An invented credential and the words before it; nothing here opens anything."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    alphabet = rng.choice([letters + "0123456789", letters + letters.upper() + "0123456789", letters.upper() + "0123456789"])
    body = "".join(rng.choice(alphabet) for _ in range(rng.randint(14, 44)))
    intro = rng.choice(["Authorization: Bearer", "pwd:", "pass =", "key is", "credentials:", "access key", "login with", ""])
    return intro, rng.choice(["", "", "sk-", "ghp_", "key-"]) + body


def _training_windows(texts: list[str], size: int, rng: random.Random) -> Iterator[tuple[list[str], list[int], str]]:
    """Windows of tokens with their tags: around what the patterns find, and elsewhere with made-up secrets."""
    for text in texts:
        spans = pattern_spans(text)
        tokens = list(_TOKEN.finditer(text))
        tags = [OUTSIDE] * len(tokens)
        for i, token in enumerate(tokens):
            inside = [s for s in spans if s[0] <= token.start() < s[1]] if spans else []
            # Of an assignment only the value is secret, which ends with the match.
            if inside and any(kind != "assign" or token.end() >= end for _, end, kind in inside):
                tags[i] = INSIDE if i and tags[i - 1] else BEGIN
        starts = {max(0, i - rng.randrange(size)) for i, tag in enumerate(tags) if tag == BEGIN}
        words = [t[0] for t in tokens]
        for start in sorted(starts):
            yield words[start : start + size], tags[start : start + size], text
        for _ in range(2):
            start = rng.randrange(max(1, len(words) - size))
            part, known = words[start : start + size], tags[start : start + size]
            if rng.random() < 0.4:
                intro, secret = _made_up_secret(rng)
                before, value = _TOKEN.findall(intro), _TOKEN.findall(secret)
                at = rng.randrange(len(part) + 1)
                part = part[:at] + before + value + part[at:]
                known = known[:at] + [OUTSIDE] * len(before) + [BEGIN] + [INSIDE] * (len(value) - 1) + known[at:]
            yield part[:size], known[:size], text


def fit_tagger(texts: list[str], size: int = 32, passes: int = 60, n_words: int = 2000, seed: int = 7) -> SecretTagger:
    """Train a tagger on ``texts`` by following the gradient of the tags' likelihood."""
    rng = random.Random(seed)
    windows = [w for w in _training_windows(texts, size, rng) if len(w[0]) == size]
    near = Counter()
    for tokens, tags, _ in windows:
        for i in np.flatnonzero(tags):
            near.update(t.lower() for t in tokens[max(0, i - 2) : i + 2] if len(t) <= 12 and not any(map(str.isdigit, t)))
    frequent = [w for w, n in sorted(near.items(), key=lambda item: (-item[1], item[0])) if n >= 5][:n_words]
    tagger = SecretTagger({w: i + 1 for i, w in enumerate(frequent)})
    if not windows:
        tagger.weights[:, OUTSIDE] = 1.0
        return tagger
    codes = np.array([[tagger._codes[t] for t in tokens] for tokens, _, _ in windows])
    shapes, words = np.divmod(codes, len(tagger.words) + 1)
    rows = np.stack([tagger.features(s, w) for s, w in zip(shapes, words)])
    kinds: dict[str, int] = {}
    for i, (_, _, text) in enumerate(windows):
        if text not in kinds:
            kinds[text] = _file_kind(tagger.encode(text)[0] // _CHANGES % _CLASSES)
        rows[i, :, -1] = tagger.offsets[-2] + kinds[text]
    tags = np.array([tags for _, tags, _ in windows])
    wanted = np.eye(3)[tags]
    wanted_moves = np.einsum("nta,ntb->ab", wanted[:, :-1], wanted[:, 1:])

    # Adam steps on the likelihood with a small quadratic penalty.
    n_weights, flat = tagger.weights.size, rows.reshape(-1)
    values, mean, spread = np.zeros(n_weights + 9), np.zeros(n_weights + 9), np.zeros(n_weights + 9)
    for step in range(1, passes + 1):
        weights, moves = values[:n_weights].reshape(-1, 3), values[n_weights:].reshape(3, 3)
        found, found_moves = marginals(weights[rows].sum(axis=2), moves)
        error = np.repeat((wanted - found).reshape(-1, 3), rows.shape[2], axis=0)
        slope = np.stack([np.bincount(flat, error[:, y], len(weights)) for y in range(3)], axis=1)
        slope = np.concatenate([slope.ravel(), (wanted_moves - found_moves).ravel()]) / len(windows) - 1e-4 * values
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    tagger.weights, tagger.moves = values[:n_weights].reshape(-1, 3), values[n_weights:].reshape(3, 3)
    return tagger


def sample_texts(docs: DataFrame, n_texts: int = 1000, max_chars: int = 20_000) -> list[str]:
    """Up to ``n_texts`` different texts of at most ``max_chars`` characters, the same for every run."""
    short = docs.where(F.length("text").between(1, max_chars)).select(F.xxhash64("text").alias("hash"), "text")
    first = short.select("hash").distinct().orderBy("hash").limit(n_texts)
    texts = short.join(F.broadcast(first), "hash").groupBy("hash").agg(F.min("text").alias("text"))
    return [row.text for row in texts.orderBy("hash").collect()]


def secret_spans(text: str, tagger: SecretTagger) -> list[tuple[int, int, str]]:
    """Everything the patterns find, and what the tagger marks apart from that."""
    fixed = pattern_spans(text)
    starts = [start for start, _, _ in fixed]
    furthest = [0, *accumulate((end for _, end, _ in fixed), max)]
    added = [
        (start, end, "model")
        for start, end in tagger.spans(text)
        if furthest[bisect_left(starts, end)] <= start
    ]
    return sorted([*fixed, *added], key=lambda span: (span[0], KINDS.index(span[2])))


def find_secrets(docs: DataFrame, n_texts: int = 1000, max_chars: int = 20_000) -> DataFrame:
    """``docs`` with ``secrets``, the spans of all secrets in ``text``.

    Spans are (kind, start, end) in characters, end exclusive, ordered by start. Kinds:
    ``assign`` (a password, token or key given a value of 12 characters or more),
    ``access`` (access key ids), ``hex`` (16 or more hexadecimal digits) and ``model``
    (marked by the tagger and not overlapping the others). The tagger is trained on up
    to ``n_texts`` texts of ``max_chars`` characters at most; every text is scanned
    whole. NULL and empty texts hold none. A column ``secrets`` of ``docs`` is replaced.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(fit_tagger(sample_texts(docs, n_texts, max_chars)))

    @F.pandas_udf(SPANS)
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(
                [
                    [{"kind": kind, "start": start, "end": end} for start, end, kind in secret_spans(text or "", tagger.value)]
                    for text in batch
                ]
            )

    return docs.withColumn("secrets", spans("text"))
