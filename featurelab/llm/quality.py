"""Quality scores from a linear classifier with naive Bayes features.

A text is the set of n-grams it holds, taken from three views: its bytes, its
shape (runs of letters, capitals, digits, white space and each punctuation mark)
and which words repeat the one before. Each n-gram's indicator is scaled by the
log-count ratio of the two classes, and a hinge-loss model is fitted on the scaled
indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.common import labelled_sample, warn_without_model

_BITS = 17
_SPACE = 1 << _BITS
_BLOCK = 1 << 20  # bytes of text that are turned into n-grams at a time
_REPEATS = (1, 2, 3, 5, 8, 16)


def _shape_codes() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint8)
    codes[128:] = ord("a")
    for first, last, code in (("a", "z", "a"), ("A", "Z", "A"), ("0", "9", "0")):
        codes[ord(first) : ord(last) + 1] = ord(code)
    codes[[9, 10, 11, 12, 13, 32]] = 32
    return codes


_SHAPE = _shape_codes()


def _mark(seen: np.ndarray, symbols: np.ndarray, lengths: range, seed: int) -> None:
    """Set the bucket of every n-gram of ``symbols``."""
    h = np.full(len(symbols), seed, dtype=np.uint32)
    for n in range(1, lengths.stop):
        if len(symbols) < n:
            return
        h = h[: len(symbols) - n + 1] * np.uint32(0x01000193) + symbols[n - 1 :] + np.uint32(n)
        if n >= lengths.start:
            seen[(h * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)] = True


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of all n-grams in the whole text, ascending; empty for no text."""
    seen = np.zeros(_SPACE, dtype=bool)
    data = (text or "").encode("utf-8", "replace")
    for start in range(0, len(data), _BLOCK):
        raw = np.frombuffer(data[start : start + _BLOCK + 5], dtype=np.uint8)
        _mark(seen, raw.astype(np.uint32), range(2, 4), 7)
        shape = _SHAPE[raw]
        letters = (shape == ord("a")) | (shape == ord("A")) | (shape == 32)
        keep = np.ones(len(shape), dtype=bool)
        keep[1:] = (shape[1:] != shape[:-1]) | ~letters[1:]
        _mark(seen, shape[keep].astype(np.uint32), range(2, 7), 1_000_003)
    words = (text or "").split()
    same = bytes(map(eq, words, islice(words, 1, None)))
    for n in _REPEATS:
        if b"\x01" * n in same:
            seen[n] = True
    return np.flatnonzero(seen).astype(np.uint32)


@dataclass
class LinearModel:
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        found = ngram_buckets(text)
        margin = float(self.weights[found].sum()) / max(1.0, len(found)) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -40, 40))))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per n-gram, the log of its smoothed share in positive texts over that in negative ones."""
    counts = np.ones((2, _SPACE))
    for found, label in zip(rows, labels):
        counts[int(label > 0), found] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def dual_coordinate_descent(
    rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray, cost: float, passes: int
) -> np.ndarray:
    """Weights of the L2-regularised hinge-loss model over unit-scaled ratio features.

    One dual variable per text is optimised at a time within 0..cost, the cost
    being weighted so that both classes count the same.
    """
    weights = np.zeros(_SPACE)
    alpha = np.zeros(len(rows))
    values = [ratios[r] / max(1.0, len(r)) ** 0.5 for r in rows]
    norms = np.array([max(float(v @ v), 1e-9) for v in values])
    share = np.array([np.mean(labels < 0), np.mean(labels > 0)])
    caps = cost * 0.5 / share[(labels > 0).astype(int)]
    rng = np.random.default_rng(11)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            gradient = labels[i] * float(weights[rows[i]] @ values[i]) - 1
            updated = min(max(alpha[i] - gradient / norms[i], 0.0), caps[i])
            if updated != alpha[i]:
                weights[rows[i]] += (updated - alpha[i]) * labels[i] * values[i]
                alpha[i] = updated
    return weights


def fit_linear_model(
    sample: list[tuple[str, int]], accept_at: float, cost: float = 1.0, passes: int = 12
) -> LinearModel | None:
    """Fit on labelled texts; None unless both classes are there.

    The score is a logistic curve of the margin that passes ``accept_at`` at margin 0.
    """
    if len({label for _, label in sample}) < 2:
        return None
    rows = [ngram_buckets(text) for text, _ in sample]
    labels = np.array([1.0 if label else -1.0 for _, label in sample])
    ratios = log_count_ratios(rows, labels)
    weights = ratios * dual_coordinate_descent(rows, ratios, labels, cost, passes)
    return LinearModel(weights.astype(np.float32), 2.0, float(np.log(accept_at / (1 - accept_at))))


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column,
    accept_at: float = 0.7,
    per_class: tuple[int, int] = (2500, 5000),
    max_chars: int = 100_000,
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of ``accept_at``).

    The model is fitted on at most ``per_class`` labelled texts (low, good quality)
    whose ``doc_id`` meets ``usable``; every row is then scored over its whole
    text. NULL and empty texts hold no n-gram and get ``accept_at`` itself.
    Repeated rows get equal scores. Without labelled texts of both classes every
    score is 1, with a warning if the labels exist.
    """
    model = fit_linear_model(labelled_sample(docs, labels, "quality", usable, per_class, max_chars), accept_at)
    if model is None:
        warn_without_model(labels, "quality", usable)
        return docs.withColumns({"score": F.lit(1.0), "predicted": F.lit(1)})

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    scored = docs.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= accept_at).cast("int"))
