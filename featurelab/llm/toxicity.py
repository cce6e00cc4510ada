"""Toxicity scores from compression distances to two zstandard dictionaries.

One dictionary holds character runs that mark toxic texts, the other frequent
words of ordinary ones. Every word of a text is a window: it is compressed with
either dictionary, and the bytes that the toxic one saves are its gain. Toxic
texts show more windows of high gain; how much each gain says is calibrated on
the labelled sample, and a document's score is the calibrated sum over all its
windows. Windows are single words because a longer one mixes a marked word with
ordinary ones, whose lengths drown the few bytes that tell them apart.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.common import labelled_sample, warn_without_model

# Bytes after each window that both dictionaries end with. The compressor looks
# for no match in a block's last eight bytes and stores blocks raw if they save
# too little; this shared tail lifts both limits and adds the same to either length.
_TAIL = bytes(range(1, 9)) + bytes(range(14, 32))
_EDGES = ".,;:!?*#$%&|\"'()[]<>-"
_GAINS = 12
_MEMO = 400_000


def _windows(text: str | None) -> list[str]:
    return (text or "").lower().split()


def _runs(word: str, length: int = 5) -> set[str]:
    padded = f" {word} "
    return {padded[i : i + length] for i in range(max(1, len(padded) - length + 1))}


@dataclass
class CompressionModel:
    """Dictionary contents, the weight of each gain and the final calibration."""

    toxic: bytes
    ordinary: bytes
    weights: list[float]
    slope: float = 1.0
    offset: float = 0.0

    def __post_init__(self):
        self._open()

    def _open(self) -> None:
        # Fast strategy with a target length: literals stay uncompressed, so a
        # match's saving shows in the length.
        params = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=17, chain_log=16, search_log=4, min_match=4, target_length=1,
            strategy=zstandard.STRATEGY_FAST, write_content_size=0, write_dict_id=0, write_checksum=0,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        self._compressors = []
        for content in (self.toxic, self.ordinary):
            trained = zstandard.ZstdCompressionDict(content + _TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(compression_params=params)
            self._compressors.append(zstandard.ZstdCompressor(dict_data=trained, compression_params=params))
        self._memo: dict[str, float] = {}

    def __getstate__(self):
        return self.toxic, self.ordinary, self.weights, self.slope, self.offset

    def __setstate__(self, state):
        self.toxic, self.ordinary, self.weights, self.slope, self.offset = state
        self._open()

    def gain(self, word: str) -> int:
        """Bytes that the toxic dictionary saves on one window, from 0 to a fixed top."""
        window = f" {word.strip(_EDGES)} ".encode("utf-8", "replace") + _TAIL
        toxic, ordinary = self._compressors
        return min(max(len(ordinary.compress(window)) - len(toxic.compress(window)), 0), _GAINS - 1)

    def evidence(self, text: str | None) -> float:
        """Summed weight of all windows; the memo of repeated windows is bounded."""
        memo, total = self._memo, 0.0
        for word in _windows(text):
            weight = memo.get(word)
            if weight is None:
                if len(memo) >= _MEMO:
                    memo.clear()
                weight = self.weights[self.gain(word)]
                if len(word) <= 64:
                    memo[word] = weight
            total += weight
        return total

    def score(self, text: str | None) -> float:
        """Probability-like score in 0..1; a text without words gets that of no evidence."""
        return _sigmoid(self.slope * self.evidence(text) + self.offset)


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-min(max(x, -40.0), 40.0)))


def _dictionaries(toxic: list[str], ordinary: list[str], toxic_bytes: int, ordinary_bytes: int) -> tuple[bytes, bytes]:
    """Words with a character run that marks toxic texts, and frequent ordinary words.

    Both are in rising order of use, since recent content is cheapest to refer to.
    """
    counts = [Counter(), Counter()]
    for counter, texts in zip(counts, (toxic, ordinary)):
        # A word counts once for each word before it, so near copies of one text add nothing.
        seen: set[int] = set()
        for text in texts:
            words = [w.strip(_EDGES) for w in _windows(text)]
            for pair in set(zip(["", *words], words)):
                if (key := hash(pair)) not in seen:
                    seen.add(key)
                    counter[pair[1]] += 1
        counter.pop("", None)
    runs = [Counter(), Counter()]
    for counter, words in zip(runs, counts):
        for word, n in words.items():
            if len(word) <= 40:
                for run in _runs(word):
                    counter[run] += n
    share = 20 * sum(counts[0].values()) / max(1, sum(counts[1].values()))
    least = 5 if len(toxic) >= 200 else 2
    marks = {run for run, n in runs[0].items() if n >= least and n > share * (runs[1][run] + 0.5)}
    marked = [w for w, n in counts[0].items() if n >= 2 and len(w) <= 40 and _runs(w) & marks]
    marked.sort(key=lambda w: (counts[0][w], w))
    frequent = sorted((w for w, n in counts[1].items() if n >= 3 and len(w) <= 40), key=lambda w: (counts[1][w], w))
    join = lambda words, size: "".join(f" {w} " for w in words).encode("utf-8", "replace")[-size:]
    return join(marked, toxic_bytes), join(frequent, ordinary_bytes)


def _gain_counts(model: CompressionModel, text: str, memo: dict[str, int]) -> list[int]:
    """How many windows of ``text`` have each gain."""
    counts = [0] * _GAINS
    for word in _windows(text):
        if word not in memo:
            memo[word] = model.gain(word)
        counts[memo[word]] += 1
    return counts


def fit_compression_model(
    sample: list[tuple[str, int]], toxic_bytes: int = 4096, ordinary_bytes: int = 16384, few: int = 1000
) -> CompressionModel | None:
    """Train both dictionaries on labelled texts and calibrate the gains; None without both classes.

    The weights and the final threshold come from texts that the dictionaries have
    not seen. Usually one half of the sample trains and the other half calibrates.
    With fewer than ``few`` toxic texts that would waste too many: each quarter is
    then measured with dictionaries of the other three, and the final ones see all.
    """
    texts = [list(dict.fromkeys(t for t, label in sample if label == value)) for value in (1, 0)]
    if min(map(len, texts)) < 2:
        return None
    scarce = len(texts[0]) < few
    parts, measured = (4, range(4)) if scarce else (2, [1])

    def trained(toxic: list[str], ordinary: list[str]) -> CompressionModel:
        return CompressionModel(*_dictionaries(toxic, ordinary, toxic_bytes, ordinary_bytes), [0.0] * _GAINS)

    unseen: list[tuple[list[int], int]] = []
    for k in measured:
        model = trained(*([t for i, t in enumerate(group) if i % parts != k] for group in texts))
        memo: dict[str, int] = {}
        for label, group in zip((1, 0), texts):
            unseen += [(_gain_counts(model, t, memo), label) for t in group[k::parts]]
    if scarce:
        model = trained(*texts)

    shares = []
    for value in (1, 0):
        seen = [0.5 + sum(column) for column in zip(*(counts for counts, label in unseen if label == value))]
        shares.append([n / sum(seen) for n in seen])
    model.weights = [math.log(a / b) for a, b in zip(*shares)]
    # A larger gain never counts as weaker evidence than a smaller one.
    for k in range(1, _GAINS):
        model.weights[k] = max(model.weights[k], model.weights[k - 1])
    model.slope, model.offset = _calibrate(
        [(sum(n * w for n, w in zip(counts, model.weights)), label) for counts, label in unseen]
    )
    return model


def _calibrate(points: list[tuple[float, int]]) -> tuple[float, float]:
    """Slope and offset whose score of 0.5 lies at the threshold with the fewest errors."""
    points.sort()
    errors = sum(1 for _, y in points if y == 0)  # everything above the threshold
    best, cuts = errors, [points[0][0] - 1]
    for k, (x, y) in enumerate(points):
        errors += 1 if y else -1
        after = points[k + 1][0] if k + 1 < len(points) else x + 2
        if after > x and errors <= best:
            cuts = [(x + after) / 2] if errors < best else [*cuts, (x + after) / 2]
            best = errors
    cut = cuts[len(cuts) // 2]
    spread = max(1.0, abs(cut))
    return 4 / spread, -4 * cut / spread


def score_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column, per_class: tuple[int, int] = (8000, 2000), max_chars: int = 20_000
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5).

    The model is fitted on at most ``per_class`` labelled texts (ordinary, toxic)
    whose ``doc_id`` meets ``usable``; every row is then scored over its whole
    text. NULL and empty texts hold no window and score as ordinary. Repeated
    rows get equal scores. Without labelled texts of both classes every score is 0,
    with a warning if the labels exist.
    """
    model = fit_compression_model(labelled_sample(docs, labels, "toxic", usable, per_class, max_chars))
    if model is None:
        warn_without_model(labels, "toxic", usable)
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t) for t in texts], dtype="float64")

    scored = docs.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
