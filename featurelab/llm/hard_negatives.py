"""Hard negatives for contrastive training, by joins with a threshold on the score.

An anchor's positives are the best-scoring rows of its own label; its hard negatives
are the best rows of other labels that score almost as high as a positive. Both are
searched as windows of scores: a join finds all rows above a threshold, and anchors
whose windows are not full go on with a lower one, so the result is exact.

Each block of rows keeps an inverted index for its threshold. The weakest dimensions of
a row are left out as long as their norm alone can't reach the threshold. A query adds
up products dimension by dimension, strongest first, and gives up a row once the norms
of what remains can't lift it over the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.io import materialize

# Shares of the usual score of two equal vectors, tried in turn before all rows are searched.
LEVELS = (0.8, 0.5, 0.35, 0.25)
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62
_ANCHORS_AT_ONCE = 64
_STEPS = 4  # Times at which rows are given up.


class ThresholdIndex:
    """Inverted index of a block of vectors for scores of at least ``least`` per unit of query norm."""

    def __init__(self, vectors: np.ndarray, least: float):
        self.strength = np.argsort((vectors**2).sum(axis=0), kind="stable")
        vectors = vectors[:, self.strength]
        self.norms = np.sqrt(np.cumsum(np.pad(vectors**2, ((0, 0), (1, 0))), axis=1))
        # A little below the threshold, so that rounding of norms loses nothing.
        left_out = (self.norms[:, 1:] < least * (1 - 1e-9)).sum(axis=1)
        self.rows = np.argsort(left_out, kind="stable")
        self.left_out, self.norms = left_out[self.rows], self.norms[self.rows]
        omitted = np.arange(vectors.shape[1]) < self.left_out[:, None]
        self.indexed = np.where(omitted, 0.0, vectors[self.rows])
        self.omitted = np.where(omitted, vectors[self.rows], 0.0)[:, : int(left_out.max(initial=0))]

    def scores(self, queries: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that some query may need, and the score of each query with each of them."""
        queries = queries[:, self.strength]
        norms = np.sqrt(np.cumsum(np.pad(queries**2, ((0, 0), (1, 0))), axis=1))
        size = queries.shape[1]
        at, partial = np.arange(len(self.rows)), np.zeros((len(queries), len(self.rows)))
        end = size
        for start in reversed([size * step // _STEPS for step in range(_STEPS)]):
            # Rows are sorted by what they leave out, so the lists of a dimension are a prefix.
            posted = np.searchsorted(self.left_out[at], end)
            partial[:, :posted] += queries[:, start:end] @ self.indexed[at[:posted], start:end].T
            # What is missing: dimensions not reached yet and those left out.
            missing = np.maximum(self.left_out[at], start)
            rest = norms[:, missing] * self.norms[at, missing]
            needed = (partial + rest * (1 + 1e-9) >= floors[:, None]).any(axis=0)
            at, partial, end = at[needed], partial[:, needed], start
        return self.rows[at], partial + queries[:, : self.omitted.shape[1]] @ self.omitted[at].T


def _first_in_windows(k: int, same_label: bool):
    """Search of one block: the ``k`` best rows of each window of each anchor."""

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            queries = np.stack(anchors["vector"].to_numpy()).astype(np.float64)
            lowest = anchors["windows"].map(lambda ws: min(w["floor"] for w in ws)).to_numpy(dtype=np.float64)
            norms = np.sqrt((queries**2).sum(axis=1))
            least = (lowest / np.maximum(norms, 1e-300)).min()
            index = ThresholdIndex(np.stack(rows["vector"].to_numpy()).astype(np.float64), least)
            for first in range(0, len(anchors), _ANCHORS_AT_ONCE):
                part = slice(first, first + _ANCHORS_AT_ONCE)
                at, scores = index.scores(queries[part], lowest[part])
                for anchor, score in zip(anchors.iloc[part].itertuples(index=False), scores):
                    wanted = (labels[at] == anchor.label) == same_label
                    wanted &= (ids[at] != anchor.anchor_id) & (score >= min(w["floor"] for w in anchor.windows))
                    near, score = at[wanted], score[wanted].astype(np.int64)
                    order = np.lexsort((ids[near], -score))
                    near, score = near[order], score[order]
                    for window in anchor.windows:
                        # Scores descend: the window starts at its highest score.
                        begin = np.searchsorted(-score, -window["high"])
                        end = min(np.searchsorted(-score, -window["floor"], side="right"), begin + k)
                        found.append(
                            pd.DataFrame(
                                {
                                    "anchor_id": anchor.anchor_id,
                                    "at": window["at"],
                                    "vec_id": ids[near[begin:end]],
                                    "score": score[begin:end],
                                }
                            )
                        )
        empty = pd.DataFrame({"anchor_id": [], "at": [], "vec_id": [], "score": []})
        return pd.concat(found or [empty]).astype({c: "int64" for c in empty})

    return search


def _fill_windows(
    anchors: DataFrame, rows: DataFrame, windows: DataFrame, floors: list[Column], k: int, same_label: bool, block_rows: int
) -> DataFrame:
    """The first ``k`` rows of every window: ``anchor_id``, ``at``, ``rank``, ``vec_id``, ``score``.

    ``windows`` holds ``anchor_id``, ``at``, ``low`` and ``high``. ``floors`` are the
    thresholds to try in turn; a window is done when it is full or its floor is its
    lower end.
    """
    n_blocks = max(1, math.ceil(rows.count() / block_rows))
    best_first = Window.partitionBy("anchor_id", "at").orderBy(F.desc("score"), "vec_id")
    done = []
    for floor in [*floors, F.col("low")]:
        asked = windows.withColumn("floor", F.greatest("low", floor.cast("long")))
        n_parts = max(1, math.ceil(asked.count() / block_rows))
        requests = (
            asked.groupBy("anchor_id")
            .agg(F.collect_list(F.struct("at", "floor", "high")).alias("windows"))
            .join(anchors, "anchor_id")
            .withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.lit(n_parts)))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
        )
        placed = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))).withColumn(
            "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_parts - 1).cast("long")))
        )
        keys = ["size", "block", "part"]
        hits = (
            requests.groupBy(*keys)
            .cogroup(placed.groupBy(*keys))
            .applyInPandas(_first_in_windows(k, same_label), "anchor_id bigint, at bigint, vec_id bigint, score bigint")
        )
        ranked = hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        ranked = materialize(ranked, "window-hits")
        full = ranked.where(F.col("rank") == k).select("anchor_id", "at", F.lit(True).alias("full"))
        state = asked.join(full, ["anchor_id", "at"], "left").withColumn("full", F.expr("full IS NOT NULL OR floor = low"))
        state = materialize(state, "windows")
        done.append(ranked.join(state.where("full"), ["anchor_id", "at"], "left_semi"))
        windows = state.where(~F.col("full")).select("anchor_id", "at", "low", "high")
        if windows.isEmpty():
            break
    filled = done[0]
    for more in done[1:]:
        filled = filled.unionByName(more)
    return filled


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    block_rows: int = 16384,
) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.

    ``embeddings`` holds ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a
    condition on ``vec_id``. Components are scaled and rounded down to whole numbers,
    and a score is the inner product with the anchor, which makes it exact while it fits
    in 53 bits. Higher scores come first, ties by the smaller id. Positives are the
    first ``positives`` other rows of the anchor's label; negatives are the first
    ``negatives`` rows of other labels whose score is within ``percent`` of the
    positive's. Where fewer exist, all are returned.

    Rows without an id, label or vector, or with a NULL or non-finite component, take no
    part. Of rows with the same id the smallest (label, vector) counts. Vectors are only
    compared with those of the same length.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = (
        embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.struct(
                F.col("label").cast("long").alias("label"),
                F.transform(values, lambda x: F.floor(x * scale)).alias("vector"),
            ).alias("row"),
        )
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.label", "row.vector", F.size("row.vector").alias("size"))
    )
    rows = materialize(rows, "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x.cast("double")))
    usual = rows.agg(F.percentile_approx(norm, 0.5)).first()[0] or 0.0
    # Aliases tell the anchors' columns from those of the rows they meet.
    names = {"vec_id": "anchor_id", "label": "label", "vector": "vector", "size": "size"}
    anchors = rows.where(is_anchor).select(*[F.col(c).alias(n) for c, n in names.items()])
    whole = anchors.select(
        "anchor_id", F.lit(0).cast("long").alias("at"), F.lit(_LOWEST).alias("low"), F.lit(_HIGHEST).alias("high")
    )
    floors = [F.lit(level * usual * usual) for level in LEVELS]
    found = _fill_windows(anchors, rows, whole, floors, positives, True, block_rows)
    pairs = materialize(
        found.select(
            "anchor_id", F.col("rank").cast("long").alias("at"), F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        ),
        "positives",
    )
    windows = pairs.select(
        "anchor_id",
        "at",
        F.ceil(F.col("positive_score") * percent[0] / 100).alias("low"),
        F.floor(F.col("positive_score") * percent[1] / 100).alias("high"),
    ).where("low <= high")
    upper_part = [F.col("high") - (F.col("high") - F.col("low")) * share for share in (0.1, 0.3)]
    mined = _fill_windows(anchors, rows, windows, upper_part, negatives, False, block_rows)
    return pairs.join(mined, ["anchor_id", "at"]).select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
