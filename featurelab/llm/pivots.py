"""Approximate nearest neighbours with a permutation index.

Every vector is represented by its nearest pivots in order. A block of vectors
keeps an inverted file: for each pivot, the vectors that have it and its place in
their order. A query adds up, over the lists of its own pivots, how far the places
differ (the footrule distance, with the length of the list for a pivot that a vector
lacks). The closest part of each block by that measure is then ranked by true distance.
Copies of one vector share an entry of the index, so they crowd out no other vector.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.io import materialize


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """Indexes of the ``length`` nearest pivots of each vector, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :length]


class InvertedFile:
    """Posting lists of one block: per pivot, the rows that hold it and the pivot's place there."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self.rows, self.length = orders.shape
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        self._posted = by_pivot // self.length
        self._places = by_pivot % self.length
        self._ends = np.searchsorted(flat[by_pivot], np.arange(n_pivots + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Distance of every row's pivot order to ``order``, up to a constant."""
        total = np.zeros(self.rows, dtype=np.int64)
        for place, pivot in enumerate(order):
            span = slice(self._ends[pivot], self._ends[pivot + 1])
            # What the shared pivot saves against one that the row lacks.
            total[self._posted[span]] -= self.length - np.abs(self._places[span] - place)
        return total


def _search_block(pivots: np.ndarray, k: int, length: int, share: float, least: int):
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(vectors):
            vectors = vectors.sort_values("vec_id")
            entry = pd.factorize(vectors["vector"].map(lambda v: v.tobytes()))[0]
            copy = pd.Series(entry).groupby(entry).cumcount().to_numpy()
            # Copies are equally far, so those with the smallest ids go first; one may be the query.
            kept = copy <= k
            ids, entry = vectors["vec_id"].to_numpy()[kept], entry[kept]
            data = np.stack(vectors["vector"].to_numpy()[kept])
            wanted = np.stack(queries["vector"].to_numpy())
            index = InvertedFile(nearest_pivots(data[copy[kept] == 0], pivots, length), len(pivots))
            count = min(index.rows, max(least, math.ceil(share * len(vectors))))
            # Entries are numbered by their smallest id, which settles equal footrule distances.
            numbers = np.arange(index.rows)
            orders = nearest_pivots(wanted, pivots, length)
            for query, vector, order in zip(queries["vec_id"].to_numpy(), wanted, orders):
                close = np.zeros(index.rows, dtype=bool)
                close[np.argpartition(index.footrule(order) * index.rows + numbers, count - 1)[:count]] = True
                near = np.flatnonzero(close[entry] & (ids != query))
                distance = np.sqrt(((data[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], distance))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": distance[best]}))
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return pd.concat(found or [empty]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return search


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    n_pivots: int = 256,
    length: int = 32,
    share: float = 0.3,
    least: int = 500,
    block_rows: int = 8192,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``embeddings`` holds ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``. Scores are Euclidean distances of the original vectors in double
    precision, ties go to the smaller id, and a query is never its own neighbour.
    Vectors that are NULL, empty, all zero or hold a NULL or non-finite component
    take no part, nor do rows without an id; repeated rows count once. Vectors are
    only compared with those of the same length.

    At most ``n_pivots`` different vectors per length, the first by hash, serve as
    pivots; all vectors are indexed. Of each block, as many different vectors as
    ``share`` of its rows and at least ``least`` are ranked by true distance, so
    recall holds as the table grows and when many rows are copies of one vector.
    """
    values = F.col("embedding").cast("array<double>")
    valid = (
        F.col("vec_id").isNotNull()
        & F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)), F.lit(False))
        & F.exists(values, lambda x: x != 0)
    )
    vectors = materialize(
        embeddings.where(valid)
        .select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector"))
        .distinct()
        .withColumn("size", F.size("vector")),
        "vectors",
    )
    results = None
    for size, rows in vectors.groupBy("size").count().orderBy("size").collect():
        same = vectors.where(F.col("size") == size)
        hashed = same.select("vector", F.xxhash64("vector").alias("hash"))
        first = hashed.select("hash").distinct().orderBy("hash").limit(n_pivots)
        chosen = hashed.join(F.broadcast(first), "hash").distinct().orderBy("hash", "vector").collect()
        pivots = np.array([r.vector for r in chosen])
        blocks = max(1, math.ceil(rows / block_rows))
        # Queries are cut as well, so a task holds a bounded number of either.
        queries = same.where(is_query)
        parts = max(1, math.ceil(queries.count() / block_rows))
        placed = same.select(
            "vec_id",
            "vector",
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).alias("block"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"),
        )
        asked = queries.select(
            "vec_id",
            "vector",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
            F.pmod(F.xxhash64("vec_id", "vector"), F.lit(parts)).alias("part"),
        )
        found = (
            asked.groupBy("block", "part")
            .cogroup(placed.groupBy("block", "part"))
            .applyInPandas(
                _search_block(pivots, k, min(length, len(pivots)), share, least),
                "query_id bigint, vec_id bigint, score double",
            )
        )
        results = found if results is None else results.unionByName(found)
    if results is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    # A block gives k rows at most for each query.
    best = results.groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_set(F.struct("score", "vec_id"))), 1, k).alias("best")
    )
    return best.select("query_id", F.posexplode("best").alias("at", "near")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "near.vec_id", "near.score"
    )
