"""Word embeddings whose vocabulary stays in a table, and document vectors from them.

The model is a DataFrame with one row per token. A training pass cuts the corpus into
portions of a fixed number of tokens; each portion is joined with the vectors of the
tokens it uses, trained as a skip-gram model with negative samples in one task, and the
results are averaged per token. Neither the driver nor any task holds the vocabulary,
so it can grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.io import materialize

# Tokens of one list that are trained together; longer lists are cut.
SENTENCE = 1000
# Tokens whose vectors are updated at once.
_CHUNK = 256


def _start_vector(size: int, seed: int) -> Column:
    """Small components that depend on the token and the seed only."""
    part = F.sequence(F.lit(0), F.lit(size - 1))
    return F.transform(part, lambda k: (F.pmod(F.xxhash64("token", k, F.lit(seed)), F.lit(1 << 20)) / float(1 << 20) - 0.5) / size)


def _update(table: np.ndarray, rows: np.ndarray, slopes: np.ndarray, step_size: float) -> None:
    """Move each row of ``table`` along the sum of its slopes, by one mean slope at most.

    The bound keeps a token that fills much of a chunk from overshooting.
    """
    found, member, uses = np.unique(rows, return_inverse=True, return_counts=True)
    sums = np.stack([np.bincount(member.ravel(), slopes[:, k], len(found)) for k in range(table.shape[1])], axis=1)
    table[found] += sums * np.minimum(step_size, 1 / uses)[:, None]


def skip_gram(
    tokens: np.ndarray,
    sentence: np.ndarray,
    vectors: np.ndarray,
    contexts: np.ndarray,
    window: int,
    step_size: float,
    negatives: int,
    rng: np.random.Generator,
) -> None:
    """One pass over ``tokens`` (row numbers of both tables), which updates them in place.

    Each token is paired with those up to a random distance of ``window`` at most in the
    same sentence, and with ``negatives`` tokens drawn by their frequency.
    """
    reach = rng.integers(1, window + 1, len(tokens))
    steps = np.concatenate([np.arange(-window, 0), np.arange(1, window + 1)])
    for start in range(0, len(tokens), _CHUNK):
        centre = np.repeat(np.arange(start, min(start + _CHUNK, len(tokens))), len(steps))
        other = centre + np.tile(steps, len(centre) // len(steps))
        inside = (other >= 0) & (other < len(tokens)) & (np.abs(other - centre) <= reach[centre])
        centre, other = centre[inside], other[inside]
        together = sentence[centre] == sentence[other]
        centre, other = tokens[centre[together]], tokens[other[together]]
        drawn = tokens[rng.integers(0, len(tokens), (len(centre), negatives))]
        targets = np.column_stack([other, drawn])
        wanted = np.zeros(targets.shape)
        wanted[:, 0] = 1.0
        word, near = vectors[centre], contexts[targets]
        slope = wanted - 1 / (1 + np.exp(-np.einsum("pd,pkd->pk", word, near).clip(-30, 30)))
        # A drawn token that is the true neighbour says nothing.
        slope[:, 1:][drawn == other[:, None]] = 0.0
        _update(vectors, centre, np.einsum("pk,pkd->pd", slope, near), step_size)
        pull = slope[..., None] * word[:, None, :]
        _update(contexts, targets.ravel(), pull.reshape(-1, pull.shape[-1]), step_size)


def _train_portion(window: int, step_size: float, negatives: int, seed: int):
    def train(sentences: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("token", ignore_index=True)
        lists = sentences.sort_values("_order")["_tokens"].to_numpy()
        tokens = pd.Index(table["token"]).get_indexer(np.concatenate(lists))
        vectors, contexts = (np.stack(table[c].to_numpy()).astype(np.float64) for c in ("vector", "context"))
        rng = np.random.default_rng([seed, int(table["_portion"].iloc[0])])
        sentence = np.repeat(np.arange(len(lists)), [len(tokens) for tokens in lists])
        skip_gram(tokens, sentence, vectors, contexts, window, step_size, negatives, rng)
        uses = np.bincount(tokens, minlength=len(table))
        return pd.DataFrame({"token": table["token"], "n": uses, "vector": list(vectors), "context": list(contexts)})

    return train


def _average(column: str, size: int) -> Column:
    """Mean of an array column over the rows of a group, weighted by ``n``."""
    return F.array(*[F.sum(F.col(column)[k] * F.col("n")) / F.sum("n") for k in range(size)]).alias(column)


def fit_word_vectors(
    df: DataFrame,
    tokens_col: str = "filtered",
    vector_size: int = 3,
    window: int = 5,
    passes: int = 1,
    step_size: float = 0.025,
    negatives: int = 5,
    seed: int = 42,
    portion_tokens: int = 500_000,
) -> DataFrame:
    """Skip-gram vectors of every distinct token: ``token`` and ``vector``.

    Tokens without neighbours keep their start vector. NULL lists and tokens are left
    out. The same input, seed and ``portion_tokens`` give the same portions.
    """
    tokens = F.filter(tokens_col, lambda t: t.isNotNull())
    cut = F.transform(
        F.sequence(F.lit(0), F.floor((F.size("_all") - 1) / SENTENCE).cast("int")),
        lambda i: F.slice("_all", i * SENTENCE + 1, SENTENCE),
    )
    sentences = df.select(tokens.alias("_all")).where(F.size("_all") > 0).select(F.explode(cut).alias("_tokens"))
    # Numbered as well, so that sentences that repeat very often go to different portions.
    order = F.struct(F.xxhash64("_tokens").alias("hash"), F.monotonically_increasing_id().alias("row"))
    sentences = materialize(sentences.withColumn("_order", order), "sentences")
    total = sentences.agg(F.sum(F.size("_tokens"))).first()[0] or 0
    # Small corpora still use all cores, but portions need enough text to learn from.
    cores = df.sparkSession.sparkContext.defaultParallelism
    portions = max(math.ceil(total / portion_tokens), min(cores, math.ceil(total / 20_000)), 1)
    sentences = sentences.select(
        F.pmod(F.xxhash64("_order"), F.lit(portions)).alias("_portion"), F.col("_order.hash").alias("_order"), "_tokens"
    )
    used = materialize(sentences.select("_portion", F.explode("_tokens").alias("token")).distinct(), "tokens-in-portions")
    start = _start_vector(vector_size, seed)
    zeros = F.array_repeat(F.lit(0.0), vector_size)
    vectors = used.select("token").distinct().select("token", start.alias("vector"), zeros.alias("context"))
    train = _train_portion(window, step_size, negatives, seed)
    schema = "token string, n bigint, vector array<double>, context array<double>"
    for _ in range(passes):
        table = used.join(vectors, "token")
        trained = sentences.groupBy("_portion").cogroup(table.groupBy("_portion")).applyInPandas(train, schema)
        vectors = trained.groupBy("token").agg(_average("vector", vector_size), _average("context", vector_size))
        vectors = materialize(vectors, "word-vectors")
    return vectors.select("token", "vector")


def document_vectors(
    vectors: DataFrame,
    df: DataFrame,
    id_col: str,
    keep: Sequence[str] = (),
    tokens_col: str = "filtered",
    vector_size: int = 3,
    frequent_share: float = 1e-4,
) -> DataFrame:
    """``id_col``, the columns ``keep`` and ``vec``, the mean of the vectors of each row's tokens.

    A token without a vector counts but adds nothing; a row without tokens gets zeros.
    ``id_col`` must tell the rows apart. At most 1 / ``frequent_share`` tokens can each
    make up that share of all tokens; only their vectors are sent to every task, so
    that no task gets all uses of a frequent token. The others meet theirs in a join.
    """
    uses = df.select(id_col, F.explode(tokens_col).alias("token")).groupBy(id_col, "token").agg(F.count("*").alias("n"))
    uses = materialize(uses, "token-uses")
    counts = materialize(uses.groupBy("token").agg(F.sum("n").alias("total")), "token-counts")
    least = (counts.agg(F.sum("total")).first()[0] or 0) * frequent_share
    frequent = counts.where((F.col("total") >= least) & F.col("token").isNotNull()).select("token")
    known = vectors.select("token", "vector")
    hot = uses.join(F.broadcast(frequent.join(known, "token")), "token")
    rest = uses.join(F.broadcast(frequent), "token", "left_anti").join(known, "token")
    sums = [F.sum(F.col("vector")[k] * F.col("n")).alias(f"_{k}") for k in range(vector_size)]
    summed = hot.unionByName(rest).groupBy(id_col).agg(*sums)
    size = F.greatest(F.size(F.coalesce(tokens_col, F.array())), F.lit(1))
    mean = F.array(*[F.coalesce(F.col(f"_{k}") / size, F.lit(0.0)) for k in range(vector_size)])
    return df.join(summed, id_col, "left").select(*dict.fromkeys([id_col, *keep]), mean.alias("vec"))
