"""Text features over a corpus: tokens, stop words, n-grams and counts.

Per-document work (tokenising, filtering, n-grams) is a projection. Corpus
counts explode tokens inside each task and aggregate with map-side combine,
so a frequent token costs one partial count per task, not one row per use.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import NGram, StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.functions import text as tx
from featurelab.io import materialize, shared_dir
from featurelab.operators.profiling import add_rank


def add_tokens(df: DataFrame, text_col: str = "content", n: int = 3) -> DataFrame:
    """words (tokenised), filtered (stop words removed) and ngrams of the filtered tokens.

    Stop words and n-grams use MLlib's transformers: a hash-set lookup per token
    and one linear pass per document.
    """
    words = df.withColumn("words", tx.tokenize(F.col(text_col)))
    remover = StopWordsRemover(
        inputCol="words", outputCol="filtered", stopWords=list(tx.ENGLISH_STOP_WORDS), caseSensitive=False
    )
    grams = NGram(n=n, inputCol="filtered", outputCol="ngrams")
    return grams.transform(remover.transform(words))


def term_counts(df: DataFrame, tokens_col: str, term: str = "token", n_col: str = "n") -> DataFrame:
    """Occurrences of every distinct term over all rows."""
    return df.select(F.explode(tokens_col).alias(term)).groupBy(term).agg(F.count(F.lit(1)).alias(n_col))


def top_terms(counts: DataFrame, k: int, term: str, n_col: str = "n") -> DataFrame:
    """The ``k`` most frequent terms (ties by term) with rank 1..k, as a top-k."""
    top = counts.orderBy(F.col(n_col).desc(), F.col(term).asc()).limit(k)
    return add_rank(top, [F.col(n_col).desc(), F.col(term).asc()])


def vocabulary(df: DataFrame, id_col: str, tokens_col: str = "filtered") -> DataFrame:
    """token, n_docs, n_occurrences: counted per (token, document) first, then per token."""
    per_doc = (
        df.select(id_col, F.explode(tokens_col).alias("token"))
        .groupBy("token", id_col)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return per_doc.groupBy("token").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("_n").cast("bigint").alias("n_occurrences")
    )


def volume_by(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Per key: documents, word tokens, filtered tokens and distinct filtered tokens."""
    sizes = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.sum(F.size("words")).cast("bigint").alias("n_words"),
        F.sum(F.size("filtered")).cast("bigint").alias("n_filtered"),
    )
    distinct = (
        df.select(key, F.explode("filtered").alias("_t"))
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    return sizes.join(distinct, key, "left").select(
        key, "n_articles", "n_words", "n_filtered", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct")
    )


def terms_of(df: DataFrame, keep: list[str], text_col: str = "content") -> DataFrame:
    """The columns ``keep`` and ``term``, one row per use of a term that is no stop word.

    Terms are the longest runs of letters, marks and numbers of the lower-cased text,
    so case and punctuation don't matter.
    """
    runs = F.regexp_extract_all(F.lower(text_col), F.lit(r"([\p{L}\p{M}\p{N}]+)"), 1)
    return df.select(*keep, F.explode(runs).alias("term")).where(~F.col("term").isin(tx.ENGLISH_STOP_WORDS))


def _best(df: DataFrame, group: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest positive ``score`` per group, with their ``rank``; ties by term."""
    order = Window.partitionBy(group).orderBy(F.desc("score"), "term")
    return df.where(F.col("score") > 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def keywords(df: DataFrame, id_col: str, k: int = 10, text_col: str = "content") -> DataFrame:
    """The ``k`` terms of each document with the highest tf-idf score, which must be positive.

    ``id_col``, ``rank``, ``term``, ``n`` (uses here), ``n_docs`` (documents that hold
    the term) and ``score`` = n ln((N + 1) / (n_docs + 1)) with N documents.
    """
    documents = df.select(id_col).distinct().count()
    uses = materialize(terms_of(df, [id_col], text_col).groupBy(id_col, "term").agg(F.count("*").alias("n")), "term-uses")
    # Written first, so that Spark can split a term that most documents hold.
    spread = materialize(uses.groupBy("term").agg(F.count("*").alias("n_docs")), "term-documents")
    score = F.round(F.col("n") * F.log((documents + 1) / (F.col("n_docs") + 1)), 6)
    best = _best(uses.join(spread, "term").withColumn("score", score), id_col, k)
    return best.select(id_col, "rank", "term", "n", "n_docs", "score")


def rising_terms(df: DataFrame, id_col: str, date_col: str, k: int = 20, text_col: str = "content") -> DataFrame:
    """The ``k`` terms of each month whose share of documents rose most against the month before.

    ``month``, ``rank``, ``term``, ``n_docs``, ``n_before`` and ``score``, the difference of the
    two shares in standard errors. Months without documents in the month before are left out.
    """
    dated = df.where(F.col(date_col).isNotNull()).withColumn("month", F.trunc(date_col, "month"))
    months = dated.groupBy("month").agg(F.countDistinct(id_col).alias("N"))
    before = months.select(F.add_months("month", 1).alias("month"), F.col("N").alias("M"))
    held = terms_of(dated, [id_col, "month"], text_col).distinct().groupBy("month", "term").agg(F.count("*").alias("n_docs"))
    held = materialize(held, "terms-by-month")
    earlier = held.select(F.add_months("month", 1).alias("month"), "term", F.col("n_docs").alias("n_before"))
    both = held.join(earlier, ["month", "term"], "left").na.fill(0, ["n_before"]).join(months.join(before, "month"), "month")
    share = (F.col("n_docs") + F.col("n_before")) / (F.col("N") + F.col("M"))
    error = F.sqrt(share * (1 - share) * (1 / F.col("N") + 1 / F.col("M")))
    rise = F.col("n_docs") / F.col("N") - F.col("n_before") / F.col("M")
    scored = both.withColumn("score", F.round(F.try_divide(rise, error), 6))
    return _best(scored, "month", k).select("month", "rank", "term", "n_docs", "n_before", "score")


# ---------------------------------------------------------------------------
# Frequent tokens in bounded memory (Misra-Gries summaries)
# ---------------------------------------------------------------------------


def _misra_gries(batches, tokens_col: str, k: int):
    """One partition's summary: at most ``k`` counters, each short by at most T_p/(k+1)."""
    counters = pd.Series(dtype="int64")
    total = 0
    for pdf in batches:
        toks = pdf[tokens_col].explode().dropna()
        total += len(toks)
        if len(toks) == 0:
            continue
        merged = counters.add(toks.value_counts(), fill_value=0).astype("int64")
        if len(merged) > k:
            cut = np.partition(merged.to_numpy(), len(merged) - k - 1)[len(merged) - k - 1]
            merged = merged[merged > cut] - cut
        counters = merged
    out = pd.DataFrame({"token": counters.index.astype(object), "n": counters.to_numpy(dtype="int64")})
    out = pd.concat([out, pd.DataFrame({"token": [None], "n": [total]})], ignore_index=True)
    yield out


def approx_frequent_terms(
    df: DataFrame, tokens_col: str = "filtered", support: float = 0.001, error: float = 0.0005
) -> DataFrame:
    """Terms with at least ``support`` x T occurrences, counts within ``error`` x T.

    Each task keeps a Misra-Gries summary of ``k`` counters (k chosen so each
    counter undercounts by at most error/2 x T); summaries are summed per term,
    which keeps the bound, and terms whose estimate reaches support - error/2
    are reported. Memory per task is one batch plus ``k`` counters.
    """
    k = int(np.ceil(2.0 / error))
    schema = T.StructType([T.StructField("token", T.StringType()), T.StructField("n", T.LongType())])
    col = tokens_col
    summaries = df.select(col).mapInPandas(lambda it: _misra_gries(it, col, k), schema)
    shared_dir(df.sparkSession)
    summed = summaries.groupBy("token").agg(F.sum("n").alias("n")).checkpoint(eager=True)
    total = summed.filter(F.col("token").isNull()).first()
    threshold = (support - error / 2.0) * (total["n"] if total is not None and total["n"] is not None else 0)
    return summed.filter(F.col("token").isNotNull() & (F.col("n") >= F.lit(threshold))).select(
        "token", F.col("n").cast("bigint").alias("n_approx")
    )


def approx_distinct_terms(df: DataFrame, tokens_col: str = "filtered", rsd: float = 0.005) -> DataFrame:
    return df.select(F.explode(tokens_col).alias("_t")).agg(
        F.approx_count_distinct("_t", rsd).cast("bigint").alias("n_distinct_approx")
    )


def vector_correlation(df: DataFrame, vec_col: str = "vec") -> DataFrame:
    """(i, j, corr): Pearson matrix between the dimensions of an array column."""
    mat = Correlation.corr(df.select(array_to_vector(vec_col).alias("_v")), "_v").head()[0].toArray()
    rows = [(int(i), int(j), float(mat[i, j])) for i in range(mat.shape[0]) for j in range(mat.shape[1])]
    return df.sparkSession.createDataFrame(rows, "i int, j int, corr double")
