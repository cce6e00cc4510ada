"""From raw documents to training tokens in five stages.

Each stage takes (spark, docs, tables_dir) and returns what it keeps; ``run`` writes
every result as Parquet in the shared folder and hands it to the next one. All stages
but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.io import materialize, read_table
from featurelab.llm import queries
from featurelab.llm.bpe import decode_texts, encode_texts
from featurelab.llm.common import held_out, small_batches
from featurelab.llm.quality import score_quality
from featurelab.llm.simhash import one_of_each_group
from featurelab.llm.toxicity import score_toxicity
from featurelab.llm.winnowing import contamination


def _written(docs: DataFrame, purpose: str) -> DataFrame:
    """``docs`` run at once, with little text at a time in the Python workers.

    Whole documents wait beside these workers, which leaves them less memory than a
    query over the text alone.
    """
    with small_batches(docs.sparkSession):
        return materialize(docs, purpose)


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    labels = read_table(spark, tables_dir, "labels")
    scored = score_toxicity(docs, labels, ~held_out(F.col("doc_id"), parts=5, part=0))
    return _written(scored.where(F.col("predicted") == 0).select(*docs.columns), "not-toxic")


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    labels = read_table(spark, tables_dir, "labels")
    scored = score_quality(docs, labels, ~held_out(F.col("doc_id"), parts=4, part=2))
    return _written(scored.where(F.col("predicted") == 1).select(*docs.columns), "good-quality")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs, shingle=3, radius=3)


def without_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.col("n_hit") == 0).select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with their number and digests of ids and decoded text."""
    codec = queries.token_codec()
    encoded = decode_texts(encode_texts(docs.select("doc_id", "text"), codec), codec)
    return _written(queries.token_digests(encoded, "token_ids"), "document-tokens")


STAGES = [
    ("toxicity", without_toxic),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_texts),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the tokens."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return docs
