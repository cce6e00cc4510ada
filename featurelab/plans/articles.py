"""Article text queries: tokens, stop words, trigrams, counts and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.io import materialize, new_work_dir, read_table, table_stamp, write_table
from featurelab.operators import embeddings as emb
from featurelab.operators import text as ops
from featurelab.sources import articles as src

TOP_TRIGRAMS = 100
_VECTORS: dict = {}


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "articles", schema=src.ARTICLE_SCHEMA)


def article_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.article_table(raw(spark, tables_dir))


def tokenised(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = src.latest_crawls(raw(spark, tables_dir)).select(src.ID, "publication", "crawled_at", "content")
    return ops.add_tokens(latest)


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenised(spark, tables_dir).select(src.ID, "words")


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenised(spark, tables_dir).select(src.ID, "filtered")


def ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenised(spark, tables_dir).select(src.ID, "ngrams")


def top_trigrams(spark: SparkSession, tables_dir: str, k: int = TOP_TRIGRAMS) -> DataFrame:
    counts = ops.term_counts(tokenised(spark, tables_dir), "ngrams", term="trigram")
    return ops.top_terms(counts, k, term="trigram")


def vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.vocabulary(tokenised(spark, tables_dir), src.ID)


def tokens_per_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.volume_by(tokenised(spark, tables_dir), "publication", src.ID)


def article_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's ten most characteristic words, for tagging and search."""
    return ops.keywords(src.latest_crawls(raw(spark, tables_dir)).select(src.ID, "content"), src.ID)


def article_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that rise most in the news each month."""
    return ops.rising_terms(article_ingest(spark, tables_dir).select(src.ID, "published", "content"), src.ID, "published")


def approx_top_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_frequent_terms(tokenised(spark, tables_dir), "filtered", support=0.001, error=0.0005)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_terms(tokenised(spark, tables_dir), "filtered")


def word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of the filtered tokens, trained once per session and state of the table.

    They stay in the shared folder, where later queries of the session find them.
    """
    key = (spark.sparkContext.applicationId, tables_dir, table_stamp(spark, tables_dir, "articles"))
    if key not in _VECTORS:
        path = new_work_dir(spark, "article-word-vectors")
        write_table(emb.fit_word_vectors(tokenised(spark, tables_dir).select("filtered")), path)
        _VECTORS[key] = path
    return spark.read.parquet(_VECTORS[key])


def word2vec_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_vectors(spark, tables_dir)


def document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emb.document_vectors(word_vectors(spark, tables_dir), tokenised(spark, tables_dir), src.ID)


def vector_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.vector_correlation(document_vectors(spark, tables_dir))


def article_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = materialize(tokenised(spark, tables_dir).select(src.ID, "filtered", "ngrams"), "article-tokens")
    return emb.document_vectors(word_vectors(spark, tables_dir), tokens, src.ID, ["filtered", "ngrams"])
