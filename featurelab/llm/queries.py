"""Corpus operators applied to a folder of tables, one function per result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.io import new_work_dir, read_table
from featurelab.llm.bpe import BytePairCodec, decode_texts, encode_texts
from featurelab.llm.common import held_out
from featurelab.llm.html_text import extract_main_text
from featurelab.llm.pivots import nearest_neighbours
from featurelab.llm.quality import score_quality
from featurelab.llm.secrets import find_secrets
from featurelab.llm.simhash import near_duplicates
from featurelab.llm.toxicity import score_toxicity
from featurelab.llm.warc import read_warc, with_revisits, write_warc
from featurelab.llm.winnowing import contamination


def _scores(scored: DataFrame, evaluation) -> DataFrame:
    return scored.select("doc_id", evaluation.alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is kept out for evaluation."""
    evaluation = held_out(F.col("doc_id"), parts=5, part=0)
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return _scores(score_toxicity(docs.select("doc_id", "text"), labels, ~evaluation), evaluation)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is kept out for evaluation."""
    evaluation = held_out(F.col("doc_id"), parts=4, part=2)
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    return _scores(score_quality(docs.select("doc_id", "text"), labels, ~evaluation), evaluation)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words inside them, and a digest of the items' ids."""
    docs, benchmark = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    found = contamination(docs.select("doc_id", "text"), benchmark)
    return found.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.col("n_hit").cast("long"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """The 50,257-token byte-level codec from ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    return BytePairCodec(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the text decoded from them, and the columns ``more``."""
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *more,
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again."""
    codec = token_codec()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_digests(decode_texts(encode_texts(docs, codec), codec))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, shingle=3, radius=3).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives in the shared folder and read back from them."""
    pages = read_table(spark, tables_dir, "pages").select(
        F.col("page_id").alias("record_id"),
        F.col("url").alias("target_uri"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    )
    folder = new_work_dir(spark, "warc")
    write_warc(with_revisits(pages), folder, roll_bytes=256 << 20)
    return read_warc(spark, folder).select(
        F.when(F.col("record_id") != "", F.col("record_id")).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans as kind:start:end."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(docs).select(
        "doc_id",
        *[count(kind) for kind in ("assign", "access", "hex")],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
