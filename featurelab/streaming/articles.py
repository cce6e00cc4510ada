"""Streaming article tokens: the latest crawl of each article wins.

Each micro-batch keeps its newest crawl per article, tokenises it and appends
it to a log; the table is the view of the newest crawl per article over the
log, so an older or repeated crawl arriving later changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.io import new_work_dir
from featurelab.operators import text as ops
from featurelab.sources import articles as src
from featurelab.streaming import common


def tokenise_articles(spark: SparkSession, source: str, table_dir: str, checkpoint: str, **kw):
    stream = common.file_stream(spark, source, src.ARTICLE_SCHEMA, max_files_per_trigger=kw.get("max_files_per_trigger"), file_glob=kw.get("file_glob"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        latest = src.latest_crawls(batch).select(src.ID, "crawled_at", "content")
        tokens = ops.add_tokens(latest).select(src.ID, "crawled_at", "filtered", "ngrams")
        common.write_batch(tokens, f"{table_dir}/log", batch_id)

    return common.start(stream, per_batch, checkpoint, available_now=kw.get("available_now", True))


def article_tokens_table(spark: SparkSession, table_dir: str) -> DataFrame:
    log = common.read_log(spark, f"{table_dir}/log")
    w = Window.partitionBy(src.ID).orderBy(F.col("crawled_at").desc())
    return (
        log.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(src.ID, "crawled_at", "filtered", "ngrams")
    )


def article_stream_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "article-stream-tokens")
    source = common.table_source(tables_dir, "articles")
    common.run(tokenise_articles(spark, source, f"{work}/table", f"{work}/checkpoint"))
    return article_tokens_table(spark, f"{work}/table")
