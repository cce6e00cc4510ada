"""Crawled news articles: latest crawl per article and the publication date.

Articles are re-crawled with appended text; the latest crawl (greatest
``crawled_at``) of each ``article_id`` is the one kept. Content is copied
unchanged -- no trimming, case change or Unicode normalisation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID = "article_id"

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("article_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("publication", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("published", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("crawled_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)


def read_articles_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Header CSV whose quoted fields may span lines (article bodies hold newlines)."""
    reader = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .schema(ARTICLE_SCHEMA)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.csv(path)


def latest_crawls(articles: DataFrame) -> DataFrame:
    """Per article_id the row with the greatest crawled_at (rows equal in both are copies)."""
    w = Window.partitionBy(ID).orderBy(F.col("crawled_at").desc())
    return articles.withColumn("_crawl", F.row_number().over(w)).filter(F.col("_crawl") == 1).drop("_crawl")


def parse_published(c):
    """A date for 'YYYY-MM-DD' or 'YYYY/MM/DD', NULL for anything else."""
    return (
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"), F.try_to_date(c, "yyyy/MM/dd"))
    )


def article_table(articles: DataFrame) -> DataFrame:
    latest = latest_crawls(articles)
    return latest.select(
        ID, "title", "publication", "author", parse_published(F.col("published")).alias("published"),
        "url", "crawled_at", "content",
    )
