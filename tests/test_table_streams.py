"""Streaming queries over tables that are kept as folders of several files."""

import datetime as dt

from featurelab.sources import articles as article_src
from featurelab.sources import ticks as tick_src
from featurelab.streaming import articles, concrete, ticks


def test_articles(spark, scratch):
    names = article_src.ARTICLE_SCHEMA.fieldNames()
    # Made-up articles; the second has a newer crawl in another file.
    crawls = [(1, 1, "red apple pie"), (2, 1, "old text"), (2, 2, "green pear tart")]
    rows = [
        tuple({"article_id": i, "crawled_at": dt.datetime(2024, 1, day), "content": text}.get(n) for n in names)
        for i, day, text in crawls
    ]
    spark.createDataFrame(rows, article_src.ARTICLE_SCHEMA).repartition(3, "crawled_at", "content").write.parquet(f"{scratch}/articles.parquet")
    found = articles.article_stream_tokens(spark, scratch).collect()
    assert {r["article_id"]: r["filtered"] for r in found} == {1: ["red", "apple", "pie"], 2: ["green", "pear", "tart"]}
    assert len(found) == 2


def test_concrete_lines(spark, scratch):
    rows = [(i, "mix.csv", f"{i},0,0,0,0,0,0,7,30.5") for i in range(9)] + [(9, "mix.csv", "no numbers")]
    spark.createDataFrame(rows, concrete.LINE_SCHEMA).repartition(3).write.parquet(f"{scratch}/concrete_lines.parquet")
    assert sorted(r["line_id"] for r in concrete.concrete_stream_parse(spark, scratch).collect()) == list(range(9))


def write_applications(spark, folder):
    """Made-up applications in three files; the first is sent twice."""
    rows = [(i, str(i % 2), None if i < 3 else "5") for i in [*range(10), 0]]
    table = spark.createDataFrame(rows, "APPLICATION_ID string, TARGET string, AMT_CREDIT string")
    table.repartition(3).write.parquet(f"{folder}/applications_train.parquet")


def test_ticks(spark, scratch):
    names = tick_src.TICK_FEED_SCHEMA.fieldNames()
    rows = []
    for i in range(12):  # made-up ticks, one a minute
        at = dt.datetime(2024, 1, 2, 9, i)
        given = {"tick_id": i, "revision": 1, "symbol": "ABC", "ts": at, "received_at": at, "price": 10.0 + i}
        rows.append(tuple(given.get(n) for n in names))
    spark.createDataFrame(rows, tick_src.TICK_FEED_SCHEMA).repartition(3).write.parquet(f"{scratch}/ticks.parquet")
    labels = ticks.tick_day_labels_stream(spark, scratch).collect()
    assert sorted((r["tick_id"], r["z"]) for r in labels) == [(i, i) for i in range(11)]
    assert ticks.tick_stream_ingest(spark, scratch).count() == 12
    assert ticks.tick_bars_stream(spark, scratch).count() == 12
