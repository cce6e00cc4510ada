"""End-to-end jobs on files made from the smallest tables; reruns leave no duplicates."""

import datetime as dt
import os

from pyspark.sql import functions as F

from featurelab.plans import jobs
from featurelab.plans import ticks as tick_plans
from featurelab.sources import ticks as tick_src


def test_tick_jobs_rerun_cleanly(spark, data_root, scratch):
    feed = f"{data_root}/sf0.001/ticks.parquet"
    out = os.path.join(scratch, "out")
    for _ in range(2):
        jobs.tick_ingest_job(spark, feed, out)
    ticks = spark.read.parquet(f"{out}/ticks")
    expected = tick_plans.tick_ingest(spark, f"{data_root}/sf0.001")
    assert ticks.count() == expected.count() == ticks.select("tick_id").distinct().count()
    assert ticks.select("trade_date").distinct().count() > 1
    for _ in range(2):
        jobs.tick_labelling_job(spark, feed, out)
    labels = spark.read.parquet(f"{out}/labels")
    assert labels.count() == tick_plans.tick_labelling(spark, f"{data_root}/sf0.001").count()


def _ticks(*rows):
    """Feed rows from (tick_id, revision, day, price), all of one made-up symbol."""
    made = []
    for tick_id, revision, day, price in rows:
        ts = None if day is None else dt.datetime(2026, 3, day, 10, 0, tick_id)
        made.append((tick_id, revision, "ABC", ts, dt.datetime(2026, 3, day or 1, 11), price, *[1.0] * 2, 1, *[1.0] * 9))
    return made


def test_days_and_rejects_follow_later_runs(spark, scratch):
    out = os.path.join(scratch, "out")

    def ingest(number, *rows):
        feed = os.path.join(scratch, f"feed{number}")
        spark.createDataFrame(_ticks(*rows), tick_src.TICK_FEED_SCHEMA).write.parquet(feed)
        jobs.tick_ingest_job(spark, feed, out)
        jobs.tick_labelling_job(spark, feed, out)
        clean = {r["tick_id"] for r in spark.read.parquet(f"{out}/ticks").collect()}
        quarantine = spark.read.schema("tick_id long, trade_date date").parquet(f"{out}/quarantine")
        return clean, {r["tick_id"] for r in quarantine.collect()}, spark.read.parquet(f"{out}/labels").count()

    # A run without rejects, and one more after it.
    assert ingest(1, (1, 1, 2, 5.0), (2, 1, 3, 5.0), (3, 1, 3, 6.0)) == ({1, 2, 3}, set(), 2)
    assert ingest(2, (1, 1, 2, 5.0)) == ({1, 2, 3}, set(), 0)
    # The correction takes the day's only valid tick away.
    assert ingest(3, (1, 1, 2, 5.0), (1, 2, 2, 0.0)) == ({2, 3}, {1}, 0)
    assert ingest(4, (1, 3, 2, 5.0)) == ({1, 2, 3}, set(), 0)


def test_loan_jobs_from_csv(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    train_csv, test_csv = os.path.join(scratch, "train"), os.path.join(scratch, "test")
    spark.read.parquet(f"{tables}/applications_train.parquet").write.option("header", True).csv(train_csv)
    spark.read.parquet(f"{tables}/applications_test.parquet").write.option("header", True).csv(test_csv)
    out = os.path.join(scratch, "loans")
    jobs.loan_ingest_job(spark, train_csv, test_csv, out)
    apps = spark.read.parquet(f"{out}/applications")
    assert {r["split"] for r in apps.select("split").distinct().collect()} == {"train", "test"}
    jobs.loan_preparation_job(spark, train_csv, test_csv, out)
    profile = spark.read.parquet(f"{out}/profile")
    assert profile.count() == 35
    assert spark.read.parquet(f"{out}/pairwise_corr").count() == 35 * 35


def test_text_and_regression_jobs(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    csv = os.path.join(scratch, "articles")
    spark.read.parquet(f"{tables}/articles.parquet").write.option("header", True).option("escape", '"').csv(csv)
    out = os.path.join(scratch, "text")
    jobs.article_ingest_job(spark, csv, out)
    jobs.article_ingest_job(spark, csv, out)
    arts = spark.read.parquet(f"{out}/articles")
    n_ids = spark.read.parquet(f"{tables}/articles.parquet").select("article_id").distinct().count()
    assert arts.count() == n_ids == arts.select("article_id").distinct().count()
    jobs.article_features_job(spark, csv, out)
    assert spark.read.parquet(f"{out}/vector_corr").count() == 9
    lines = os.path.join(scratch, "lines")
    spark.read.parquet(f"{tables}/concrete_lines.parquet").select("file_name", "line").write.partitionBy(
        "file_name"
    ).text(lines)
    jobs.concrete_regression_job(spark, lines, out)
    metrics = spark.read.parquet(f"{out}/ols_metrics").first()
    residuals = spark.read.parquet(f"{out}/residuals")
    assert metrics["n"] == residuals.count()
    assert abs(residuals.agg(F.sum("residual")).first()[0]) < 1e-6 * metrics["n"] * 100
