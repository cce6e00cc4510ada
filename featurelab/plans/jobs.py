"""End-to-end jobs with input and output locations as arguments.

Each job reads raw files, runs one workload and writes its tables. Writes are
idempotent: partitioned outputs use dynamic partition overwrite, so a rerun
after a failure replaces exactly the partitions it produces, and
unpartitioned outputs are replaced whole.

    python -m featurelab.plans.jobs tick-labelling --input ticks/ --output out/
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.io import (
    drop_materialized,
    materialize,
    read_current_table,
    shared_dir,
    swap_table,
    write_replacing_partitions,
    write_table,
)
from featurelab.operators import embeddings as emb
from featurelab.operators import encoding as enc
from featurelab.operators import models as mdl
from featurelab.operators import profiling as prof
from featurelab.operators import text as text_ops
from featurelab.plans import concrete as concrete_plans
from featurelab.plans import default_risk
from featurelab.plans import digits as digit_plans
from featurelab.plans import ticks as tick_plans
from featurelab.plans import training as training_plans
from featurelab.sources import articles as article_src
from featurelab.sources import concrete as concrete_src
from featurelab.sources import digits as digit_src
from featurelab.sources import loans as loan_src
from featurelab.sources import ticks as tick_src


def _resolved_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    feed = tick_src.read_tick_feed(spark, feed_path)
    shared_dir(spark)
    # One shuffle resolves revisions; both outputs read the checkpointed result.
    return tick_src.resolve_feed(feed).checkpoint(eager=True)


def tick_ingest_job(spark: SparkSession, feed_path: str, out_dir: str) -> None:
    """Clean tick table partitioned by trading day, plus the quarantine."""
    resolved = _resolved_feed(spark, feed_path)
    clean = tick_src.to_clean_columns(resolved.filter(F.col("_reason").isNull()))
    clean = clean.withColumn("trade_date", tick_src.trade_date(F.col("DateTimeStamp")))
    seen = resolved.select(tick_src.trade_date(F.col("ts")).alias("trade_date")).distinct()
    # A correction may leave a day without a valid tick.
    write_replacing_partitions(clean, f"{out_dir}/ticks", ["trade_date"], covered=seen)
    bad = resolved.filter(F.col("_reason").isNotNull()).select(
        "tick_id", "revision", "symbol", "ts", F.col("_reason").alias("reason"), tick_src.trade_date(F.col("ts")).alias("trade_date")
    )
    # Days without rejects now must lose their old ones, which replacing partitions would keep.
    old = read_current_table(spark, f"{out_dir}/quarantine", bad.schema)
    if old is not None:
        bad = bad.unionByName(old.join(seen, "trade_date", "left_anti").select(*bad.columns))
    swap_table(bad, f"{out_dir}/quarantine", ["trade_date"])


def tick_labelling_job(spark: SparkSession, feed_path: str, out_dir: str) -> None:
    """Raw feed to the labelled training table, partitioned by symbol."""
    resolved = _resolved_feed(spark, feed_path)
    clean = tick_src.to_clean_columns(resolved.filter(F.col("_reason").isNull()))
    labels = tick_plans.label_ticks(clean)
    write_replacing_partitions(labels, f"{out_dir}/labels", ["symbol"], covered=resolved.select("symbol"))
    bad = resolved.filter(F.col("_reason").isNotNull()).select(
        "tick_id", "revision", "symbol", "ts", F.col("_reason").alias("reason")
    )
    write_table(bad, f"{out_dir}/quarantine")


def tick_history_job(spark: SparkSession, feed_path: str, out_dir: str) -> None:
    """All versions of the ticks; ``featurelab.sources.ticks.known_at`` reads the ones known at a moment."""
    history = tick_src.version_history(tick_src.read_tick_feed(spark, feed_path))
    dated = history.withColumn("trade_date", tick_src.trade_date(F.col("DateTimeStamp")))
    write_table(dated, f"{out_dir}/tick_history", ["trade_date"])


def training_set_job(spark: SparkSession, feed_path: str, out_dir: str) -> None:
    """Training rows partitioned by split, and the scales that later ticks need."""
    clean = tick_src.to_clean_columns(_resolved_feed(spark, feed_path).filter(F.col("_reason").isNull()))
    rows, scales = training_plans.training_rows(clean)
    write_table(scales, f"{out_dir}/feature_scales")
    write_table(rows, f"{out_dir}/training_rows", ["split"])


def loan_ingest_job(spark: SparkSession, train_path: str, test_path: str, out_dir: str) -> None:
    train = loan_src.read_csv_as_text(spark, train_path)
    test = loan_src.read_csv_as_text(spark, test_path)
    missing = loan_src.check_test_columns(train, test)
    if missing:
        # The job goes on: these columns are NULL for the test rows.
        print(f"test table lacks train columns: {missing}")
    write_table(loan_src.invalid_train(train), f"{out_dir}/quarantine")
    write_table(loan_src.combined(train, test), f"{out_dir}/applications", ["split"])


def loan_preparation_job(spark: SparkSession, train_path: str, test_path: str, out_dir: str) -> None:
    """Profiles, encoding, statistics and correlations of the application data."""
    # Every report reads these copies instead of parsing and de-duplicating the CSV files again.
    train = materialize(loan_src.read_csv_as_text(spark, train_path).distinct(), "train")
    test = materialize(loan_src.read_csv_as_text(spark, test_path).distinct(), "test")
    for name, df in (("train", train), ("test", test)):
        prof.top_k(df, [F.col(loan_src.ID).asc()], 20).show(truncate=False)
    write_table(prof.class_counts(train, loan_src.TARGET), f"{out_dir}/class_counts")
    missing = prof.missing_report(train, never_missing=[loan_src.ID])
    card = prof.cardinality_report(train)
    profile = missing.join(card.select("feature", "n_unique"), "feature").select(
        "feature", "n_missing", "pct_missing", "n_unique", (F.col("n_unique") < 3).alias("encoded")
    )
    write_table(profile, f"{out_dir}/profile")
    write_table(prof.column_stats(train, ["DAYS_BIRTH", "DAYS_EMPLOYED"]), f"{out_dir}/column_stats")
    write_table(prof.correlation_matrix(train, train.columns), f"{out_dir}/pairwise_corr")
    encoded = [r["feature"] for r in spark.read.parquet(f"{out_dir}/profile").filter("encoded").collect()]
    codes = enc.fit_label_codes(train, encoded)
    for split, df in (("train", train), ("test", test)):
        out = enc.apply_label_codes(df.withColumn("split", F.lit(split)), codes, encoded, ["split", loan_src.ID])
        write_table(out, f"{out_dir}/encoded_{split}")


def loan_default_job(spark: SparkSession, train_path: str, test_path: str, out_dir: str) -> None:
    """Learns default risk, reports how well it ranks held-out applications, and scores the new ones."""
    train = materialize(loan_src.read_csv_as_text(spark, train_path), "train")
    write_table(loan_src.invalid_train(train), f"{out_dir}/quarantine")
    scores, model = default_risk.default_scores(train, loan_src.read_csv_as_text(spark, test_path))
    model.write().overwrite().save(f"{out_dir}/default_model")
    write_table(scores, f"{out_dir}/default_scores", ["split"])
    held_out = spark.read.parquet(f"{out_dir}/default_scores").where(F.col("split") == "holdout")
    report = spark.createDataFrame([(default_risk.pair_share(held_out),)], "pair_share double")
    write_table(report, f"{out_dir}/default_model_report")


def article_ingest_job(spark: SparkSession, csv_path: str, out_dir: str) -> None:
    """Latest crawl per article, merged with what an earlier run wrote."""
    new = article_src.read_articles_csv(spark, csv_path)
    table = f"{out_dir}/articles"
    old = read_current_table(spark, table)
    rows = new.select(*article_src.ARTICLE_SCHEMA.fieldNames())
    if old is not None:
        rows = rows.unionByName(
            old.withColumn("published", F.date_format("published", "yyyy-MM-dd")).select(*article_src.ARTICLE_SCHEMA.fieldNames())
        )
    shared_dir(spark)
    merged = article_src.article_table(rows).checkpoint(eager=True)
    swap_table(merged, table, ["publication"])


def article_features_job(spark: SparkSession, csv_path: str, out_dir: str) -> None:
    articles = article_src.latest_crawls(article_src.read_articles_csv(spark, csv_path))
    shared_dir(spark)
    tokens = text_ops.add_tokens(articles.select(article_src.ID, "content")).checkpoint(eager=True)
    write_table(emb.fit_word_vectors(tokens.select("filtered")), f"{out_dir}/word_vectors")
    words = spark.read.parquet(f"{out_dir}/word_vectors")
    features = emb.document_vectors(words, tokens, article_src.ID, ["filtered", "ngrams"])
    write_table(features, f"{out_dir}/article_features")
    vectors = spark.read.parquet(f"{out_dir}/article_features")
    write_table(text_ops.vector_correlation(vectors), f"{out_dir}/vector_corr")
    tokens.orderBy(article_src.ID).select(article_src.ID, "ngrams").show(20, truncate=False)


def concrete_regression_job(spark: SparkSession, lines_path: str, out_dir: str) -> None:
    lines = concrete_src.read_lines(spark, lines_path).withColumn("line_id", F.monotonically_increasing_id())
    shared_dir(spark)
    marked = concrete_src.with_parsed(lines).checkpoint(eager=True)
    write_table(marked.filter(F.col("_reason").isNotNull()).select("line_id", "file_name", F.col("_reason").alias("reason")), f"{out_dir}/rejects")
    parsed = marked.filter(F.col("_reason").isNull()).select("line_id", *concrete_src.COLUMNS)
    write_table(parsed, f"{out_dir}/parsed")
    data = concrete_plans.training_rows(parsed)
    model = mdl.fit_ols(data)
    write_table(mdl.coefficients_table(spark, model, concrete_src.FEATURES), f"{out_dir}/ols_fit")
    residuals = concrete_plans.residuals(model, data)
    write_table(residuals, f"{out_dir}/residuals")
    tuning = concrete_plans.penalty_report(parsed)
    write_table(tuning, f"{out_dir}/penalties")
    # The model to use on new lines learns from all of them.
    mdl.fit_ridge(data, tuning.where("chosen").first()["penalty"]).write().overwrite().save(f"{out_dir}/tuned_model")
    write_table(mdl.ols_metrics(spark.read.parquet(f"{out_dir}/residuals")), f"{out_dir}/ols_metrics")


def digit_classifier_job(spark: SparkSession, train_path: str, test_path: str, out_dir: str) -> None:
    train = digit_src.distinct_images(digit_src.read_digits_csv(spark, train_path))
    test = digit_src.distinct_images(digit_src.read_digits_csv(spark, test_path))
    write_table(
        digit_src.incomplete(train).withColumn("split", F.lit("train")).unionByName(
            digit_src.incomplete(test).withColumn("split", F.lit("test"))
        ),
        f"{out_dir}/quarantine",
    )
    data = digit_plans.training_vectors(train)
    model = mdl.fit_mlp(data, layers=digit_plans.LAYERS, block_size=digit_plans.BLOCK_SIZE, seed=digit_plans.SEED, max_iter=digit_plans.MAX_ITER)
    # The scoring stream loads this network, so a restart scores with the same one.
    model.write().overwrite().save(f"{out_dir}/network")
    scored = digit_plans.score(model, test)
    write_table(scored.select(digit_src.ID, digit_src.LABEL, "prediction"), f"{out_dir}/predictions")
    write_table(mdl.accuracy(spark.read.parquet(f"{out_dir}/predictions")), f"{out_dir}/accuracy")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    p.add_argument("job", choices=[
        "tick-ingest", "tick-labelling", "loan-ingest", "loan-preparation", "article-ingest",
        "article-features", "concrete-regression", "digit-classifier", "tick-history", "training-set", "loan-default",
    ])
    p.add_argument("--input", required=True, help="input location (train input for two-table jobs)")
    p.add_argument("--test-input", help="test input location for the loan and digit jobs")
    p.add_argument("--output", required=True)
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"featurelab-{args.job}").getOrCreate()
    two = {
        "loan-ingest": loan_ingest_job, "loan-preparation": loan_preparation_job, "loan-default": loan_default_job,
        "digit-classifier": digit_classifier_job,
    }
    one = {
        "tick-ingest": tick_ingest_job, "tick-labelling": tick_labelling_job, "article-ingest": article_ingest_job,
        "article-features": article_features_job, "concrete-regression": concrete_regression_job,
        "tick-history": tick_history_job, "training-set": training_set_job,
    }
    if args.job in two and not args.test_input:
        p.error("--test-input is required for this job")
    try:
        if args.job in two:
            two[args.job](spark, args.input, args.test_input, args.output)
        else:
            one[args.job](spark, args.input, args.output)
    finally:
        # The outputs are written (or the job failed): intermediate copies are no longer read.
        drop_materialized(spark)


if __name__ == "__main__":
    main()
