"""Concrete strength queries: parse the raw lines, profile them, fit least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.io import materialize, read_table
from featurelab.operators import models as mdl
from featurelab.operators import profiling as prof
from featurelab.sources import concrete as src


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "concrete_lines")


def concrete_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.parse(lines(spark, tables_dir))


def concrete_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.rejects(lines(spark, tables_dir))


def training_rows(parsed: DataFrame) -> DataFrame:
    return mdl.assemble(parsed.withColumn(mdl.LABEL, F.col(src.LABEL)), src.FEATURES)


def fit(spark: SparkSession, tables_dir: str):
    data = training_rows(concrete_parse(spark, tables_dir))
    return mdl.fit_ols(data), data


def ols_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = fit(spark, tables_dir)
    return mdl.coefficients_table(spark, model, src.FEATURES)


def ols_training_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _ = fit(spark, tables_dir)
    return mdl.training_trace_table(spark, model)


def residuals(model, data: DataFrame) -> DataFrame:
    scored = mdl.predictions(model, data)
    return scored.select(
        "line_id",
        F.col(mdl.LABEL).alias("label"),
        F.col("prediction"),
        (F.col(mdl.LABEL) - F.col("prediction")).alias("residual"),
    )


def ols_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, data = fit(spark, tables_dir)
    return mdl.ols_metrics(residuals(model, data))


def concrete_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, data = fit(spark, tables_dir)
    return residuals(model, data)


PENALTIES = (0.0, 0.01, 0.1, 1.0)


def with_held_out(parsed: DataFrame) -> DataFrame:
    """A quarter of the lines as ``held_out``; equal lines stay together on one side."""
    first = parsed.groupBy(*src.COLUMNS).agg((F.min("line_id") % 4 == 0).alias("held_out"))
    # Written first, so that Spark can split a line that is repeated very often.
    return parsed.join(materialize(first, "distinct-lines"), src.COLUMNS)


def penalty_report(parsed: DataFrame, penalties=PENALTIES) -> DataFrame:
    """``penalty``, ``n_fit``, ``n_held_out``, ``rmse`` on held-out lines, and which penalty is ``chosen``."""
    rows = materialize(training_rows(with_held_out(parsed)), "tuning-lines")
    fitted_on = rows.where(~F.col("held_out"))
    n_fit = fitted_on.count()
    reports = []
    for penalty in penalties:
        scored = mdl.predictions(mdl.fit_ridge(fitted_on, penalty), rows.where("held_out"))
        errors = mdl.ols_metrics(scored).first()
        reports.append((float(penalty), n_fit, errors["n"], errors["rmse"]))
    best = min(reports, key=lambda r: (r[3], r[0]))
    return parsed.sparkSession.createDataFrame(
        [(*r, r is best) for r in reports], "penalty double, n_fit bigint, n_held_out bigint, rmse double, chosen boolean"
    )


def concrete_model_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regression's error on held-out lines for each penalty."""
    return penalty_report(concrete_parse(spark, tables_dir))


def concrete_corr_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.correlation_matrix(concrete_parse(spark, tables_dir), src.COLUMNS)


def concrete_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.column_stats(concrete_parse(spark, tables_dir), src.COLUMNS)


def select_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model frame: strength aliased as ``label`` beside the eight features."""
    parsed = concrete_parse(spark, tables_dir)
    return parsed.select("line_id", F.col(src.LABEL).alias("label"), *src.FEATURES)


def ols_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """label - prediction of every training line of the least-squares fit."""
    return concrete_regression(spark, tables_dir).select("line_id", "residual")
