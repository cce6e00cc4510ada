"""Loan profiling queries over the application tables.

Profiles use the distinct training rows (a repeated export counts once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.io import read_table
from featurelab.operators import encoding as enc
from featurelab.operators import profiling as prof
from featurelab.sources import loans as src

STATS_COLUMNS = ["DAYS_BIRTH", "DAYS_EMPLOYED"]
QUANTILE_COLUMNS = ["INCOME_YEARLY", "LOAN_AMOUNT", "YEARLY_PAYMENT", "DAYS_BIRTH", "DAYS_EMPLOYED", "BUREAU_SCORE_2"]
QUARTILES = [0.25, 0.5, 0.75]


def train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "applications_train")


def test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "applications_test")


def distinct_train(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """Train rows without repeats: all columns, or the id and ``cols`` only.

    Rows with the same id are copies, so choosing columns first gives the same rows
    and keeps the others out of the scan and the shuffle.
    """
    rows = train(spark, tables_dir)
    if cols:
        rows = rows.select(*[F.col(f"`{c}`") for c in dict.fromkeys([src.ID, *cols])])
    return rows.distinct()


def loan_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both tables as one; a train column that test lacks is NULL there."""
    return src.combined(train(spark, tables_dir), test(spark, tables_dir))


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.class_counts(distinct_train(spark, tables_dir, src.TARGET), src.TARGET)


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.missing_report(train(spark, tables_dir), never_missing=[src.ID], row_id=src.ID)


def top_missing(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return missing_report(spark, tables_dir).filter(F.col("rank") <= k)


def filter_missing(spark: SparkSession, tables_dir: str, column: str = "BUREAU_SCORE_3") -> DataFrame:
    d = distinct_train(spark, tables_dir, column)
    if column == src.ID:
        return d.filter(F.lit(False)).select(src.ID, F.col(src.ID).cast("string").alias("value"))
    return prof.filter_missing(d, column).select(src.ID, F.col(f"`{column}`").cast("string").alias("value"))


def cardinality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.cardinality_report(train(spark, tables_dir))


def low_cardinality_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.low_cardinality(train(spark, tables_dir))


def encoded_columns(spark: SparkSession, tables_dir: str) -> list[str]:
    """Names of the low-cardinality columns (a report of one row per column)."""
    rows = low_cardinality_columns(spark, tables_dir).select("feature").collect()
    order = train(spark, tables_dir).columns
    names = {r["feature"] for r in rows}
    return [c for c in order if c in names]


def encode_splits(tr: DataFrame, te: DataFrame, cols: list[str]) -> DataFrame:
    codes = enc.fit_label_codes(tr, cols)
    a = enc.apply_label_codes(tr.withColumn("split", F.lit("train")), codes, cols, ["split", src.ID])
    b = enc.apply_label_codes(te.withColumn("split", F.lit("test")), codes, cols, ["split", src.ID])
    return a.unionByName(b)


def label_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = encoded_columns(spark, tables_dir)
    tr = distinct_train(spark, tables_dir, *cols)
    te = test(spark, tables_dir)
    te = te.select(src.ID, *[F.col(f"`{c}`") for c in cols if c in te.columns and c != src.ID]).distinct()
    return encode_splits(tr, te, cols).select("split", src.ID, "feature", "value", "code")


def unseen_test_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    tr, te = train(spark, tables_dir), test(spark, tables_dir)
    test_cols = set(te.columns)
    shared = [c for c in tr.columns if c != src.ID and c in test_cols]
    cols = enc.text_columns(tr, shared)
    if not cols:
        return spark.createDataFrame([], "feature string, value string, n_test bigint")
    return enc.unseen_categories(tr, te, cols)


def column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.column_stats(distinct_train(spark, tables_dir, *STATS_COLUMNS), STATS_COLUMNS)


def numeric_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.numeric_column_stats(distinct_train(spark, tables_dir))


def pairwise_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = distinct_train(spark, tables_dir)
    return prof.correlation_matrix(d, d.columns)


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = distinct_train(spark, tables_dir)
    others = [c for c in d.columns if c != src.TARGET]
    corr = prof.cross_correlations(d, [src.TARGET], others, left_name="_t", right_name="feature")
    corr = corr.filter(F.col("corr").isNotNull() & (F.col("feature") != src.TARGET)).select("feature", "corr")
    return prof.add_rank(corr, [F.abs("corr").desc(), F.col("feature").asc()])


def approx_cardinality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.approx_cardinality_report(train(spark, tables_dir))


def approx_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    return prof.approx_quantiles(distinct_train(spark, tables_dir, *QUANTILE_COLUMNS), QUANTILE_COLUMNS, QUARTILES, accuracy)


def loan_preparation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per training column: missing values, cardinality and whether it is encoded."""
    miss = missing_report(spark, tables_dir).select("feature", "n_missing", "pct_missing")
    card = cardinality_report(spark, tables_dir).select("feature", "n_unique")
    return miss.join(card, "feature", "inner").select(
        "feature", "n_missing", "pct_missing", "n_unique", (F.col("n_unique") < 3).alias("encoded")
    )


def top_k_desc(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` columns with the most distinct values, largest first (ties by name)."""
    return cardinality_report(spark, tables_dir).filter(F.col("rank") <= k)


def preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows of each input by APPLICATION_ID, as the profiling job shows them."""
    tr = train(spark, tables_dir)
    te = test(spark, tables_dir)
    a = prof.top_k(tr, [F.col(src.ID).asc()], n).withColumn("split", F.lit("train"))
    b = prof.top_k(te, [F.col(src.ID).asc()], n).withColumn("split", F.lit("test"))
    if src.TARGET not in te.columns:
        b = b.withColumn(src.TARGET, F.lit(None).cast("string"))
    cols = ["split", *tr.columns]
    return a.select(*cols).unionByName(b.select(*cols))
