"""Categorical encoding fitted on a training table and applied to others.

``fit_label_codes`` gives each non-NULL training value of a column an integer
code by descending frequency (ties by value), the order of MLlib's
``StringIndexer`` with ``frequencyDesc``; NULL and values never seen in
training share the next code, like ``handleInvalid="keep"``. The code table
holds fewer than three values per encoded column, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.columns import named_values
from featurelab.functions.numbers import DECIMAL_LITERAL


def _long_values(df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., feature, value) with one row per row and column, value as text."""
    return df.select(*keys, F.explode(named_values(cols)).alias("_fv")).select(*keys, "_fv.feature", "_fv.value")


def fit_label_codes(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Code table (feature, value, code, n_codes) fitted on ``train``."""
    counts = (
        _long_values(train, cols)
        .filter(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    w = Window.partitionBy("feature").orderBy(F.col("_n").desc(), F.col("value").asc())
    coded = counts.select(
        "feature",
        "value",
        (F.row_number().over(w) - 1).cast("int").alias("code"),
        F.count(F.lit(1)).over(Window.partitionBy("feature")).cast("int").alias("n_codes"),
    )
    return coded


def apply_label_codes(
    df: DataFrame, codes: DataFrame, cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """(keys..., feature, value, code) for every row and encoded column of ``df``."""
    names = set(df.columns)
    present = [c for c in cols if c in names]
    if not present:
        keyed = df.select(*keys).limit(0)
        return keyed.withColumns(
            {"feature": F.lit("").cast("string"), "value": F.lit("").cast("string"), "code": F.lit(0).cast("int")}
        )
    values = _long_values(df, present, keys)
    n_codes = codes.select("feature", "n_codes").distinct()
    every = df.sparkSession.createDataFrame([(c,) for c in present], "feature string")
    n_codes = every.join(n_codes, "feature", "left").select("feature", F.coalesce("n_codes", F.lit(0)).alias("n_codes"))
    out = values.join(F.broadcast(codes.select("feature", "value", "code")), ["feature", "value"], "left").join(
        F.broadcast(n_codes), "feature", "left"
    )
    return out.select(*keys, "feature", "value", F.coalesce("code", "n_codes").cast("int").alias("code"))


def text_columns(train: DataFrame, cols: Sequence[str], pattern: str = DECIMAL_LITERAL) -> list[str]:
    """Columns where some value is neither NULL, '' nor a number (decimal or NaN text)."""
    if not cols:
        return []
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(f"`{c}`").cast("string")
        t = F.trim(v)
        wordy = v.isNotNull() & (v != "") & ~t.rlike(pattern) & (F.lower(t) != "nan")
        aggs.append(F.count_if(wordy).alias(f"_t{i}"))
    row = train.agg(*aggs).first()
    return [c for i, c in enumerate(cols) if row[f"_t{i}"] > 0]


def unseen_categories(train: DataFrame, test: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(feature, value, n_test): test values of ``cols`` that never occur in train.

    Both sides are reduced to one row per (feature, value) with map-side
    combine before the anti-join, so a value held by most rows costs one row
    per task, not a hot join key.
    """
    seen = _long_values(train, cols).filter(F.col("value").isNotNull()).distinct()
    fresh = (
        _long_values(test.distinct(), cols)
        .filter(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n_test"))
    )
    return fresh.join(seen, ["feature", "value"], "left_anti").select("feature", "value", "n_test")
