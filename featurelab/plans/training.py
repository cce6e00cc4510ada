"""Training tables made from the labelled ticks: the trades they prescribe, and scaled, split rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.io import materialize
from featurelab.operators import trading as ops
from featurelab.operators.ledger import trade_ledger as ledger
from featurelab.plans import ticks
from featurelab.sources import ticks as src

FEATURES = [*src.FEATURE_COLUMNS, "TotalMarketDepth", "BidAskRatio", "AskBidRatio"]
_DAY_SERIES = ["symbol", "trade_date"]


def trade_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trade that the greedy actions make from flat, to audit the labels before training."""
    lab = ticks.labelled(spark, tables_dir)
    q = ops.add_q_values(lab.select("tick_id", "symbol", "z", "_block", "_d", "Price", "next_tick_id", "next_Price"))
    return ledger(ops.add_greedy_actions(q, [f"_q{k}" for k in range(7)]))


def day_labelled(clean: DataFrame) -> DataFrame:
    """Features and Q-values of all ticks with a successor on their day; no label looks past it."""
    dated = clean.withColumn("trade_date", src.trade_date(F.col("DateTimeStamp")))
    columns = ["tick_id", *_DAY_SERIES, *src.FEATURE_COLUMNS]
    lab = ops.labelled_rows(dated.select(*columns, "DateTimeStamp"), series=_DAY_SERIES)
    lab = materialize(lab.select(*columns, "_block", "z", "_d"), "day-labelled-ticks")
    keys = [*_DAY_SERIES, "_block", "z"]
    q = ops.add_q_values(lab.select(*keys, "_d"), series=_DAY_SERIES, stored=True)
    slots = [(F.col(f"_q{k}") / 100.0).alias(f"q{k}") for k in range(7)]
    return ticks.add_depth_features(lab.join(q.select(*keys, *slots), keys)).drop("_block", "z", "_d")


def with_splits(rows: DataFrame, clean: DataFrame) -> DataFrame:
    """``split`` by date: the latest date of ``clean`` is 'test', the one before 'validation', the rest 'train'."""
    dates = clean.select(src.trade_date(F.col("DateTimeStamp")).alias("d")).distinct().orderBy(F.desc("d")).limit(2).collect()
    split = F.lit("train")
    for name, row in zip(("test", "validation"), dates):
        split = F.when(F.col("trade_date") == F.lit(row["d"]), name).otherwise(split)
    return rows.withColumn("split", split)


def _finite(name: str) -> F.Column:
    """The value, or NULL where it is NULL, NaN or infinite."""
    return F.when(~F.isnan(name) & (F.abs(name) < math.inf), F.col(name))


def feature_scales(rows: DataFrame) -> DataFrame:
    """``symbol``, ``feature``, ``mean`` and ``deviation`` over the training rows.

    Both are NULL for a feature with fewer than two different values.
    """
    train = rows.where(F.col("split") == "train")
    values = train.select("symbol", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), _finite(f).alias("v")) for f in FEATURES])))
    varies = F.min("v") < F.max("v")
    return values.groupBy("symbol", "feature").agg(
        F.when(varies, F.avg("v")).alias("mean"), F.when(varies, F.stddev_pop("v")).alias("deviation")
    )


def scaled(rows: DataFrame, scales: DataFrame) -> DataFrame:
    """``rows`` with every feature scaled by its symbol's mean and deviation; 0 where that is not possible."""
    by_symbol = scales.groupBy("symbol").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", F.struct("mean", "deviation")))).alias("_scales")
    )
    # One row per symbol, written first so that Spark can split the rows of a busy symbol.
    joined = rows.join(materialize(by_symbol, "scales"), "symbol", "left")
    changed = {
        f: F.coalesce((_finite(f) - F.col("_scales")[f]["mean"]) / F.col("_scales")[f]["deviation"], F.lit(0.0)) for f in FEATURES
    }
    return joined.withColumns(changed).drop("_scales")


def training_rows(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training table and the scales it was made with, from clean ticks."""
    rows = materialize(with_splits(day_labelled(clean), clean), "unscaled-training-rows")
    scales = materialize(feature_scales(rows), "feature-scales")
    return scaled(rows, scales).select("tick_id", "symbol", "split", *FEATURES, *ops.Q_COLS), scales


def tick_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled ticks split by date, with features scaled by what the training days show."""
    return training_rows(ticks.clean(spark, tables_dir))[0]
