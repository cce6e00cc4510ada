"""The order-book tick feed: declared schema, revision resolution, validation.

The raw feed repeats messages (redeliveries) and corrects ticks by sending a
higher ``revision`` of the same ``tick_id``. Cleaning keeps the highest
revision of every tick, normalises the symbol, drops the four columns the
labelling job does not use and renames the rest. A kept tick is valid when its
price is present and positive; the others go to the quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TICK_FEED_SCHEMA = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("bid_volume", T.DoubleType()),
        T.StructField("ask_volume", T.DoubleType()),
        T.StructField("tickcount", T.LongType()),
        T.StructField("depth_bid", T.DoubleType()),
        T.StructField("skewness_bid", T.DoubleType()),
        T.StructField("kurtosis_bid", T.DoubleType()),
        T.StructField("depth_ask", T.DoubleType()),
        T.StructField("skewness_ask", T.DoubleType()),
        T.StructField("kurtosis_ask", T.DoubleType()),
        T.StructField("obv", T.DoubleType()),
        T.StructField("cv_bid", T.DoubleType()),
        T.StructField("cv_ask", T.DoubleType()),
    ]
)

# Columns the labelling job does not use.
DROPPED_COLUMNS = ["tickcount", "obv", "cv_bid", "cv_ask"]

# Names of the remaining feed columns, in feed order, in the clean table.
RENAMED_COLUMNS = [
    "DateTimeStamp", "Price", "Bid_Volume", "Ask_Volume", "Depth_Bid", "Skewness_Bid",
    "Kurtosis_Bid", "Depth_Ask", "Skewness_Ask", "Kurtosis_Ask",
]
_FEED_VALUE_COLUMNS = [
    "ts", "price", "bid_volume", "ask_volume", "depth_bid", "skewness_bid",
    "kurtosis_bid", "depth_ask", "skewness_ask", "kurtosis_ask",
]

CLEAN_COLUMNS = ["tick_id", "symbol", "DateTimeStamp", "received_at", *RENAMED_COLUMNS[1:]]
FEATURE_COLUMNS = RENAMED_COLUMNS[1:]


def read_tick_feed(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed, read with the declared schema (no inference)."""
    return spark.read.schema(TICK_FEED_SCHEMA).parquet(path)


def normalise_symbol(c):
    return F.upper(F.trim(c))


def latest_revisions(feed: DataFrame) -> DataFrame:
    """Per ``tick_id`` the row with the highest revision.

    Rows equal in (tick_id, revision) are copies, so any of them will do. The
    rank filter is planned as a partial top-1 before the shuffle, so repeated
    messages are dropped map-side.
    """
    w = Window.partitionBy("tick_id").orderBy(F.col("revision").desc())
    return feed.withColumn("_rev_rank", F.row_number().over(w)).filter(F.col("_rev_rank") == 1).drop("_rev_rank")


def price_problem(price):
    """Reason a kept tick is invalid, or NULL when it is valid."""
    return F.when(price.isNull(), F.lit("null_price")).when(price <= 0, F.lit("nonpositive_price"))


def resolve_feed(feed: DataFrame) -> DataFrame:
    """Latest revision per tick with normalised symbol and a ``_reason`` column."""
    latest = latest_revisions(feed)
    return latest.withColumn("symbol", normalise_symbol(F.col("symbol"))).withColumn(
        "_reason", price_problem(F.col("price"))
    )


def to_clean_columns(resolved: DataFrame) -> DataFrame:
    """Drop the unused columns and rename the rest."""
    return resolved.select(
        "tick_id",
        "symbol",
        F.col("ts").alias("DateTimeStamp"),
        "received_at",
        *[F.col(src).alias(dst) for src, dst in zip(_FEED_VALUE_COLUMNS[1:], RENAMED_COLUMNS[1:])],
    )


def clean_ticks(feed: DataFrame) -> DataFrame:
    """One row per valid tick_id, columns as in ``CLEAN_COLUMNS``."""
    resolved = resolve_feed(feed)
    return to_clean_columns(resolved.filter(F.col("_reason").isNull()))


def quarantined_ticks(feed: DataFrame) -> DataFrame:
    """One row per tick_id whose latest revision is invalid, with the reason."""
    resolved = resolve_feed(feed)
    return resolved.filter(F.col("_reason").isNotNull()).select(
        "tick_id", "revision", "symbol", "ts", F.col("_reason").alias("reason")
    )


def version_history(feed: DataFrame) -> DataFrame:
    """Every revision that was ever the latest one received, with the period in which it was.

    A revision received after a higher one, or together with it, was never current.
    ``known_until`` is NULL for the revision that still holds.
    """
    once = feed.dropDuplicates(["tick_id", "revision"])
    arrival = Window.partitionBy("tick_id").orderBy("received_at", F.desc("revision"))
    highest = F.max("revision").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    current = once.withColumn("_highest", highest).where(F.col("_highest").isNull() | (F.col("revision") > F.col("_highest")))
    periods = current.withColumns(
        {
            "known_until": F.lead("received_at").over(arrival),
            "valid": price_problem(F.col("price")).isNull(),
            "symbol": normalise_symbol(F.col("symbol")),
        }
    )
    return periods.select(
        "tick_id", "revision", F.col("received_at").alias("known_from"), "known_until", "valid", "symbol",
        *[F.col(src).alias(dst) for src, dst in zip(_FEED_VALUE_COLUMNS, RENAMED_COLUMNS)],
    )


def known_at(history: DataFrame, moment) -> DataFrame:
    """The clean ticks as they were known at ``moment``, from a version history."""
    at = F.lit(moment)
    known = (F.col("known_from") <= at) & (F.col("known_until").isNull() | (F.col("known_until") > at))
    return history.where(F.col("valid") & known).drop("known_until", "valid")


def trade_date(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
