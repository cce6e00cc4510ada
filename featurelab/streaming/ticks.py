"""Streaming tick jobs: upserting ingestion and day-by-day labelling.

``ingest_ticks`` appends each micro-batch's resolved ticks (latest revision
per tick within the batch, with a validation reason) to a log; the clean
table and the quarantine are views that keep the highest revision per
tick_id over the whole log, so a later correction replaces an earlier one and
a redelivery changes nothing, whatever the delay.

``label_closed_days`` labels each (symbol, trading day) once the day is
closed: once a tick stamped at least ``close_after`` past the day's end has
arrived (in arrival order), or the stream ends. Ticks for a day that is
already closed are ignored. Ticks without a timestamp belong to no day and are
set aside (``undated_ticks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.functions import trading as tr
from featurelab.io import new_work_dir
from featurelab.operators import trading as ops
from featurelab.sources import ticks as src
from featurelab.streaming import common

# The feed's table inside a folder of tables.
TICKS_TABLE = "ticks"

DAY_LABEL_COLUMNS = [
    "tick_id", "symbol", "trade_date", "z",
    "reward0", "q0", "reward1", "q1", "reward2", "q2", "reward3", "q3",
    "reward4", "q4", "reward5", "q5", "reward6", "q6",
    "action_flat", "action_short", "action_long",
]


# ---------------------------------------------------------------------------
# Ingestion with upserts
# ---------------------------------------------------------------------------


def _resolved_batch(batch: DataFrame) -> DataFrame:
    resolved = src.resolve_feed(batch)
    return resolved.select("revision", "_reason", *[c for c in src.TICK_FEED_SCHEMA.fieldNames() if c != "revision"])


def ingest_ticks(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
):
    """Start the ingestion stream from files under the folder ``source``."""
    stream = common.file_stream(spark, source, src.TICK_FEED_SCHEMA, max_files_per_trigger=max_files_per_trigger, file_glob=file_glob)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        common.write_batch(_resolved_batch(batch), f"{table_dir}/log", batch_id)

    return common.start(stream, per_batch, checkpoint, available_now=available_now)


def _latest_in_log(spark: SparkSession, table_dir: str) -> DataFrame | None:
    log = common.read_log(spark, f"{table_dir}/log")
    if log is None:
        return None
    w = Window.partitionBy("tick_id").orderBy(F.col("revision").desc())
    return log.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank", common.BATCH)


def clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean tick table kept by the stream: highest revision per tick, valid only."""
    latest = _latest_in_log(spark, table_dir)
    if latest is None:
        return spark.createDataFrame([], src.to_clean_columns(spark.createDataFrame([], src.TICK_FEED_SCHEMA)).schema)
    return src.to_clean_columns(latest.filter(F.col("_reason").isNull()))


def quarantine_table(spark: SparkSession, table_dir: str) -> DataFrame:
    latest = _latest_in_log(spark, table_dir)
    return latest.filter(F.col("_reason").isNotNull()).select(
        "tick_id", "revision", "symbol", "ts", F.col("_reason").alias("reason")
    )


def price_bars(clean: DataFrame) -> DataFrame:
    """One-minute bars: ``open``, ``high``, ``low``, ``close`` and ``n_ticks`` per symbol and UTC minute."""
    place = F.struct("DateTimeStamp", "tick_id")
    minute = F.timestamp_micros(F.floor(F.unix_micros("DateTimeStamp") / 60_000_000) * 60_000_000).alias("bar_start")
    return clean.groupBy("symbol", minute).agg(
        F.min_by("Price", place).alias("open"),
        F.max("Price").alias("high"),
        F.min("Price").alias("low"),
        F.max_by("Price", place).alias("close"),
        F.count("*").alias("n_ticks"),
    )


def tick_bars_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingestion stream and return its price bars.

    The bars are a view over the table the stream keeps, so a late tick or a correction
    changes the bars it belongs to, whatever its delay.
    """
    return price_bars(tick_stream_ingest(spark, tables_dir))


def tick_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingestion stream over the tick feed and return the table it keeps."""
    work = new_work_dir(spark, "tick-stream-ingest")
    source = common.table_source(tables_dir, TICKS_TABLE)
    common.run(ingest_ticks(spark, source, f"{work}/table", f"{work}/checkpoint"))
    return clean_table(spark, f"{work}/table")


# ---------------------------------------------------------------------------
# Day labels once a day is closed
# ---------------------------------------------------------------------------

_DAY_US = 86_400_000_000
# The staged ticks of open days; the type of a partition column would be guessed otherwise.
_STAGED_SCHEMA = T.StructType(
    [*src.TICK_FEED_SCHEMA.fields, T.StructField(common.BATCH, T.LongType()), T.StructField("_day", T.LongType())]
)


def _day_number(ts) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(_DAY_US)).cast("bigint")


def label_days(ticks: DataFrame, cost: float = tr.DEFAULT_COST) -> DataFrame:
    """Labels of (symbol, trade_date) series from resolved feed rows of whole days."""
    latest = src.latest_revisions(ticks.drop("_reason", common.BATCH, "_closes_through", "_day"))
    resolved = latest.withColumn("symbol", src.normalise_symbol(F.col("symbol"))).filter(
        src.price_problem(F.col("price")).isNull()
    )
    clean = src.to_clean_columns(resolved).withColumn("trade_date", src.trade_date(F.col("DateTimeStamp")))
    series = ["symbol", "trade_date"]
    lab = ops.labelled_rows(clean.select("tick_id", *series, "DateTimeStamp", "Price"), series=series)
    lab = lab.select("tick_id", *series, "z", "_block", "_d")
    q = ops.add_rewards(ops.add_q_values(lab, cost, series=series), cost)
    q = q.withColumns({f"q{k}": F.col(f"_q{k}") / 100.0 for k in range(7)})
    q = ops.add_greedy_actions(q, [f"_q{k}" for k in range(7)])
    return q.select(*DAY_LABEL_COLUMNS)


def label_closed_days(
    spark: SparkSession,
    source: str,
    work_dir: str,
    checkpoint: str,
    close_after_hours: int = 12,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    cost: float = tr.DEFAULT_COST,
    file_glob: str | None = None,
):
    """Start the day-labelling stream. Call ``finish_open_days`` when the stream ends."""
    stream = common.file_stream(spark, source, src.TICK_FEED_SCHEMA, max_files_per_trigger=max_files_per_trigger, file_glob=file_glob)
    staged_root, closed_root, labels_root = f"{work_dir}/staged", f"{work_dir}/closed", f"{work_dir}/labels"
    close_us = (1 * _DAY_US) + close_after_hours * 3_600_000_000

    def closed_through_before(batch_id: int):
        log = common.read_log(spark, closed_root)
        if log is None:
            return None
        # Days closed at the end of an earlier run count as well.
        earlier = (F.col(common.BATCH) < batch_id) | (F.col(common.BATCH) >= common.FINAL_BATCH)
        row = log.filter(earlier).agg(F.max("closed_through").alias("t")).first()
        return None if row is None else row["t"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        prev = closed_through_before(batch_id)
        # A tick at ts closes every day d with (d + 1 day + close_after) <= ts.
        marked = batch.withColumn("_day", _day_number(F.col("ts"))).withColumn(
            "_closes_through", F.floor((F.unix_micros(F.col("ts")) - F.lit(close_us)) / F.lit(_DAY_US)).cast("bigint")
        )
        # Arrival time at which each day number is first closed within this batch (one row per day).
        closers = marked.groupBy("_closes_through").agg(F.min("received_at").alias("_at")).collect()
        close_at = {r["_closes_through"]: r["_at"] for r in closers if r["_closes_through"] is not None}
        days_in_batch = [r["_day"] for r in marked.select("_day").dropna().distinct().collect()]
        limits = []
        for d in days_in_batch:
            candidates = [at for t, at in close_at.items() if t >= d]
            limits.append((d, min(candidates) if candidates else None))
        limit_df = spark.createDataFrame(limits, "_day bigint, _limit timestamp")
        kept = marked.join(F.broadcast(limit_df), "_day", "left").filter(
            F.col("_limit").isNull() | (F.col("received_at") <= F.col("_limit"))
        )
        if prev is not None:
            kept = kept.filter(F.col("_day").isNull() | (F.col("_day") > F.lit(prev)))
        # Partitioned, so that closing a day reads that day only.
        common.write_batch(kept.drop("_limit", "_closes_through"), staged_root, batch_id, "_day")

        batch_through = max((t for t in close_at), default=None)
        through = prev if batch_through is None else (batch_through if prev is None else max(prev, batch_through))
        if through is None or (prev is not None and through <= prev):
            return
        staged = common.read_log(spark, staged_root, _STAGED_SCHEMA)
        lo = F.lit(prev) if prev is not None else F.lit(-(1 << 62))
        days = staged.filter((F.col(common.BATCH) <= batch_id) & (F.col("_day") > lo) & (F.col("_day") <= F.lit(through)))
        common.write_batch(label_days(days, cost), labels_root, batch_id)
        common.write_batch(spark.createDataFrame([(int(through),)], "closed_through bigint"), closed_root, batch_id)

    return common.start(stream, per_batch, checkpoint, available_now=available_now)


def finish_open_days(spark: SparkSession, work_dir: str, cost: float = tr.DEFAULT_COST) -> None:
    """At the end of the stream, label every staged day not closed yet."""
    staged = common.read_log(spark, f"{work_dir}/staged", _STAGED_SCHEMA)
    if staged is None:
        return
    closed = common.read_log(spark, f"{work_dir}/closed")
    prev = None if closed is None else closed.agg(F.max("closed_through").alias("t")).first()["t"]
    dated = staged.filter(F.col("_day").isNotNull())
    days = dated if prev is None else dated.filter(F.col("_day") > F.lit(prev))
    last = days.agg(F.max("_day").alias("d")).first()["d"]
    if last is None:
        return
    # Each finish has a batch of its own, numbered by the last day it closes.
    batch = common.FINAL_BATCH + int(last)
    common.write_batch(label_days(days, cost), f"{work_dir}/labels", batch)
    common.write_batch(spark.createDataFrame([(int(last),)], "closed_through bigint"), f"{work_dir}/closed", batch)


def undated_ticks(spark: SparkSession, work_dir: str) -> DataFrame:
    """Ticks without a timestamp, which no day can hold: the quarantine of the day stream."""
    staged = common.read_log(spark, f"{work_dir}/staged", _STAGED_SCHEMA)
    if staged is None:
        staged = spark.createDataFrame([], _STAGED_SCHEMA)
    return staged.filter(F.col("_day").isNull()).select(
        "tick_id", "revision", "symbol", "ts", F.lit("null_timestamp").alias("reason")
    )


def day_labels(spark: SparkSession, work_dir: str) -> DataFrame:
    log = common.read_log(spark, f"{work_dir}/labels")
    return log.select(*DAY_LABEL_COLUMNS)


def tick_day_labels_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the day-labelling stream over the feed, close the remaining days, return the labels."""
    work = new_work_dir(spark, "tick-day-labels")
    source = common.table_source(tables_dir, TICKS_TABLE)
    common.run(label_closed_days(spark, source, work, f"{work}/checkpoint"))
    finish_open_days(spark, work)
    return day_labels(spark, work)

