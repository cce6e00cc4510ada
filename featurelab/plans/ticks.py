"""Tick queries: from the raw feed to labelled training rows.

Each function takes a Spark session and the folder holding the tables
(``ticks.parquet``, ``instruments.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions import trading as tr
from featurelab.io import materialize, read_table, table_path
from featurelab.operators import profiling as prof
from featurelab.operators import trading as ops
from featurelab.operators.ordered import ROWS_PER_BLOCK, next_values, row_index as index_rows
from featurelab.sources import ticks as src

LABEL_COLUMNS = [
    "tick_id", "symbol", "DateTimeStamp", "Price", "Bid_Volume", "Ask_Volume", "Depth_Bid",
    "Skewness_Bid", "Kurtosis_Bid", "Depth_Ask", "Skewness_Ask", "Kurtosis_Ask", "z",
    "TotalMarketDepth", "BidAskRatio", "AskBidRatio",
    "reward0", "q0", "reward1", "q1", "reward2", "q2", "reward3", "q3",
    "reward4", "q4", "reward5", "q5", "reward6", "q6",
    "action_flat", "action_short", "action_long",
]


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_tick_feed(spark, table_path(tables_dir, "ticks"))


def clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.clean_ticks(feed(spark, tables_dir))


def tick_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tick table: latest revision per tick, valid prices, renamed columns."""
    return clean(spark, tables_dir)


def tick_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks whose latest revision has no usable price, with the reason."""
    return src.quarantined_ticks(feed(spark, tables_dir))


def tick_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each tick with the period in which it was the known one."""
    return src.version_history(feed(spark, tables_dir))


def add_depth_features(df: DataFrame) -> DataFrame:
    """Total depth and the two depth ratios; a ratio is NULL for a zero or NULL divisor."""
    bid, ask = F.col("Depth_Bid"), F.col("Depth_Ask")
    return df.withColumns(
        {
            "TotalMarketDepth": bid + ask,
            "BidAskRatio": F.when(ask != 0, bid / ask),
            "AskBidRatio": F.when(bid != 0, ask / bid),
        }
    )


def depth_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_depth_features(clean(spark, tables_dir)).select(
        "tick_id", "TotalMarketDepth", "BidAskRatio", "AskBidRatio"
    )


def feed_rows(spark: SparkSession, tables_dir: str) -> int:
    """Rows of the raw feed, from the file footers: an upper bound for its clean ticks."""
    return feed(spark, tables_dir).count()


def next_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next tick's id and price within each symbol's series (NULL for the last)."""
    c = clean(spark, tables_dir).select("tick_id", "symbol", "DateTimeStamp", "Price")
    out = next_values(c, ops.SERIES, ops.ORDER, ["tick_id", "Price"], rows=feed_rows(spark, tables_dir))
    return out.select(
        "tick_id", "symbol", "DateTimeStamp", "Price",
        F.col("next_tick_id"), F.col("next_Price").alias("next_price"),
    )


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless position z of every clean tick in one global (DateTimeStamp, tick_id) order."""
    c = clean(spark, tables_dir).select("tick_id", "DateTimeStamp")
    return index_rows(c, ops.ORDER, rows=feed_rows(spark, tables_dir)).select("tick_id", "z")


def top_two_symbols(c: DataFrame) -> tuple[str, str]:
    """The two symbols with the most clean ticks (ties by symbol)."""
    rows = c.groupBy("symbol").count().orderBy(F.desc("count"), F.asc("symbol")).limit(2).collect()
    if not rows:
        raise ValueError("no clean ticks")
    a = rows[0]["symbol"]
    b = rows[1]["symbol"] if len(rows) > 1 else a
    return a, b


def positional_join(
    spark: SparkSession, tables_dir: str, symbol_a: str | None = None, symbol_b: str | None = None
) -> DataFrame:
    """Pair the n-th tick of symbol_a with the n-th tick of symbol_b.

    Without both symbols, the two with the most clean ticks are paired; their
    exact counts need the cleaned feed before the pairing plan is built, so
    the four columns used are cleaned once and written to the shared folder.
    """
    c = clean(spark, tables_dir).select("tick_id", "symbol", "DateTimeStamp", "Price")
    if symbol_a is None or symbol_b is None:
        c = materialize(c, "clean-tick-prices")
        a, b = top_two_symbols(c)
        symbol_a = symbol_a or a
        symbol_b = symbol_b or b
    return ops.positional_pairs(c, symbol_a.upper(), symbol_b.upper())


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows with their price move only, for queries that need no other column."""
    c = clean(spark, tables_dir).select("tick_id", "symbol", "DateTimeStamp", "Price")
    return ops.labelled_rows(c, rows=feed_rows(spark, tables_dir))


def reward_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = ops.add_rewards(labelled(spark, tables_dir))
    return lab.select("tick_id", "symbol", *ops.REWARD_COLS)


def q_values_cents(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = labelled(spark, tables_dir).select("tick_id", "symbol", "z", "_block", "_d")
    return ops.add_q_values(lab)


def q_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = q_values_cents(spark, tables_dir)
    return q.select("tick_id", "symbol", *[(F.col(f"_q{k}") / 100.0).alias(f"q{k}") for k in range(7)])


def bellman_sweeps(spark: SparkSession, tables_dir: str, sweeps: int = 5) -> DataFrame:
    q = ops.bellman_sweeps(labelled(spark, tables_dir), sweeps=sweeps)
    return q.select("tick_id", *[(F.col(f"_q{k}") / 100.0).alias(f"q{k}") for k in range(7)])


def greedy_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = q_values_cents(spark, tables_dir)
    return ops.add_greedy_actions(q, [f"_q{k}" for k in range(7)]).select(
        "tick_id", "action_flat", "action_short", "action_long"
    )


def action_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = q_values_cents(spark, tables_dir)
    acts = ops.add_greedy_actions(q, [f"_q{k}" for k in range(7)])
    return ops.action_counts(acts)


def series_best_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = q_values_cents(spark, tables_dir)
    return ops.best_returns(q)


def label_ticks(
    c: DataFrame, rows_per_block: int = ROWS_PER_BLOCK, rows: int | None = None, cost: float = tr.DEFAULT_COST
) -> DataFrame:
    """The labelled training table from clean ticks (columns ``LABEL_COLUMNS``).

    Only each row's place and price move pass through the Q-value scan. The stored
    columns wait in a written table and are joined to the result.
    """
    stored = [col for col in LABEL_COLUMNS if col in c.columns]
    lab = ops.labelled_rows(c.select(*stored), rows_per_block=rows_per_block, rows=rows)
    lab = materialize(lab.select(*stored, "z", "_block", "_d"), "labelled-ticks")
    q = ops.add_q_values(lab.select("symbol", "_block", "z", "_d"), cost, stored=True)
    q = q.select("symbol", "_block", "z", *[f"_q{k}" for k in range(7)]).join(lab, ["symbol", "_block", "z"])
    q = ops.add_rewards(add_depth_features(q), cost)
    q = q.withColumns({f"q{k}": F.col(f"_q{k}") / 100.0 for k in range(7)})
    q = ops.add_greedy_actions(q, [f"_q{k}" for k in range(7)])
    return q.select(*LABEL_COLUMNS)


def tick_labelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_ticks(clean(spark, tables_dir), rows=feed_rows(spark, tables_dir))


def tick_label_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    lab = tick_labelling(spark, tables_dir)
    features = [
        "Price", "Bid_Volume", "Ask_Volume", "Depth_Bid", "Skewness_Bid", "Kurtosis_Bid",
        "Depth_Ask", "Skewness_Ask", "Kurtosis_Ask", "TotalMarketDepth", "BidAskRatio", "AskBidRatio",
    ]
    return prof.cross_correlations(lab, features, ops.Q_COLS, left_name="feature", right_name="label")


def tick_missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.missing_report(feed(spark, tables_dir), text_rule=False)


def tick_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean(spark, tables_dir)
    return prof.grouped_column_stats(c, ["symbol"], ["Price", "Depth_Bid", "Depth_Ask"])


# ---------------------------------------------------------------------------
# Building blocks of the labelling job, each as a query over the feed
# ---------------------------------------------------------------------------

_TABLES = [
    "ticks", "instruments", "applications_train", "applications_test", "articles",
    "concrete_lines", "digits_train", "digits_test",
]


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed without the four columns the labelling job does not use."""
    return feed(spark, tables_dir).drop(*src.DROPPED_COLUMNS)


def rename_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept feed columns renamed by position to the labelling job's names."""
    kept = drop_columns(spark, tables_dir)
    names = ["tick_id", "revision", "symbol", "DateTimeStamp", "received_at", *src.RENAMED_COLUMNS[1:]]
    return kept.toDF(*names)


def constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ticks with the reward and Q-value columns initialised to 0.0."""
    zeros = {}
    for k in range(7):
        zeros[f"reward{k}"] = F.lit(0.0)
        zeros[f"q{k}"] = F.lit(0.0)
    return clean(spark, tables_dir).select("tick_id").withColumns(zeros)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every input table, one aggregate per table."""
    parts = [
        read_table(spark, tables_dir, name).agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table"), "n")
        for name in _TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _greedy_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled tick and position: the greedy action, the new position and the step reward."""
    c = tr.cost_cents(tr.DEFAULT_COST)
    q = q_values_cents(spark, tables_dir).select("tick_id", "_d", *[f"_q{k}" for k in range(7)])
    acts = ops.add_greedy_actions(q, [f"_q{k}" for k in range(7)])
    per = F.explode(
        F.array(
            *[
                F.struct(F.lit(code).alias("position"), F.col(f"action_{name}").alias("action"))
                for code, name in tr.POSITION_NAMES.items()
            ]
        )
    ).alias("_pa")
    steps = acts.select("tick_id", "_d", per).select("tick_id", "_d", "_pa.position", "_pa.action")
    steps = steps.withColumn("new_position", tr.position_transition(F.col("position"), F.col("action")))
    return steps.withColumn(
        "reward", tr.step_reward_cents(F.col("_d"), F.col("position"), F.col("new_position"), c) / 100.0
    )


def position_transition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled tick and position, the greedy action and the position it leads to."""
    return _greedy_steps(spark, tables_dir).select("tick_id", "position", "action", "new_position")


def step_reward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled tick and position, the one-step reward of the greedy action."""
    return _greedy_steps(spark, tables_dir).select("tick_id", "position", "action", "new_position", "reward")


def row_argmax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best value from flat (max of q0, q1, q2) and its first index, per labelled tick."""
    q = q_values(spark, tables_dir)
    best, idx = tr.row_argmax([F.col("q0"), F.col("q1"), F.col("q2")])
    return q.select("tick_id", best.alias("max_value"), idx.alias("argmax"))


def bellman_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Bellman sweep applied to the Q-values: each slot becomes its reward plus
    the best next-row value of the position it ends in. The Q-values are its fixed
    point, so the result equals q_values."""
    q = q_values_cents(spark, tables_dir).select("tick_id", "symbol", "z", "_d", *[f"_q{k}" for k in range(7)])
    swept = ops.bellman_step(materialize(q, "q-values"))
    return swept.select("tick_id", *[(F.col(f"_n{k}") / 100.0).alias(f"q{k}") for k in range(7)])


def next_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelled tick, the Q-values of the next labelled row of its series (NULL at the end).

    The next row is found by an equi-join on (symbol, z + 1), spreading even one
    long series over all tasks.
    """
    q = q_values_cents(spark, tables_dir).select("tick_id", "symbol", "z", *[f"_q{k}" for k in range(7)])
    q = materialize(q, "q-values")
    nxt = q.select(
        "symbol", (F.col("z") - 1).alias("z"), *[(F.col(f"_q{k}") / 100.0).alias(f"next_q{k}") for k in range(7)]
    )
    return q.join(nxt, ["symbol", "z"], "left").select("tick_id", *[f"next_q{k}" for k in range(7)])
