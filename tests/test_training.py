"""Trades and training rows made from labels, on made-up feeds and on the smallest tables."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.operators import ledger
from featurelab.operators import trading as ops
from featurelab.plans import jobs, ticks, training
from featurelab.sources import ticks as src
from featurelab.streaming import ticks as tick_stream
from test_trading import GOLDEN, feed, feed_rows, random_series


def trades_of(spark, series, rows_per_block):
    lab = ops.labelled_rows(src.clean_ticks(feed(spark, series)), rows_per_block=rows_per_block)
    q = ops.add_q_values(lab)
    found = ledger.trade_ledger(ops.add_greedy_actions(q, [f"_q{k}" for k in range(7)]))
    return {(r["symbol"], r["trade_no"]): tuple(r)[2:] for r in found.collect()}


def walked(spark, series):
    """The same trades, following each series tick by tick."""
    labels = ticks.label_ticks(src.clean_ticks(feed(spark, series))).collect()
    prices, by_symbol, found = {r[0]: r[5] for r in feed_rows(series)}, defaultdict(list), {}
    for r in labels:
        by_symbol[r["symbol"]].append(r)
    for symbol, rows in by_symbol.items():
        rows.sort(key=lambda r: r["z"])
        last = max(r[0] for r in feed_rows(series) if r[2] == symbol)
        side = entry = None
        number = 0
        for r in [*rows, None]:
            tick = last if r is None else r["tick_id"]
            if side is None and r is not None and r["action_flat"] < 2:
                side, entry = ("long", "short")[r["action_flat"]], tick
            elif side and (r is None or r[f"action_{side}"] == {"long": 1, "short": 0}[side]):
                number += 1
                rise = round(100 * (prices[tick] - prices[entry])) * 1000
                found[symbol, number] = (side, entry, tick, ((rise if side == "long" else -rise) - 2603) / 100)
                side = None
    return found


@pytest.mark.parametrize("rows_per_block", [1, 3, 10**6])
def test_trades_equal_a_walk_through_the_series(spark, rows_per_block):
    assert trades_of(spark, GOLDEN, rows_per_block) == {("ABC", 1): ("long", 1, 2, 23.97), ("ABC", 2): ("short", 4, 5, 53.97)}
    series = random_series(np.random.default_rng(8), n_symbols=4)
    assert trades_of(spark, series, rows_per_block) == walked(spark, series)


def test_trades_add_up_to_the_best_return(spark, data_root):
    tables = f"{data_root}/sf0.001"
    profit = {r[0]: r[1] for r in training.trade_ledger(spark, tables).groupBy("symbol").agg(F.sum("profit")).collect()}
    best = {r["symbol"]: r["best_return"] for r in ticks.series_best_return(spark, tables).collect()}
    assert {s: profit.get(s, 0.0) for s in best} == pytest.approx(best)


def test_training_set(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    rows = training.tick_training_set(spark, tables).toPandas()
    labels = tick_stream.label_days(ticks.feed(spark, tables)).toPandas().set_index("tick_id")
    assert len(rows) == len(labels) and not rows.isna().any().any()
    assert (rows.set_index("tick_id")["q0"].sort_index() == labels["q0"].sort_index()).all()
    days = sorted(set(labels["trade_date"]))
    splits = rows["tick_id"].map(labels["trade_date"]).map({days[-1]: "test", days[-2]: "validation"}).fillna("train")
    assert (splits == rows["split"]).all()
    raw = ticks.add_depth_features(ticks.clean(spark, tables)).toPandas().set_index("tick_id")
    train = rows[rows["split"] == "train"]
    for symbol in sorted(set(rows["symbol"]))[:3]:
        for feature in training.FEATURES:
            values = raw.loc[train[train["symbol"] == symbol]["tick_id"], feature].astype(float)
            here = rows[rows["symbol"] == symbol]
            want = (raw.loc[here["tick_id"], feature].astype(float) - values.mean()) / values.std(ddof=0)
            assert np.allclose(here[feature], want.fillna(0.0), atol=1e-6)
    jobs.training_set_job(spark, f"{tables}/ticks.parquet", os.path.join(scratch, "out"))
    assert spark.read.parquet(f"{scratch}/out/training_rows").count() == len(rows)
    assert spark.read.parquet(f"{scratch}/out/feature_scales").count() == rows["symbol"].nunique() * len(training.FEATURES)


def test_ticks_known_at_a_moment(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    jobs.tick_history_job(spark, f"{tables}/ticks.parquet", scratch)
    history = spark.read.parquet(f"{scratch}/tick_history")
    for moment in (dt.datetime(2026, 3, 5, 12, 0), dt.datetime(2026, 4, 1)):
        seen = ticks.feed(spark, tables).where(F.col("received_at") <= F.lit(moment))
        want = {(r["tick_id"], r["Price"]) for r in src.clean_ticks(seen).collect()}
        assert {(r["tick_id"], r["Price"]) for r in src.known_at(history, moment).collect()} == want and want
