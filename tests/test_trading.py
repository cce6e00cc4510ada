"""Tick labelling on small made-up feeds: golden values, edge cases and block independence."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.functions import trading as rules
from featurelab.operators import ordered
from featurelab.operators import trading as ops
from featurelab.plans import ticks as plans
from featurelab.sources import ticks as src
from test_maxplus import serial_q

T0 = datetime(2026, 3, 2, 8, 0, 0)


def feed_rows(series):
    """Raw feed rows for {symbol: [(seconds, price), ...]} with ids in time order."""
    rows = []
    tick_id = 1
    events = sorted((sec, sym, price) for sym, ticks in series.items() for sec, price in ticks)
    for sec, sym, price in events:
        ts = T0 + timedelta(seconds=sec)
        rows.append((tick_id, 1, sym, ts, ts, price, 10.0, 20.0, 1, 100.0, 0.1, 3.0, 50.0, -0.1, 2.5, 1.0, 0.2, 0.3))
        tick_id += 1
    return rows


def feed(spark, series):
    return spark.createDataFrame(feed_rows(series), src.TICK_FEED_SCHEMA)


GOLDEN = {"ABC": [(0, 50.00), (60, 50.05), (120, 50.02), (180, 50.03), (240, 49.95), (300, 49.96)]}


@pytest.mark.parametrize("rows_per_block", [1, 2, 4, 10**6])
def test_golden_labels(spark, rows_per_block):
    clean = src.clean_ticks(feed(spark, GOLDEN))
    out = plans.label_ticks(clean, rows_per_block=rows_per_block).orderBy("z").collect()
    assert [r["z"] for r in out] == [0, 1, 2, 3, 4]
    first = out[0]
    assert [first[f"q{k}"] for k in range(7)] == [77.94, 23.97, 73.97, 73.97, 50.0, 73.97, 103.97]
    assert [first[f"reward{k}"] for k in (0, 1, 4, 6)] == [23.97, -76.03, -50.0, 50.0]
    actions = [(r["action_flat"], r["action_short"], r["action_long"]) for r in out]
    assert actions == [(0, 0, 2), (1, 2, 1), (2, 2, 1), (1, 2, 1), (2, 0, 2)]
    q1 = [out[1][f"q{k}"] for k in range(7)]
    assert q1 == [-2.06, 73.97, 53.97, 53.97, 100.0, 53.97, 23.97]


def random_series(rng, n_symbols=4, max_len=40):
    series = {}
    for s in range(n_symbols):
        n = int(rng.integers(1, max_len))
        secs = np.cumsum(rng.integers(0, 400, size=n))  # repeated timestamps included
        prices = np.round(50 + np.cumsum(rng.integers(-3, 4, size=n)) * 0.01, 2)
        series[f"S{s}"] = [(int(a), float(max(p, 0.01))) for a, p in zip(secs, prices)]
    return series


def expected_q(series):
    """Serial backward pass per symbol in (time, tick_id) order, keyed by tick_id."""
    rows = feed_rows(series)
    out = {}
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r[2], []).append(r)
    for sym, rs in by_symbol.items():
        rs.sort(key=lambda r: (r[3], r[0]))
        cents = np.array([round(r[5] * 100) for r in rs], dtype=np.int64)
        d = 1000 * (cents[1:] - cents[:-1])
        q = serial_q(d)
        for r, qq in zip(rs[:-1], q):
            out[r[0]] = tuple(int(x) for x in qq)
    return out


@pytest.mark.parametrize("rows_per_block", [1, 7, 10**6])
def test_q_values_do_not_depend_on_blocks(spark, rows_per_block):
    rng = np.random.default_rng(11)
    series = random_series(rng)
    clean = src.clean_ticks(feed(spark, series))
    lab = ops.labelled_rows(clean, rows_per_block=rows_per_block).select("tick_id", "symbol", "z", "_block", "_d")
    got = {r["tick_id"]: tuple(r[f"_q{k}"] for k in range(7)) for r in ops.add_q_values(lab).collect()}
    assert got == expected_q(series)


@pytest.mark.parametrize("rows_per_block", [1, 7])
def test_sweeps_do_not_depend_on_blocks(spark, rows_per_block):
    rng = np.random.default_rng(5)
    series = random_series(rng, n_symbols=3, max_len=30)
    clean = src.clean_ticks(feed(spark, series))
    lab = ops.labelled_rows(clean, rows_per_block=rows_per_block)
    base = ops.labelled_rows(clean, rows_per_block=10**6)
    for h in (1, 3, 7):
        a = {r["tick_id"]: tuple(r[f"_q{k}"] for k in range(7)) for r in ops.bellman_sweeps(lab, h).collect()}
        b = {r["tick_id"]: tuple(r[f"_q{k}"] for k in range(7)) for r in ops.bellman_sweeps(base, h).collect()}
        assert a == b
    full = {r["tick_id"]: tuple(r[f"_q{k}"] for k in range(7)) for r in ops.bellman_sweeps(lab, 60).collect()}
    assert full == expected_q(series)


@pytest.mark.parametrize("rows_per_block", [1, 3, 8])
def test_horizons_longer_than_a_block(spark, rows_per_block):
    series = random_series(np.random.default_rng(6), n_symbols=3, max_len=40)
    lab = ops.labelled_rows(src.clean_ticks(feed(spark, series))).persist()
    longest = max(map(len, series.values()))

    def swept(horizon, block):
        found = ops.bellman_sweeps(lab, horizon, rows_per_block=block).collect()
        return {r["tick_id"]: tuple(r[f"_q{k}"] for k in range(7)) for r in found}

    for horizon in (5, 10, 18):
        assert swept(horizon, rows_per_block) == swept(horizon, 1000)
    assert swept(longest, rows_per_block) == expected_q(series)


def test_row_index_and_next_values_with_tiny_blocks(spark):
    rng = np.random.default_rng(2)
    series = random_series(rng, n_symbols=3)
    clean = src.clean_ticks(feed(spark, series))
    idx = ordered.row_index(clean, ["DateTimeStamp", "tick_id"], rows_per_block=2)
    rows = idx.select("tick_id", "DateTimeStamp", "z").collect()
    order = sorted(rows, key=lambda r: (r["DateTimeStamp"], r["tick_id"]))
    assert [r["z"] for r in order] == list(range(len(rows)))
    nxt = ordered.next_values(
        clean, ["symbol"], ["DateTimeStamp", "tick_id"], ["tick_id"], rows_per_block=2
    ).collect()
    by_symbol = {}
    for r in nxt:
        by_symbol.setdefault(r["symbol"], []).append(r)
    for rs in by_symbol.values():
        rs.sort(key=lambda r: (r["DateTimeStamp"], r["tick_id"]))
        assert [r["next_tick_id"] for r in rs] == [r["tick_id"] for r in rs[1:]] + [None]


def test_edge_cases(spark):
    series = {
        "ONE": [(0, 10.0)],  # a one-tick series has no labelled row
        "FLAT": [(0, 20.0), (1, 20.0), (2, 20.0)],  # constant prices: ties go to the first index
        "DOWN": [(0, 30.0), (5000, 29.9), (5001, 29.8)],  # an empty stretch between ticks
        "TINY": [(0, 60.0), (1, 59.99), (2, 59.98)],  # moves smaller than the entry cost
        "SAME": [(0, 40.0), (0, 40.01), (0, 40.02)],  # equal timestamps ordered by tick_id
    }
    rows = feed_rows(series)
    rows.append((999, 1, " flat", T0, T0, None, 1.0, 1.0, 1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0))
    df = spark.createDataFrame(rows, src.TICK_FEED_SCHEMA)
    clean = src.clean_ticks(df)
    labels = {r["tick_id"]: r for r in plans.label_ticks(clean, rows_per_block=2).collect()}
    by_symbol = {}
    for r in labels.values():
        by_symbol.setdefault(r["symbol"], []).append(r)
    assert "ONE" not in by_symbol
    assert len(by_symbol["FLAT"]) == 2
    for r in by_symbol["FLAT"]:
        assert r["q2"] == 0.0 and r["action_flat"] == 2 and r["action_short"] == 0 and r["action_long"] == 1
    # Falling prices: selling short from flat is best, never buying.
    first_down = min(by_symbol["DOWN"], key=lambda r: r["z"])
    assert first_down["action_flat"] == 1
    # A move smaller than the cost is not worth entering: hold while flat.
    assert all(r["action_flat"] == 2 for r in by_symbol["TINY"])
    # Equal timestamps follow tick_id.
    same = sorted(by_symbol["SAME"], key=lambda r: r["z"])
    assert [r["tick_id"] for r in same] == sorted(r["tick_id"] for r in same)
    quarantine = src.quarantined_ticks(df).collect()
    assert [(r["tick_id"], r["reason"], r["symbol"]) for r in quarantine] == [(999, "null_price", "FLAT")]


def test_policy_earns_best_flat_value(spark):
    rng = np.random.default_rng(9)
    series = random_series(rng, n_symbols=3)
    clean = src.clean_ticks(feed(spark, series))
    rows = plans.label_ticks(clean, rows_per_block=5).collect()
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r["symbol"], []).append(r)
    for rs in by_symbol.values():
        rs.sort(key=lambda r: r["z"])
        position, earned = 0, 0.0
        for r in rs:
            action = [r["action_flat"], r["action_short"], r["action_long"]][position]
            slot = {(0, 0): 0, (0, 1): 1, (0, 2): 2, (1, 0): 3, (1, 2): 4, (2, 1): 5, (2, 2): 6}[(position, action)]
            earned += r[f"reward{slot}"]
            position = {0: 2, 1: 1, 2: 0, 3: 0, 4: 1, 5: 0, 6: 2}[slot]
        assert round(earned, 2) == round(max(rs[0]["q0"], rs[0]["q1"], rs[0]["q2"]), 2)


def test_revisions_and_redeliveries(spark):
    rows = feed_rows(GOLDEN)
    dup = rows[2]
    fix = list(rows[3])
    fix[1] = 2
    fix[5] = 0.0  # the correction makes tick 4 invalid
    rows += [dup, tuple(fix)]
    df = spark.createDataFrame(rows, src.TICK_FEED_SCHEMA)
    clean = src.clean_ticks(df)
    ids = sorted(r["tick_id"] for r in clean.collect())
    assert ids == [1, 2, 3, 5, 6]
    q = [(r["tick_id"], r["revision"], r["reason"]) for r in src.quarantined_ticks(df).collect()]
    assert q == [(4, 2, "nonpositive_price")]


def test_transitions_and_step_rewards_of_all_pairs(spark):
    """Positions 0 flat, 1 short, 2 long; the price rises by 500 cents and a trade costs 200."""
    pairs = [(p, a) for p in range(3) for a in range(3)]
    df = spark.createDataFrame(pairs, "p int, a int").withColumn("q", rules.position_transition(F.col("p"), F.col("a")))
    rows = df.select("p", "a", "q", rules.step_reward_cents(F.lit(500), F.col("p"), F.col("q"), 200)).collect()
    assert sorted(map(tuple, rows)) == [
        (0, 0, 2, 300), (0, 1, 1, -700), (0, 2, 0, 0),
        (1, 0, 0, 0), (1, 1, 0, 0), (1, 2, 1, -500),
        (2, 0, 0, 0), (2, 1, 0, 0), (2, 2, 2, 500),
    ]
