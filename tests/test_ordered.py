"""Ordered work on series: blocks stay bounded when a series bursts, and results match brute force."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from featurelab.operators import ordered


def test_burst_within_one_second_is_split_into_bounded_blocks(spark):
    # Made-up feed: 10,000 ticks spread over a day and 5,000 with one and the same timestamp.
    start = dt.datetime(2024, 1, 2)
    even = [("AAA", start + dt.timedelta(seconds=8 * i), i) for i in range(10_000)]
    burst = [("AAA", start + dt.timedelta(hours=9), 10_000 + i) for i in range(5000)]
    df = spark.createDataFrame(even + burst, "symbol string, ts timestamp, tick_id bigint")
    blocks = ordered.cut_into_blocks(df, ["symbol"], ["ts", "tick_id"], rows_per_block=100)
    sizes = [r["count"] for r in blocks.groupBy(ordered.BLOCK).count().collect()]
    assert sum(sizes) == 15_000
    assert 140 <= len(sizes) <= 150
    assert max(sizes) <= 200
    z = ordered.index_series(blocks, ["symbol"]).orderBy("ts", "tick_id").select("z").collect()
    assert [r["z"] for r in z] == list(range(15_000))


def test_blocks_stay_even_when_the_range_sample_is_small(spark):
    # One sampled row per input partition: ranges differ a lot in size.
    name = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    before = spark.conf.get(name)
    df = spark.range(20_000).select(F.lit("AAA").alias("symbol"), (F.col("id") * F.col("id")).alias("ts"), "id")
    spark.conf.set(name, "1")
    try:
        blocks = ordered.cut_into_blocks(df, ["symbol"], ["ts", "id"], rows_per_block=100)
    finally:
        spark.conf.set(name, before)
    sizes = [r["count"] for r in blocks.groupBy(ordered.BLOCK).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 200
    z = ordered.index_series(blocks, ["symbol"]).orderBy("id").select("z").collect()
    assert [r["z"] for r in z] == list(range(20_000))


def test_no_rows(spark):
    df = spark.createDataFrame([], "symbol string, ts timestamp, tick_id bigint")
    assert ordered.row_index(df, ["ts", "tick_id"]).count() == 0
    assert ordered.next_values(df, ["symbol"], ["ts", "tick_id"], ["tick_id"]).count() == 0


def brute_force(rows):
    """Per symbol, sorted by (ts, id): position and the next row's id and value."""
    out = {}
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r[0], []).append(r)
    for rs in by_symbol.values():
        rs.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(rs):
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            out[r[2]] = (i, nxt[2] if nxt else None, nxt[3] if nxt else None)
    return out


@pytest.mark.parametrize("rows_per_block", [1, 3, 1000])
def test_index_and_next_values_match_brute_force_with_ties_gaps_and_nulls(spark, rows_per_block):
    # Made-up series: ties on one timestamp, long gaps, NULL values to carry.
    start = dt.datetime(2024, 1, 2, 9)
    rows = []
    tid = 0
    for sym, offsets in {"AAA": [0, 0, 0, 1, 1, 2, 30, 30, 31, 400, 400], "BBB": [0, 5, 5, 900], "CCC": [7]}.items():
        for k, sec in enumerate(offsets):
            tid += 1
            value = None if k % 3 == 1 else float(tid)
            rows.append((sym, start + dt.timedelta(seconds=sec), tid, value))
    df = spark.createDataFrame(rows, "symbol string, ts timestamp, tick_id bigint, v double")
    want = brute_force(rows)
    blocks = ordered.cut_into_blocks(df, ["symbol"], ["ts", "tick_id"], rows_per_block)
    got = ordered.index_series(blocks, ["symbol"], lead_cols=["tick_id", "v"])
    found = {r["tick_id"]: (r["z"], r["next_tick_id"], r["next_v"]) for r in got.collect()}
    assert found == want


def test_blocks_stay_small_by_default(spark):
    rows = 120_000 * spark.sparkContext.defaultParallelism
    blocks = ordered.cut_into_blocks(spark.range(rows), [], ["id"])
    sizes = [r["count"] for r in blocks.groupBy(ordered.BLOCK).count().collect()]
    assert sum(sizes) == rows and max(sizes) <= 100_000
