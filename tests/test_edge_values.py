"""Results on unusual values: line ends in numbers and texts, outliers, missing columns, stopped rewrites."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from featurelab import io
from featurelab.functions.numbers import parse_decimal
from featurelab.functions.text import tokenize
from featurelab.operators import encoding, profiling
from featurelab.plans import jobs
from featurelab.sources.ticks import TICK_FEED_SCHEMA


def test_final_line_ends_belong_to_the_value(spark):
    row = spark.createDataFrame([("12\n", "word  ")], "n string, t string").select(
        parse_decimal(F.col("n")), tokenize(F.col("t"))
    ).first()
    assert row[0] is None and row[1] == ["word", " "]


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 2, 0, 3, 1]])
@pytest.mark.parametrize("parts", [1, 3])
def test_an_outlier_outside_the_pair_does_not_hide_its_correlation(spark, order, parts):
    rows = [(999999.0, None, 7.0), (0.0, 1.0, 7.0), (1.0, 2.0, 7.0), (0.0, 1.5, 7.0), (1.0, 3.0, 7.0)]
    df = spark.createDataFrame([rows[i] for i in order], "x double, y double, c double").repartition(parts)
    found = {(r[0], r[1]): r[2] for r in profiling.correlation_matrix(df, ["x", "y", "c"]).collect()}
    assert found["x", "y"] == pytest.approx(0.8451542547285166)
    assert found["x", "c"] is None and found["c", "c"] is None


def test_encoding_without_a_shared_column_gives_an_empty_table(spark):
    train = spark.createDataFrame([(1, "0"), (2, "1")], "id bigint, TARGET string")
    codes = encoding.fit_label_codes(train, ["TARGET"])
    out = encoding.apply_label_codes(train.select("id"), codes, ["TARGET"], ["id"])
    assert out.columns == ["id", "feature", "value", "code"] and out.count() == 0


def test_swapped_tables_survive_damage_and_stops(spark, scratch):
    path = os.path.join(scratch, "table")
    assert io.read_current_table(spark, path) is None
    io.swap_table(spark.createDataFrame([(1, "a"), (2, "a")], "id int, p string"), path, ["p"])
    # A stop between the renames leaves the old table under its other name.
    os.rename(path, f"{path}-replaced-{1:020d}")
    assert io.read_current_table(spark, path).count() == 2
    io.swap_table(io.read_current_table(spark, path).union(spark.createDataFrame([(3, "b")], "id int, p string")), path, ["p"])
    assert io.read_current_table(spark, path).count() == 3
    part = next(os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet"))
    with open(part, "wb") as f:
        f.write(b"deliberately damaged for this test")
    with pytest.raises(Exception):
        io.read_current_table(spark, path).count()


def _tick(tick_id, day, minute=0, **more):
    ts = datetime.datetime(2026, 3, day, 9, minute)
    row = dict.fromkeys(TICK_FEED_SCHEMA.fieldNames(), 1.0) | {
        "tick_id": tick_id, "revision": 1, "symbol": "ABC", "ts": ts, "received_at": ts, "tickcount": 1, "price": 10.0 + minute,
    }
    return tuple((row | more)[c] for c in TICK_FEED_SCHEMA.fieldNames())


def test_a_correction_that_clears_a_day_empties_its_quarantine(spark, scratch):
    feed, out = os.path.join(scratch, "feed"), os.path.join(scratch, "out")
    rows = [_tick(1, 2), _tick(2, 2, 1, price=None), _tick(3, 3, price=None)]
    spark.createDataFrame(rows, TICK_FEED_SCHEMA).write.parquet(feed)
    jobs.tick_ingest_job(spark, feed, out)
    assert spark.read.parquet(f"{out}/quarantine").count() == 2
    later = datetime.datetime(2026, 3, 2, 10)
    fixed = [_tick(2, 2, 1, revision=2, received_at=later)]
    spark.createDataFrame(fixed, TICK_FEED_SCHEMA).write.mode("append").parquet(feed)
    jobs.tick_ingest_job(spark, feed, out)
    assert [r.tick_id for r in spark.read.parquet(f"{out}/quarantine").collect()] == [3]
    assert {r.tick_id for r in spark.read.parquet(f"{out}/ticks").collect()} == {1, 2}
