"""Loan profiling on a small in-memory table (built in memory: a CSV read would turn '' into NULL)."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.operators import encoding as enc
from featurelab.operators import profiling as prof

SCHEMA = "APPLICATION_ID bigint, TARGET string, FLAG string, DAYS_BIRTH string, AMT string, `odd.name x` string"
ROWS = [
    (1, "0", "Y", "-10000", "1.5", "a"),
    (2, "0", "N", "-9999", "NaN", "a"),
    (3, "0", "Y", "-25229", "", "a"),
    (4, "1", "N", "-7489", None, "a"),
    (5, "0", "Y", "-12000", None, "a"),
    (6, "1", "Y", "-15000", "2.5", "a"),
]


@pytest.fixture
def loans(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_class_counts(loans):
    assert as_dict(prof.class_counts(loans, "TARGET"), "TARGET", "n") == {"0": 4, "1": 2}


def test_missing_report(loans):
    rep = prof.missing_report(loans, never_missing=["APPLICATION_ID"]).collect()
    by = {r["feature"]: r for r in rep}
    assert by["AMT"]["n_missing"] == 4 and by["AMT"]["pct_missing"] == 66 and by["AMT"]["rank"] == 1
    assert all(by[c]["n_missing"] == 0 for c in ("TARGET", "FLAG", "DAYS_BIRTH", "APPLICATION_ID"))
    assert sorted(r["rank"] for r in rep) == list(range(1, len(rep) + 1))
    wide = prof.long_missing_report(loans, never_missing=["APPLICATION_ID"]).collect()
    assert {(r["feature"], r["n_missing"], r["pct_missing"], r["rank"]) for r in wide} == {
        (r["feature"], r["n_missing"], r["pct_missing"], r["rank"]) for r in rep
    }


def test_missing_report_of_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    rep = prof.missing_report(empty).collect()
    assert len(rep) == 6 and all(r["pct_missing"] is None and r["n_missing"] == 0 for r in rep)


def test_blank_is_not_missing(spark):
    df = spark.createDataFrame([(" ",), (" nan ",), ("NaN",), ("x",)], "v string")
    assert prof.missing_report(df).first()["n_missing"] == 2


def test_cardinality(loans, spark):
    rep = as_dict(prof.cardinality_report(loans), "feature", "n_unique")
    assert rep["DAYS_BIRTH"] == 6 and rep["AMT"] == 5 and rep["FLAG"] == 2 and rep["TARGET"] == 2
    assert rep["odd.name x"] == 1
    ynn = spark.createDataFrame([("Y",), ("N",), (None,)], "c string")
    assert prof.cardinality_report(ynn).first()["n_unique"] == 3
    approx = as_dict(prof.approx_cardinality_report(loans), "feature", "n_unique_approx")
    assert approx == rep


def test_encoding(loans, spark):
    codes = enc.fit_label_codes(loans, ["FLAG", "TARGET"])
    got = {(r["feature"], r["value"]): r["code"] for r in codes.collect()}
    assert got == {("FLAG", "Y"): 0, ("FLAG", "N"): 1, ("TARGET", "0"): 0, ("TARGET", "1"): 1}
    test = spark.createDataFrame([(7, "Y"), (8, "Q"), (9, None)], "APPLICATION_ID bigint, FLAG string")
    applied = enc.apply_label_codes(test, codes, ["FLAG", "TARGET"], ["APPLICATION_ID"]).collect()
    assert {(r["APPLICATION_ID"], r["code"]) for r in applied} == {(7, 0), (8, 2), (9, 2)}
    unseen = enc.unseen_categories(loans, test, ["FLAG"]).collect()
    assert [(r["feature"], r["value"], r["n_test"]) for r in unseen] == [("FLAG", "Q", 1)]


def test_numeric_stats_compare_as_numbers(loans):
    row = prof.column_stats(loans, ["DAYS_BIRTH"]).first()
    assert row["n"] == 6 and row["max"] == -7489 and row["min"] == -25229
    assert math.isclose(row["mean"], -13286.166667, rel_tol=1e-9)
    assert math.isclose(row["stddev_pop"], 5808.531295, rel_tol=1e-9)
    numeric = {r["feature"] for r in prof.numeric_column_stats(loans).collect()}
    assert numeric == {"APPLICATION_ID", "TARGET", "DAYS_BIRTH", "AMT"}


def test_correlations_match_sql_aggregates(loans, spark):
    extra = loans.withColumn("X", (F.col("APPLICATION_ID") * 3 % 5).cast("string"))
    cols = ["TARGET", "DAYS_BIRTH", "AMT", "X", "FLAG", "odd.name x"]
    a = {(r["feature_1"], r["feature_2"]): r["corr"] for r in prof.correlation_matrix(extra, cols).collect()}
    b = {(r["feature_1"], r["feature_2"]): r["corr"] for r in prof.pairwise_corr_sql(extra, cols).collect()}
    assert a.keys() == b.keys() and len(a) == 36
    for k in a:
        if b[k] is None:
            assert a[k] is None, k
        else:
            assert math.isclose(a[k], b[k], rel_tol=1e-9, abs_tol=1e-12), k
    assert a[("AMT", "AMT")] == 1.0 and a[("FLAG", "FLAG")] is None


def test_correlations_do_not_depend_on_the_number_of_gram_tasks(loans, spark):
    twice = loans.unionByName(loans.withColumn("APPLICATION_ID", F.col("APPLICATION_ID") + 100))
    cols = ["TARGET", "DAYS_BIRTH", "AMT", "APPLICATION_ID"]
    results = []
    for tasks in (1, 5, 12):
        rows = prof.correlation_matrix(twice.repartition(tasks), cols).collect()
        results.append({(r["feature_1"], r["feature_2"]): r["corr"] for r in rows})
    for other in results[1:]:
        assert other.keys() == results[0].keys()
        for k, v in results[0].items():
            assert (v is None and other[k] is None) or math.isclose(v, other[k], rel_tol=1e-9, abs_tol=1e-12), k


def test_correlations_in_several_tiles_and_for_chosen_pairs(loans, monkeypatch):
    cols = ["TARGET", "DAYS_BIRTH", "AMT", "APPLICATION_ID"]
    whole = {(r[0], r[1]): r[2] for r in prof.correlation_matrix(loans, cols).collect()}
    monkeypatch.setattr(prof, "TILE_PAIRS", 3)
    tiled = {(r[0], r[1]): r[2] for r in prof.correlation_matrix(loans, cols).collect()}
    chosen = prof.cross_correlations(loans, cols[:2], cols[1:]).collect()
    assert tiled == pytest.approx(whole, nan_ok=True)
    assert len(chosen) == 6
    assert {(r[0], r[1]): r[2] for r in chosen} == pytest.approx({(a, b): whole[a, b] for a in cols[:2] for b in cols[1:]})


def test_quantiles_are_data_values(loans):
    rows = prof.approx_quantiles(loans, ["DAYS_BIRTH", "FLAG"], [0.25, 0.5, 0.75]).collect()
    days = sorted(float(r[3]) for r in ROWS)
    for r in rows:
        if r["feature"] == "FLAG":
            assert r["value"] is None
        else:
            assert r["value"] in days


def test_columns_with_few_values(spark):
    rows = [(i, "a" if i % 2 else "b", None, "x" if i else None, str(i % 3), None if i % 5 else "z") for i in range(60)]
    df = spark.createDataFrame(rows, "id bigint, two string, none string, one string, three string, `with.dot` string")
    found = {r["feature"]: r["n_unique"] for r in prof.low_cardinality(df.repartition(7)).collect()}
    assert found == {"two": 2, "none": 1, "one": 2, "with.dot": 2}
    exact = {r["feature"]: r["n_unique"] for r in prof.cardinality_report(df).collect()}
    for limit in (1, 2, 3, 4, 61):
        found = {r["feature"]: r["n_unique"] for r in prof.low_cardinality(df, limit).collect()}
        assert found == {f: n for f, n in exact.items() if n < limit}
    assert {r["n_unique"] for r in prof.low_cardinality(df.limit(0)).collect()} == {0}


def test_missing_report_drops_repeats_without_shuffling_the_columns(spark):
    names = [f"c{i}" for i in range(130)]
    rows = [(i, *[None if (i * k) % 7 == 3 else "NaN" if k == i else "text" for k in range(130)]) for i in range(20)]
    df = spark.createDataFrame(rows + rows[:9], "id bigint, " + ", ".join(f"{n} string" for n in names))
    want = prof.missing_report(df.distinct(), never_missing=["id"]).collect()
    found = prof.missing_report(df, never_missing=["id"], row_id="id")
    assert found.collect() == want
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffled and not any("c5#" in line for line in shuffled)


def test_moments_do_not_grow_with_the_number_of_splits(spark, monkeypatch):
    df = spark.range(200).selectExpr("cast(id as double) a", "cast(id * id % 17 as double) b").repartition(20)
    want = {(r[0], r[1]): r[2] for r in prof.correlation_matrix(df, ["a", "b"]).collect()}
    monkeypatch.setattr(prof, "MAX_SCANS", 3)
    parts = prof._gram_partials(df.selectExpr("array(a, b) _v"), 2, np.array([0]), np.array([1]))
    assert parts.count() == 3
    found = {(r[0], r[1]): r[2] for r in prof.correlation_matrix(df, ["a", "b"]).collect()}
    assert found == pytest.approx(want)
