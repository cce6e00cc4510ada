"""Concrete line parsing and least squares on small made-up inputs."""

import math

import numpy as np
from featurelab.plans import concrete as concrete_plans
from featurelab.sources import concrete as src

LINES = [
    (1, "f1", "cement,slag,flyash,water,superplasticizer,coarseaggregate,fineaggregate,age,csMPa"),
    (2, "f1", "312.5,95,0,181.2,6.1,982,741.5,28,41.37,lab7"),
    (3, "f1", "1,2,3"),
    (4, "f1", ""),
    (5, "f1", "1,2,,4,5,6,7,8,9"),
    (6, "f1", " 1,\t2,3,4,5,6,7,8,9\r"),
    (7, "f2", "1,2,3,4,5,6,7,x,9"),
    (8, "f2", "-1.5e2,.5,+3,4,5,6,7,8,9"),
    (9, "f2", "1,2,3,4,5,6,7,8,NaN"),
]


def test_parse_and_rejects(spark):
    lines = spark.createDataFrame(LINES, "line_id long, file_name string, line string")
    parsed = {r["line_id"]: r for r in src.parse(lines).collect()}
    assert sorted(parsed) == [2, 6, 8]
    assert parsed[2]["cement"] == 312.5 and parsed[2]["csMPa"] == 41.37
    assert parsed[8]["cement"] == -150.0 and parsed[8]["slag"] == 0.5 and parsed[8]["flyash"] == 3.0
    rejects = {r["line_id"]: r["reason"] for r in src.rejects(lines).collect()}
    assert rejects == {1: "bad_number", 3: "short_line", 4: "short_line", 5: "bad_number", 7: "bad_number", 9: "bad_number"}


def test_penalties_against_normal_equations(spark, data_root):
    tables = f"{data_root}/sf0.01"
    found = {r["penalty"]: r for r in concrete_plans.concrete_model_tuning(spark, tables).collect()}
    rows = concrete_plans.concrete_parse(spark, tables).toPandas()
    held = rows.groupby(src.COLUMNS)["line_id"].transform("min") % 4 == 0
    x, y = rows[src.FEATURES].to_numpy(), rows[src.LABEL].to_numpy()
    fit, mean, deviation = ~held, x[~held].mean(axis=0), x[~held].std(axis=0)
    for penalty, r in found.items():
        z = (x - mean) / deviation
        gram = z[fit].T @ z[fit] / fit.sum() + penalty * np.eye(len(mean))
        weights = np.linalg.solve(gram, z[fit].T @ (y[fit] - y[fit].mean()) / fit.sum())
        rmse = np.sqrt(np.mean((y[held] - y[fit].mean() - z[held] @ weights) ** 2))
        assert (r["n_fit"], r["n_held_out"]) == (fit.sum(), held.sum())
        assert abs(r["rmse"] - rmse) < 1e-6 * rmse
    best = min(found.values(), key=lambda r: (r["rmse"], r["penalty"]))
    assert [r["penalty"] for r in found.values() if r["chosen"]] == [best["penalty"]]
