"""Default model: every application gets a score, and held-out ones are ranked better than by chance."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from featurelab.plans import default_risk, jobs, loans


def test_scores_rank_held_out_applications(spark, data_root):
    tables = f"{data_root}/sf0.1"
    train, test = loans.train(spark, tables), loans.test(spark, tables)
    scores, _ = default_risk.default_scores(train, test)
    scores = scores.persist()
    held_out = scores.where("split = 'holdout'")
    assert held_out.count() == train.where("APPLICATION_ID % 5 = 0").select("APPLICATION_ID").distinct().count()
    assert scores.where("split = 'test'").count() == test.count()
    assert scores.where("p_default BETWEEN 0 AND 1").count() == scores.count()
    assert default_risk.pair_share(held_out) > 0.55


def test_job_quarantines_unknown_targets_and_saves_its_model(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    train = loans.train(spark, tables)
    odd = train.limit(3).withColumns({"TARGET": F.lit("?"), "APPLICATION_ID": -F.col("APPLICATION_ID")})
    for name, df in (("train", train.unionByName(odd)), ("test", loans.test(spark, tables).drop("OCCUPATION"))):
        df.write.option("header", True).csv(os.path.join(scratch, name))
    out = os.path.join(scratch, "out")
    jobs.loan_default_job(spark, f"{scratch}/train", f"{scratch}/test", out)
    assert spark.read.parquet(f"{out}/quarantine").count() == 3
    assert 0 <= spark.read.parquet(f"{out}/default_model_report").first()[0] <= 1
    scores = spark.read.parquet(f"{out}/default_scores")
    again = default_risk.score(PipelineModel.load(f"{out}/default_model"), train.where("APPLICATION_ID % 5 = 0").distinct())
    want = {r["APPLICATION_ID"]: round(r["p_default"], 9) for r in scores.where("split = 'holdout'").collect()}
    assert {r["APPLICATION_ID"]: round(r["p_default"], 9) for r in again.collect()} == want
