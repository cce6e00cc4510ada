"""Default risk of loan applications: learned on past ones, checked on held-out ones."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.columns import quote, text_literal
from featurelab.functions.numbers import DECIMAL_LITERAL
from featurelab.operators.encoding import text_columns
from featurelab.operators.profiling import column_stats
from featurelab.plans import loans
from featurelab.sources import loans as src

# Hashed places of the features; values never seen in training land in untrained ones.
N_FEATURES = 1 << 14
# Scaled numbers are cut here, so that codes such as 999999 days can't dominate.
_FURTHEST = 4.0


def _number(name: str) -> str:
    """SQL text of a column's number; NULL unless it is a decimal literal."""
    text = f"trim(CAST({quote(name)} AS STRING))"
    return f"CASE WHEN {text} RLIKE {text_literal(DECIMAL_LITERAL)} THEN try_cast({text} AS DOUBLE) END"


def feature_statement(rows: DataFrame, columns: list[str]) -> tuple[str, list[str]]:
    """SQL that turns applications into features, with the scales of ``rows``, and the features' names.

    Columns of numbers are scaled, with the mean in place of a missing value and a
    mark that it was missing. All other columns are categories.
    """
    words = set(text_columns(rows, columns))
    scales = {r["feature"]: r for r in column_stats(rows, [c for c in columns if c not in words]).collect()}
    parts = []
    for i, c in enumerate(columns):
        if c in words:
            parts.append((f"t{i}", f"coalesce(CAST({quote(c)} AS STRING), '')"))
        elif scales[c]["stddev_pop"]:
            scaled = f"({_number(c)} - {scales[c]['mean']!r}D) / {scales[c]['stddev_pop']!r}D"
            parts.append((f"n{i}", f"coalesce(least(greatest({scaled}, {-_FURTHEST}D), {_FURTHEST}D), 0D)"))
            parts.append((f"m{i}", f"CAST({_number(c)} IS NULL AS STRING)"))
    return f"SELECT *, {', '.join(f'{sql} AS {name}' for name, sql in parts)} FROM __THIS__", [name for name, _ in parts]


def fit_default_model(rows: DataFrame, columns: list[str]) -> PipelineModel:
    """A pipeline from application columns to the probability that ``TARGET`` is '1'."""
    statement, names = feature_statement(rows, columns)
    stages = [
        SQLTransformer(statement=statement),
        FeatureHasher(inputCols=names, outputCol="features", numFeatures=N_FEATURES),
        LogisticRegression(labelCol="label", regParam=0.01, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(rows.withColumn("label", F.col(src.TARGET).cast("double")))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("p_default", vector_to_array("probability")[1])


def pair_share(scored: DataFrame) -> float:
    """Share of pairs of a defaulted and a repaid application in which the former scores higher."""
    labelled = scored.withColumn("label", F.col(src.TARGET).cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="p_default", numBins=0).evaluate(labelled)


def default_scores(train: DataFrame, test: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Scores of the held-out and the new applications, and the model behind them.

    Every fifth training id is held out. A column that the new applications lack is missing there.
    """
    known = src.valid_train(train).distinct()
    held_out = F.coalesce(F.col(src.ID) % 5 == 0, F.lit(False))
    columns = [c for c in train.columns if c not in (src.ID, src.TARGET)]
    model = fit_default_model(known.where(~held_out), columns)
    absent = {c: F.lit(None).cast("string") for c in train.columns if c not in test.columns}
    rows = known.where(held_out).withColumn("split", F.lit("holdout"))
    rows = rows.unionByName(test.withColumns({**absent, "split": F.lit("test")}).select(*rows.columns))
    return score(model, rows).select("split", src.ID, src.TARGET, "p_default"), model


def loan_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of default of every held-out and every new application."""
    scores, _ = default_scores(loans.train(spark, tables_dir), loans.test(spark, tables_dir))
    return scores.drop(src.TARGET)
