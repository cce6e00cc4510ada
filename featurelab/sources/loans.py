"""Loan application tables: text columns, validation and the combined table.

Applications arrive as header CSVs read with every column as text (no type
inference), so '', 'NaN' and NULL stay distinct. ``APPLICATION_ID`` is the
only typed column. Train rows carry ``TARGET`` ('0' repaid, '1' default);
test rows do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID = "APPLICATION_ID"
TARGET = "TARGET"
TARGET_VALUES = ("0", "1")


def read_csv_as_text(spark: SparkSession, path: str, id_col: str = ID, **options) -> DataFrame:
    """Header CSV with every column as text, the id cast to bigint."""
    reader = spark.read.option("header", True).option("inferSchema", False)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    if id_col in df.columns:
        df = df.withColumn(id_col, F.col(id_col).cast("bigint"))
    return df


def check_test_columns(train: DataFrame, test: DataFrame) -> list[str]:
    """Train columns the test table lacks, other than TARGET (empty when they agree)."""
    test_cols = set(test.columns)
    return [c for c in train.columns if c != TARGET and c not in test_cols]


def valid_train(train: DataFrame) -> DataFrame:
    return train.filter(F.col(TARGET).isin(*TARGET_VALUES))


def invalid_train(train: DataFrame) -> DataFrame:
    return train.filter(~F.coalesce(F.col(TARGET).isin(*TARGET_VALUES), F.lit(False)))


def combined(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct valid train rows and distinct test rows in one table with ``split``.

    Test gets NULL for TARGET and for any train column it lacks.
    """
    others = [c for c in train.columns if c not in (ID, TARGET)]
    tr = valid_train(train).distinct().select(
        F.col(ID), F.lit("train").alias("split"), F.col(TARGET), *[F.col(f"`{c}`") for c in others]
    )
    test_cols = set(test.columns)
    te_cols = []
    for c in others:
        te_cols.append(F.col(f"`{c}`") if c in test_cols else F.lit(None).cast(T.StringType()).alias(c))
    te = test.distinct().select(F.col(ID), F.lit("test").alias("split"), F.lit(None).cast("string").alias(TARGET), *te_cols)
    return tr.unionByName(te)
