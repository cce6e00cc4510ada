"""Wide-table expressions written as SQL text keep odd column names and NaN rules intact."""

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.functions import columns as cx

NAMES = ["plain", "with space", "dot.ted", "back`tick", "it's", "slash\\ed"]


def odd_table(spark):
    schema = T.StructType(
        [T.StructField(n, T.DoubleType()) for n in NAMES[:3]]
        + [T.StructField(NAMES[3], T.LongType()), T.StructField(NAMES[4], T.StringType()), T.StructField(NAMES[5], T.FloatType())]
    )
    rows = [
        (1.0, float("nan"), None, 7, "x", 2.5),
        (None, 2.0, 3.0, None, None, float("nan")),
    ]
    return spark.createDataFrame(rows, schema)


def test_named_values_keep_names_and_text(spark):
    df = odd_table(spark)
    got = df.select(F.explode(cx.named_values(NAMES)).alias("p")).select("p.feature", "p.value").collect()
    assert [r["feature"] for r in got] == NAMES * 2
    assert got[3]["value"] == "7" and got[4]["value"] == "x" and got[9]["value"] is None


def test_as_double_reads_nan_as_null(spark):
    df = odd_table(spark)
    cols = [cx.as_double(f.name, f.dataType).alias(f"v{i}") for i, f in enumerate(df.schema.fields) if f.name != "it's"]
    rows = df.select(*cols).collect()
    assert rows[0]["v1"] is None and rows[0]["v3"] == 7.0 and math.isclose(rows[0]["v5"], 2.5)
    assert rows[1]["v0"] is None and rows[1]["v5"] is None
    assert cx.as_double("it's", T.StringType()) is None


def test_null_or_nan_and_all_present(spark):
    df = odd_table(spark)
    flags = df.select(
        *[cx.null_or_nan(f.name, f.dataType).alias(f"m{i}") for i, f in enumerate(df.schema.fields)],
        cx.all_present(NAMES).alias("complete"),
        cx.all_present(NAMES[:2]).alias("first_two"),
    ).collect()
    assert [flags[0][f"m{i}"] for i in range(6)] == [False, True, True, False, False, False]
    assert [flags[1][f"m{i}"] for i in range(6)] == [True, False, False, True, True, True]
    assert flags[0]["complete"] is False and flags[1]["complete"] is False
    assert flags[0]["first_two"] is True and flags[1]["first_two"] is False


def test_column_array_casts_in_order(spark):
    df = odd_table(spark)
    arr = df.select(cx.column_array([NAMES[3], NAMES[0]], "DOUBLE").alias("a")).collect()
    assert arr[0]["a"] == [7.0, 1.0] and arr[1]["a"] == [None, None]
