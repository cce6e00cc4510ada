"""Concrete mix test lines: headerless comma-separated text into typed records.

A line is valid when splitting it at every comma gives at least nine fields
and each of the first nine, trimmed of spaces, tabs and carriage returns, is
a decimal literal. Fields after the ninth are ignored. Everything else --
headers, empty, short and non-numeric lines -- goes to the quarantine with a
reason. Parsing is a projection over a text scan, so it needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.numbers import parse_decimal

COLUMNS = [
    "cement", "slag", "flyash", "water", "superplasticizer",
    "coarseaggregate", "fineaggregate", "age", "csMPa",
]
FEATURES = COLUMNS[:-1]
LABEL = "csMPa"

# Optional sign, digits with optional fraction or a fraction alone, optional exponent.
FIELD_LITERAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
FIELD_PADDING = r"[ \t\r]"


def read_lines(spark: SparkSession, path: str, line_col: str = "line") -> DataFrame:
    """Raw text lines of headerless files (no quoting), with the file they came from."""
    return spark.read.text(path).select(
        F.col("value").alias(line_col), F.input_file_name().alias("file_name")
    )


def _fields(line):
    return F.split(line, ",", -1)


def with_parsed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds the nine parsed doubles and ``_reason`` (NULL for a valid line)."""
    fields = _fields(F.col(line_col))
    parsed = {c: parse_decimal(F.get(fields, i), FIELD_LITERAL, FIELD_PADDING) for i, c in enumerate(COLUMNS)}
    all_numbers = F.lit(True)
    for c in COLUMNS:
        all_numbers = all_numbers & parsed[c].isNotNull()
    reason = (
        F.when(F.size(fields) < len(COLUMNS), F.lit("short_line"))
        .when(~all_numbers, F.lit("bad_number"))
    )
    return lines.withColumns(parsed).withColumn("_reason", reason)


def parse(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Valid lines as (id, nine doubles)."""
    return with_parsed(lines, line_col).filter(F.col("_reason").isNull()).select(id_col, *COLUMNS)


def rejects(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Invalid lines as (id, file_name, reason)."""
    return (
        with_parsed(lines, line_col)
        .filter(F.col("_reason").isNotNull())
        .select(id_col, "file_name", F.col("_reason").alias("reason"))
    )
