"""Expressions over many columns at once, written as SQL text.

Every Column built through the Python API costs several calls into the JVM,
so building one per column of a table with hundreds of columns adds seconds of
driver time to each query. One SQL expression for a whole array of columns is
a single call and compiles to the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column_array(cols: Sequence[str], cast: str | None = None) -> Column:
    """``array(c1, c2, ...)``, each element optionally cast to ``cast``."""
    items = [quote(c) if cast is None else f"CAST({quote(c)} AS {cast})" for c in cols]
    return F.expr(f"array({', '.join(items)})")


def all_present(cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is NULL: one flat ``least`` over presence flags.

    A conjunction of hundreds of terms would be rebuilt by the optimizer as a
    chain too deep to ship to executors; ``least`` stays flat.
    """
    return F.expr(f"least({', '.join(f'{quote(c)} IS NOT NULL' for c in cols)})")


def named_values(cols: Sequence[str]) -> Column:
    """``array(struct(feature, value))`` with each column's name and its value as text."""
    items = [f"named_struct('feature', {text_literal(c)}, 'value', CAST({quote(c)} AS STRING))" for c in cols]
    return F.expr(f"array({', '.join(items)})")


def as_double(name: str, dtype: T.DataType) -> Column | None:
    """A numeric column as double with NaN read as NULL; None for non-numeric types."""
    q = quote(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.expr(f"nanvl(CAST({q} AS DOUBLE), CAST(NULL AS DOUBLE))")
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)):
        return F.expr(f"CAST({q} AS DOUBLE)")
    return None


def null_or_nan(name: str, dtype: T.DataType) -> Column:
    """Missing flag of a non-text column: NULL, or NaN for a floating column (never NULL itself)."""
    q = quote(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.expr(f"({q} IS NULL OR isnan({q}))")
    return F.expr(f"({q} IS NULL)")
