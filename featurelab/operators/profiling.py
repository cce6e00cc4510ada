"""Column profiles of wide tables: missing values, cardinality, statistics, correlations.

Every report is one long table with a row per column (or per column pair),
computed in a single scan: the per-column aggregates of a report are fused
into one ``agg`` and then unpivoted, instead of one job per column.
Correlations of many columns use a Gram-matrix pass in NumPy per partition,
so C columns cost one scan rather than C^2 aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.functions.columns import as_double, named_values, null_or_nan
from featurelab.functions.missing import is_missing, is_missing_text
from featurelab.functions.numbers import parse_decimal


def add_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based rank in ``order``. Reports have one row per column, so one task suffices."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# Flags that one bigint holds.
_FLAGS_PER_WORD = 60


def missing_counts(
    df: DataFrame, text_rule: bool = True, never_missing: Sequence[str] = (), row_id: str | None = None
) -> DataFrame:
    """One row per column: feature, n_missing, n_rows (one scan).

    With ``row_id``, rows that agree in it and in what is missing count once. Each row's
    flags are packed into the bits of a few numbers first, so that removing repeats
    shuffles these and the id instead of all columns.
    """
    fields = df.schema.fields
    flags = [missing_flag(field, text_rule, never_missing) for field in fields]
    if row_id is not None:
        words = [
            reduce(Column.bitwiseOR, [F.shiftleft(flag.cast("bigint"), i) for i, flag in enumerate(flags[start : start + _FLAGS_PER_WORD])])
            for start in range(0, len(flags), _FLAGS_PER_WORD)
        ]
        df = df.select(F.col(f"`{row_id}`").alias("_id"), *[word.alias(f"_w{i}") for i, word in enumerate(words)]).distinct()
        places = [divmod(i, _FLAGS_PER_WORD) for i in range(len(fields))]
        flags = [F.shiftright(f"_w{word}", bit).bitwiseAND(1) == 1 for word, bit in places]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(flag).alias(f"_m{i}") for i, flag in enumerate(flags)])
    return wide.select(
        F.col("_rows"),
        F.inline(
            F.array(*[F.struct(F.lit(f.name).alias("feature"), F.col(f"_m{i}").alias("n_missing")) for i, f in enumerate(fields)])
        ),
    )


def missing_report(
    df: DataFrame,
    text_rule: bool = True,
    never_missing: Sequence[str] = (),
    tie_on_count: bool = False,
    row_id: str | None = None,
) -> DataFrame:
    """feature, n_missing, pct_missing = floor(100 n_missing / rows), rank (worst first).

    ``row_id`` is as in ``missing_counts``.
    """
    counts = missing_counts(df, text_rule, never_missing, row_id)
    pct = F.when(F.col("_rows") > 0, F.floor(F.col("n_missing") * 100 / F.col("_rows")).cast("bigint"))
    rep = counts.select("feature", F.col("n_missing").cast("bigint").alias("n_missing"), pct.alias("pct_missing"))
    order = [F.col("pct_missing").desc_nulls_last()]
    if tie_on_count:
        order.append(F.col("n_missing").desc())
    order.append(F.col("feature").asc())
    return add_rank(rep, order)


def _fields(df: DataFrame) -> dict[str, T.StructField]:
    """Fields by name, from one schema fetch (each ``df.schema`` is a round trip to the JVM)."""
    return {f.name: f for f in df.schema.fields}


def missing_flag(field: T.StructField, text_rule: bool, never_missing: Sequence[str]) -> Column:
    """True where the column's value counts as missing under the rule for its type."""
    name = field.name
    if name in never_missing:
        return F.lit(False)
    if isinstance(field.dataType, T.StringType) and text_rule:
        return F.coalesce(is_missing_text(F.col(f"`{name}`")), F.lit(True))
    return null_or_nan(name, field.dataType)


def _positions(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(i, c) for i, c in enumerate(cols)], "pos int, feature string")


def long_missing_report(
    df: DataFrame,
    text_rule: bool = True,
    never_missing: Sequence[str] = (),
    tie_on_count: bool = False,
) -> DataFrame:
    """``missing_report`` for very wide tables.

    Each row becomes an array of 0/1 missing flags that is exploded with its
    position inside the task and aggregated per position, so the plan does not
    grow with the number of columns and partial aggregation leaves one row per
    column and task before the shuffle. Names are attached at the end.
    """
    fields = df.schema.fields
    cols = [f.name for f in fields]
    flags = df.select(F.posexplode(F.array(*[missing_flag(f, text_rule, never_missing).cast("int") for f in fields])))
    counts = flags.groupBy("pos").agg(F.sum("col").alias("n_missing"), F.count(F.lit(1)).alias("_rows"))
    rep = _positions(df, cols).join(counts, "pos", "left")
    pct = F.when(F.col("_rows") > 0, F.floor(F.col("n_missing") * 100 / F.col("_rows")).cast("bigint"))
    rep = rep.select(
        "feature", F.coalesce("n_missing", F.lit(0)).cast("bigint").alias("n_missing"), pct.alias("pct_missing")
    )
    order = [F.col("pct_missing").desc_nulls_last()]
    if tie_on_count:
        order.append(F.col("n_missing").desc())
    order.append(F.col("feature").asc())
    return add_rank(rep, order)


def long_column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_stats`` for very wide tables, unpivoted in-task by position."""
    nums = _numbers(df, cols, True)
    values = df.select(F.posexplode(F.array(*[nums[c] for c in cols])))
    stats = values.groupBy("pos").agg(
        F.count("col").cast("bigint").alias("n"),
        F.avg("col").alias("mean"),
        F.max("col").alias("max"),
        F.min("col").alias("min"),
        F.stddev_pop("col").alias("stddev_pop"),
    )
    return _positions(df, cols).join(stats, "pos", "left").select(
        "feature", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean", "max", "min", "stddev_pop"
    )


def cardinality_report(df: DataFrame) -> DataFrame:
    """feature, n_unique (NULL counted as a value, exact text), rank (largest first).

    Unpivots to (feature, value), de-duplicates with map-side combine, then counts
    per feature: two shuffles whatever the number of columns.
    """
    pairs = df.select(F.explode(named_values(df.columns)).alias("_fv")).select("_fv.feature", "_fv.value")
    counts = pairs.distinct().groupBy("feature").agg(F.count(F.lit(1)).alias("n_unique"))
    # Columns of an empty table still get a row.
    every = df.sparkSession.createDataFrame([(c,) for c in df.columns], "feature string")
    rep = every.join(counts, "feature", "left").select("feature", F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"))
    return add_rank(rep, [F.col("n_unique").desc(), F.col("feature").asc()])


def low_cardinality(df: DataFrame, limit: int = 3) -> DataFrame:
    """feature, n_unique of the columns with fewer than ``limit`` distinct values, NULL counted as one.

    A task stops looking at a column once it has seen ``limit`` values, and sends no
    more of them, so columns with many values cost next to nothing.
    """
    cols = df.columns

    def first_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: list[set] = [set() for _ in cols]
        for batch in batches:
            for values, column in zip(seen, batch.columns):
                if len(values) < limit:
                    values.update(column.unique()[:limit].to_pylist())
        found = [(name, value) for name, values in zip(cols, seen) for value in list(values)[:limit]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([row[i] for row in found], pa.string()) for i in range(2)], names=["feature", "value"]
        )

    texts = df.select(*[F.col(f"`{c}`").cast("string").alias(f"_{i}") for i, c in enumerate(cols)])
    counts = texts.mapInArrow(first_values, "feature string, value string").distinct().groupBy("feature").count()
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    found = every.join(counts, "feature", "left").select("feature", F.coalesce("count", F.lit(0)).alias("n_unique"))
    return found.where(F.col("n_unique") < limit)


def approx_cardinality_report(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """feature, n_unique_approx in one pass (HyperLogLog++ per column).

    The table is unpivoted to (feature, value) inside each task and aggregated
    per feature, so one sketch buffer exists per column and partial aggregation
    leaves one row per column and task before the shuffle. NULL counts as one
    value. A column whose non-NULL values are all equal is reported exactly
    (min = max), and one with two values is never reported as fewer, so the
    "fewer than 3 values" decision matches the exact report.
    """
    cols = df.columns
    pairs = df.select(F.explode(named_values(cols)).alias("_fv")).select("_fv.feature", "_fv.value")
    # Hashes instead of texts keep the aggregate free of a sort.
    hashed = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    per = pairs.groupBy("feature").agg(
        F.approx_count_distinct("value", rsd).alias("_h"),
        F.count("value").alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
        F.min(hashed).alias("_lo"),
        F.max(hashed).alias("_hi"),
    )
    nonnull = (
        F.when(F.col("_n") == 0, F.lit(0))
        .when(F.col("_lo") == F.col("_hi"), F.lit(1))
        .otherwise(F.greatest(F.col("_h"), F.lit(2)))
    )
    has_null = F.when(F.col("_n") < F.col("_rows"), F.lit(1)).otherwise(F.lit(0))
    every = df.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    est = per.select("feature", (nonnull + has_null).cast("bigint").alias("n_unique_approx"))
    return every.join(est, "feature", "left").select(
        "feature", F.coalesce("n_unique_approx", F.lit(0)).cast("bigint").alias("n_unique_approx")
    )


def _numbers(df: DataFrame, cols: Sequence[str], parse_text: bool) -> dict[str, Column]:
    out = {}
    fields = _fields(df)
    for c in cols:
        field = fields[c]
        plain = as_double(c, field.dataType)
        if plain is not None:
            out[c] = plain
            continue
        col = F.col(f"`{c}`")
        if isinstance(field.dataType, T.StringType) and parse_text:
            out[c] = parse_decimal(col)
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out[c] = F.when(~F.isnan(col), col.cast("double"))
        else:
            out[c] = col.cast("double")
    return out


def _stats_aggs(x: Column, i: int) -> list[Column]:
    return [
        F.count(x).alias(f"_n{i}"),
        F.avg(x).alias(f"_mean{i}"),
        F.max(x).alias(f"_max{i}"),
        F.min(x).alias(f"_min{i}"),
        F.stddev_pop(x).alias(f"_sd{i}"),
    ]


def _stats_struct(feature: Column, i: int) -> Column:
    return F.struct(
        feature.alias("feature"),
        F.col(f"_n{i}").cast("bigint").alias("n"),
        F.col(f"_mean{i}").alias("mean"),
        F.col(f"_max{i}").alias("max"),
        F.col(f"_min{i}").alias("min"),
        F.col(f"_sd{i}").alias("stddev_pop"),
    )


def column_stats(df: DataFrame, cols: Sequence[str], parse_text: bool = True) -> DataFrame:
    """feature, n, mean, max, min, stddev_pop of each column's numbers (one scan).

    Text is read as a number only when it is a decimal literal; NaN is no number.
    Comparisons are numeric.
    """
    nums = _numbers(df, cols, parse_text)
    aggs = [a for i, c in enumerate(cols) for a in _stats_aggs(nums[c], i)]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[_stats_struct(F.lit(c), i) for i, c in enumerate(cols)])))


def grouped_column_stats(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """``column_stats`` per group of ``keys`` (partial aggregation before the shuffle)."""
    nums = _numbers(df, cols, True)
    aggs = [a for i, c in enumerate(cols) for a in _stats_aggs(nums[c], i)]
    wide = df.groupBy(*keys).agg(*aggs)
    return wide.select(*keys, F.inline(F.array(*[_stats_struct(F.lit(c), i) for i, c in enumerate(cols)])))


def numeric_column_stats(df: DataFrame) -> DataFrame:
    """Stats of every numeric column, detected in the same scan.

    A column is numeric when it is an integer or floating column, or a text
    column whose every value that is not NULL, '' or NaN text is a decimal
    literal, with at least one such value.
    """
    aggs = []
    kinds = {}
    fields = df.schema.fields
    for i, field in enumerate(fields):
        col = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            x = parse_decimal(col)
            bad = F.count_if(~F.coalesce(is_missing_text(col), F.lit(True)) & x.isNull())
            aggs.append(bad.alias(f"_bad{i}"))
            kinds[i] = "text"
        elif isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            x = col.cast("double")
            kinds[i] = "number"
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            x = F.when(~F.isnan(col), col.cast("double"))
            kinds[i] = "number"
        else:
            continue
        aggs += _stats_aggs(x, i)
    wide = df.agg(*aggs)
    structs = []
    for i, kind in kinds.items():
        name = fields[i].name
        keep = F.lit(True) if kind == "number" else (F.col(f"_bad{i}") == 0) & (F.col(f"_n{i}") > 0)
        structs.append(F.when(keep, _stats_struct(F.lit(name), i)))
    return wide.select(F.explode(F.array(*structs)).alias("_s")).filter(F.col("_s").isNotNull()).select("_s.*")


# ---------------------------------------------------------------------------
# Correlations
# ---------------------------------------------------------------------------

# Pairs whose moments travel in one row of the reduction.
TILE_PAIRS = 4096
# Values that a task takes into its sums at once.
SCAN_VALUES = 500_000
# Tasks that send moments. Beyond this number one task reads several input splits.
MAX_SCANS = 4096


def _extend_ranges(low: np.ndarray, high: np.ndarray, x: np.ndarray) -> None:
    """Widen ``low[i, j]``..``high[i, j]`` by the values of column i in rows where i and j are both present.

    Rows with the same columns present are reduced together.
    """
    patterns, member = np.unique(~np.isnan(x), axis=0, return_inverse=True)
    order = np.argsort(member.ravel(), kind="stable")
    ends = np.cumsum(np.bincount(member.ravel(), minlength=len(patterns)))
    for present, rows in zip(patterns, np.split(order, ends[:-1])):
        cols = np.flatnonzero(present)
        if len(cols):
            values, block = x[np.ix_(rows, cols)], np.ix_(cols, cols)
            low[block] = np.minimum(low[block], values.min(axis=0)[:, None])
            high[block] = np.maximum(high[block], values.max(axis=0)[:, None])


def _gram_partials(numbers: DataFrame, k: int, left: np.ndarray, right: np.ndarray) -> DataFrame:
    """Per task, the moments of every pair (``left[p]``, ``right[p]``) over its complete rows.

    ``numbers`` holds one ``array<double>`` column of ``k`` values per row
    (NULL where a value is missing); one list column travels through Arrow
    instead of ``k`` separate columns.

    A task merges all input splits it reads, and there are ``MAX_SCANS`` at most, so
    what is shuffled does not grow with the number of splits.
    Each task shifts every column by the median of its first rows before
    summing, so sums of squares do not cancel. Output rows hold ``TILE_PAIRS``
    pairs each: ``tile`` and the flattened ``moments``, which are count, both means,
    the centred sums xx, yy and xy, and the least and largest value of x and of y.
    The ranges tell constants from small variances.
    """

    def partials(batches):
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        shift = np.full(k, np.nan)
        step = max(SCAN_VALUES // k, 1)
        for lists in (pdf["_v"].iloc[at : at + step] for pdf in batches for at in range(0, len(pdf), step)):
            x = np.array(lists.tolist(), dtype=np.float64).reshape(len(lists), k)
            some = np.flatnonzero(np.isnan(shift) & ~np.isnan(x).all(axis=0))
            if len(some):
                shift[some] = np.nanmedian(x[:, some], axis=0)
            _extend_ranges(low, high, x)
            x = x - np.where(np.isnan(shift), 0.0, shift)
            m = ~np.isnan(x)
            mf = m.astype(np.float64)
            x0 = np.where(m, x, 0.0)
            n += mf.T @ mf
            sx += x0.T @ mf
            sxx += (x0 * x0).T @ mf
            sxy += x0.T @ x0
        if not n.any():
            return
        a = np.where(np.isnan(shift), 0.0, shift)
        at, swapped = (left, right), (right, left)
        count = n[at]
        some = np.maximum(count, 1.0)
        mx, my = sx[at] / some, sx[swapped] / some
        moments = np.stack(
            [
                count,
                np.where(count > 0, a[left] + mx, 0.0),
                np.where(count > 0, a[right] + my, 0.0),
                sxx[at] - sx[at] * mx,
                sxx[swapped] - sx[swapped] * my,
                sxy[at] - sx[at] * my,
                low[at],
                high[at],
                low[swapped],
                high[swapped],
            ]
        )
        for tile, start in enumerate(range(0, len(left), TILE_PAIRS)):
            yield pd.DataFrame({"tile": [tile], "moments": [moments[:, start : start + TILE_PAIRS].ravel()]})

    return numbers.coalesce(MAX_SCANS).mapInPandas(partials, "tile int, moments array<double>")


def _merge_moments(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments of two disjoint sets of rows taken together."""
    n = a[0] + b[0]
    share = b[0] / np.maximum(n, 1.0)
    dx, dy, weight = b[1] - a[1], b[2] - a[2], a[0] * share
    return np.stack(
        [
            n,
            a[1] + dx * share,
            a[2] + dy * share,
            a[3] + b[3] + dx * dx * weight,
            a[4] + b[4] + dy * dy * weight,
            a[5] + b[5] + dx * dy * weight,
            np.minimum(a[6], b[6]),
            np.maximum(a[7], b[7]),
            np.minimum(a[8], b[8]),
            np.maximum(a[9], b[9]),
        ]
    )


def _merged_tiles(batches) -> dict[int, np.ndarray]:
    """Moments per tile over all rows of a partition; holds one matrix at most."""
    merged: dict[int, np.ndarray] = {}
    for pdf in batches:
        for tile, flat in zip(pdf["tile"], pdf["moments"]):
            moments = np.asarray(flat, dtype=np.float64).reshape(10, -1)
            merged[tile] = _merge_moments(merged[tile], moments) if tile in merged else moments
    return merged


def _merge_partials(batches):
    for tile, moments in _merged_tiles(batches).items():
        yield pd.DataFrame({"tile": [tile], "moments": [moments.ravel()]})


def _correlations(moments: np.ndarray) -> np.ndarray:
    """Pearson correlations; NaN with fewer than 2 rows or a constant side."""
    n, _, _, cxx, cyy, cxy, xlo, xhi, ylo, yhi = moments
    with np.errstate(divide="ignore", invalid="ignore"):
        r = np.clip(cxy / (np.sqrt(cxx) * np.sqrt(cyy)), -1.0, 1.0)
    return np.where((n >= 2) & (xhi > xlo) & (yhi > ylo), r, np.nan)


def _correlate(
    df: DataFrame,
    cols: list[str],
    numbers: dict[str, Column] | None,
    left: np.ndarray,
    right: np.ndarray,
    mirrored: bool,
    left_name: str,
    right_name: str,
) -> DataFrame:
    """Correlations of the pairs (``cols[left[p]]``, ``cols[right[p]]``), also swapped if ``mirrored``."""
    if numbers is None:
        numbers = _numbers(df, cols, True)
    parts = _gram_partials(df.select(F.array(*[numbers[c] for c in cols]).alias("_v")), len(cols), left, right)
    # Two stages, so that no task reads the partial moments of all others.
    merged = parts.repartition("tile", F.spark_partition_id() % 64).mapInPandas(_merge_partials, parts.schema)
    names = np.array(cols, dtype=object)

    def finish(batches):
        for tile, moments in _merged_tiles(batches).items():
            pairs = slice(tile * TILE_PAIRS, (tile + 1) * TILE_PAIRS)
            a, b = left[pairs], right[pairs]
            r = _correlations(moments)
            r = np.where((a == b) & ~np.isnan(r), 1.0, r)
            yield pd.DataFrame({left_name: names[a], right_name: names[b], "corr": r})
            if mirrored and (other := a != b).any():
                yield pd.DataFrame({left_name: names[b[other]], right_name: names[a[other]], "corr": r[other]})

    schema = T.StructType(
        [T.StructField(left_name, T.StringType()), T.StructField(right_name, T.StringType()), T.StructField("corr", T.DoubleType())]
    )
    return merged.repartition("tile").mapInPandas(finish, schema)


def correlation_matrix(
    df: DataFrame,
    cols: Sequence[str],
    numbers: dict[str, Column] | None = None,
    left_name: str = "feature_1",
    right_name: str = "feature_2",
) -> DataFrame:
    """Pearson correlation for every ordered pair of ``cols`` (diagonal included).

    Each pair uses the rows where both values are numbers. The result is NULL
    with fewer than 2 such rows or zero variance on either side. One scan
    produces the moments of all pairs per task (NumPy
    matrix products over Arrow batches). They are merged in two stages, in tiles of
    ``TILE_PAIRS`` pairs per row.
    """
    cols = list(cols)
    left, right = np.triu_indices(len(cols))
    return _correlate(df, cols, numbers, left, right, True, left_name, right_name)


def pairwise_corr_sql(df: DataFrame, cols: Sequence[str], left_name: str = "feature_1", right_name: str = "feature_2") -> DataFrame:
    """Same result as ``correlation_matrix`` with one SQL aggregate per pair.

    For a handful of columns; kept as a cross-check of the Gram-matrix path.
    """
    nums = _numbers(df, cols, True)
    aggs = []
    keys = []
    for a in cols:
        for b in cols:
            x, y = nums[a], nums[b]
            both = x.isNotNull() & y.isNotNull()
            xs, ys = F.when(both, x), F.when(both, y)
            n = F.count(xs)
            r = F.try_divide(F.regr_sxy(ys, xs), F.sqrt(F.regr_sxx(ys, xs) * F.regr_syy(ys, xs)))
            aggs.append(F.when(n >= 2, r).alias(f"_c{len(keys)}"))
            keys.append((a, b))
    wide = df.agg(*aggs)
    return wide.select(
        F.inline(
            F.array(*[F.struct(F.lit(a).alias(left_name), F.lit(b).alias(right_name), F.col(f"_c{i}").alias("corr")) for i, (a, b) in enumerate(keys)])
        )
    )


def cross_correlations(
    df: DataFrame,
    left: Sequence[str],
    right: Sequence[str],
    left_name: str = "feature",
    right_name: str = "label",
) -> DataFrame:
    """Pearson correlation of every ``left`` column with every ``right`` column."""
    cols = list(dict.fromkeys([*left, *right]))
    rows, columns = ([cols.index(c) for c in dict.fromkeys(side)] for side in (left, right))
    pairs = np.repeat(rows, len(columns)), np.tile(columns, len(rows))
    return _correlate(df, cols, None, *pairs, False, left_name, right_name)


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """(feature, quantile, value): one of the column's numbers within rank error 1/accuracy."""
    nums = _numbers(df, cols, True)
    wide = df.agg(*[F.percentile_approx(nums[c], list(probs), accuracy).alias(f"_q{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(F.lit(c).alias("feature"), F.lit(float(p)).alias("quantile"), F.col(f"_q{i}")[j].alias("value"))
        for i, c in enumerate(cols)
        for j, p in enumerate(probs)
    ]
    return wide.select(F.inline(F.array(*structs)))


def class_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(name))


def filter_missing(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is missing (type-aware rule)."""
    return df.filter(is_missing(F.col(f"`{col}`"), df.schema[col].dataType))


def top_k(df: DataFrame, order: Sequence[Column], k: int = 20) -> DataFrame:
    """First ``k`` rows in ``order`` (planned as a top-k, not a full sort)."""
    return df.orderBy(*order).limit(k)


__all__ = [
    "add_rank",
    "approx_quantiles",
    "approx_cardinality_report",
    "cardinality_report",
    "class_counts",
    "column_stats",
    "correlation_matrix",
    "cross_correlations",
    "filter_missing",
    "grouped_column_stats",
    "low_cardinality",
    "missing_report",
    "numeric_column_stats",
    "pairwise_corr_sql",
    "top_k",
]
