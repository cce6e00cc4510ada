"""Ordered work on long series without a single task per series.

A DataFrame has no row order, so series operators take explicit order
columns. A window partitioned only by the series key would put a whole series
-- one hot instrument can hold a tenth of a feed -- into one task. Instead all
rows are cut, in (series, order), into *blocks* of about equal row counts: a
range partitioning, written out once with each row's place. A burst of rows
within one second, or rows that share a timestamp, split like any others. A
small per-block table (one row per series and block) then stitches the blocks
together:

* the place within the block plus the row count of all earlier blocks gives a
  gapless 0-based position ``z`` in the series;
* ``lead`` within the block, and for a block's last row the first row of the
  next block, gives the next row's values.

Results do not depend on where the cuts fall; they only bound task size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.io import materialize

BLOCK = "_block"
RN = "_rn"
_PLACE = "_place"

# A block should hold about this many rows: a Python worker takes a few hundred bytes for each.
ROWS_PER_BLOCK = 50_000
# Blocks' worth of rows that one task sorts.
BLOCKS_PER_RANGE = 16


def cut_into_blocks(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
    rows: int | None = None,
) -> DataFrame:
    """``df`` in blocks of consecutive rows of about ``rows_per_block`` rows each.

    ``rows`` is the table's row count where a caller has a cheap upper bound;
    otherwise the rows are counted. A small table still gets a block per core.

    Spark's sampled range partitioning over all series and order columns makes the
    first cut. Its sample has a fixed size, so on very large tables the ranges come out
    uneven. Each range is therefore cut again by row number into equal pieces of less
    than twice ``rows_per_block`` rows. Ranges differ between runs of a plan, so the
    result is written to the shared folder, where every later step finds the same blocks.
    """
    if rows is None:
        rows = df.count()
    wanted = -(-rows // (max(rows_per_block, 1) * BLOCKS_PER_RANGE))
    keys = [*series, *order]
    cut = df.repartitionByRange(max(wanted, df.sparkSession.sparkContext.defaultParallelism), *keys)
    written = materialize(
        cut.sortWithinPartitions(*keys).withColumn(_PLACE, F.monotonically_increasing_id()), "ordered-blocks"
    )
    # A place holds the range in its upper bits and the row number in the lower 33.
    in_range = F.shiftright(_PLACE, 33)
    if rows <= rows_per_block:
        return written.withColumn(BLOCK, F.shiftleft(in_range, 33))
    sizes = written.groupBy(in_range.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    pieces = sizes.withColumn("_pieces", F.greatest(F.floor(F.col("_n") / rows_per_block), F.lit(1)))
    number = F.expr(f"({_PLACE} - shiftleft(_range, 33)) * _pieces div _n")
    return (
        written.withColumn("_range", in_range)
        .join(materialize(pieces, "range-sizes"), "_range")
        .withColumn(BLOCK, F.shiftleft("_range", 33) + number)
        .drop("_range", "_n", "_pieces")
    )


def index_series(
    blocks: DataFrame,
    series: Sequence[str],
    lead_cols: Sequence[str] = (),
    lead_prefix: str = "next_",
    z_col: str | None = "z",
) -> DataFrame:
    """Add position ``z`` within each series and the next row's ``lead_cols``.

    ``blocks`` comes from ``cut_into_blocks`` with the same ``series``. With no
    ``series`` columns the whole table is one series. The output keeps the block
    column and the 1-based row number within (series, block) for later operators.
    """
    keys = [*series, BLOCK]
    rows = blocks
    if lead_cols:
        w = Window.partitionBy(*keys).orderBy(_PLACE)
        rows = rows.withColumns({f"_in_{c}": F.lead(c).over(w) for c in lead_cols})

    # One row per series and block: its row count, first place and first values.
    firsts = blocks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(_PLACE).alias("_start"),
        *[F.min_by(c, _PLACE).alias(f"_first_{c}") for c in lead_cols],
    )
    wb = Window.partitionBy(*series).orderBy(BLOCK) if series else Window.orderBy(BLOCK)
    stitches = firsts.select(
        *keys,
        "_rows",
        "_start",
        F.coalesce(F.sum("_rows").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        *[F.lead(f"_first_{c}").over(wb).alias(f"_nb_{c}") for c in lead_cols],
    )

    out = rows.join(stitches, on=keys, how="inner").withColumn(RN, F.col(_PLACE) - F.col("_start") + 1)
    last_in_block = F.col(RN) == F.col("_rows")
    added = {
        f"{lead_prefix}{c}": F.when(last_in_block, F.col(f"_nb_{c}")).otherwise(F.col(f"_in_{c}")) for c in lead_cols
    }
    if z_col:
        added[z_col] = (F.col("_offset") + F.col(RN) - 1).cast("bigint")
    helpers = [f"{kind}_{c}" for c in lead_cols for kind in ("_in", "_nb")]
    return out.withColumns(added).drop(_PLACE, "_rows", "_start", "_offset", *helpers)


def row_index(
    df: DataFrame,
    order: Sequence[str],
    series: Sequence[str] = (),
    rows_per_block: int = ROWS_PER_BLOCK,
    rows: int | None = None,
    z_col: str = "z",
) -> DataFrame:
    """Gapless 0-based index ``z`` of every row in ``order`` (per series if given)."""
    blocks = cut_into_blocks(df, series, order, rows_per_block, rows)
    return index_series(blocks, series, z_col=z_col).drop(BLOCK, RN)


def next_values(
    df: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    rows_per_block: int = ROWS_PER_BLOCK,
    rows: int | None = None,
    prefix: str = "next_",
) -> DataFrame:
    """The following row's ``cols`` within each series (NULL for the last row)."""
    blocks = cut_into_blocks(df, series, order, rows_per_block, rows)
    return index_series(blocks, series, lead_cols=cols, lead_prefix=prefix, z_col=None).drop(BLOCK, RN)
