"""Trading labels over tick series: rewards, Q-values, Bellman sweeps, policy.

A series is one symbol's clean ticks ordered by (DateTimeStamp, tick_id). Every
tick with a successor in its series is a *labelled* row; the series' last
tick has no next price and gets no label. Money is computed in integer cents
(``d = multiplier x (next cents - cents)``) and converted to doubles at the
end, so rewards and Q-values are exact multiples of 0.01.

The sequential recurrence q(t) = reward(t) + V(t+1) runs as a blocked parallel
scan (see ``maxplus``): ``applyInPandas`` over (symbol, block) groups that the
series index already shuffled, so a hot symbol is spread over many tasks and
no group holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurelab.functions import trading as tr
from featurelab.io import materialize
from featurelab.operators import maxplus as mp
from featurelab.operators.ordered import BLOCK, ROWS_PER_BLOCK, cut_into_blocks, index_series

SERIES = ["symbol"]
ORDER = ["DateTimeStamp", "tick_id"]
D = "_d"  # price move of a labelled row, in cents x multiplier
Q_COLS = [f"q{k}" for k in range(7)]
REWARD_COLS = [f"reward{k}" for k in range(7)]
SWEEP_BLOCK = 100_000


def labelled_rows(
    clean: DataFrame,
    multiplier: int = tr.DEFAULT_MULTIPLIER,
    rows_per_block: int = ROWS_PER_BLOCK,
    rows: int | None = None,
    series: Sequence[str] = SERIES,
    order: Sequence[str] = ORDER,
) -> DataFrame:
    """Clean ticks that have a successor, with ``z``, ``next_tick_id``, ``next_Price`` and ``_d``.

    Keeps the block column for the scans; ``rows`` is as in ``cut_into_blocks``.
    """
    blocks = cut_into_blocks(clean, series, order, rows_per_block, rows)
    idx = index_series(blocks, series, lead_cols=["tick_id", "Price"])
    lab = idx.filter(F.col("next_tick_id").isNotNull())
    return lab.withColumn(D, (F.lit(multiplier) * (tr.to_cents(F.col("next_Price")) - tr.to_cents(F.col("Price")))).cast("bigint"))


def add_rewards(lab: DataFrame, cost: float = tr.DEFAULT_COST) -> DataFrame:
    """reward0..reward6 (doubles) from ``_d``."""
    rewards = tr.slot_rewards_cents(F.col(D), tr.cost_cents(cost))
    return lab.withColumns({f"reward{k}": (r / F.lit(100.0)) for k, r in enumerate(rewards)})


def _q_schema(df: DataFrame, keep: Sequence[str], q_names: Sequence[str]) -> T.StructType:
    schema = df.schema
    fields = [schema[c] for c in keep]
    return T.StructType([*fields, *[T.StructField(c, T.LongType()) for c in q_names]])


def _block_products(rows: DataFrame, keys: list[str], cost: int) -> DataFrame:
    """One max-plus matrix (``m0``..``m8``) per (series, block): the product of its rows' matrices."""
    schema = T.StructType([*[rows.schema[k] for k in keys], *[T.StructField(f"m{i}", T.LongType()) for i in range(9)]])

    def product(pdf: pd.DataFrame) -> pd.DataFrame:
        moves = pdf.sort_values("z")[D].to_numpy(dtype=np.int64)
        matrix = mp.reduce_product(mp.transition_matrices(moves, cost)).reshape(9)
        return pdf.iloc[:1][keys].assign(**{f"m{i}": matrix[i] for i in range(9)})

    return rows.select(*keys, "z", D).groupBy(*keys).applyInPandas(product, schema)


def add_q_values(
    lab: DataFrame,
    cost: float = tr.DEFAULT_COST,
    keep: Sequence[str] | None = None,
    series: Sequence[str] = SERIES,
    stored: bool = False,
) -> DataFrame:
    """q0..q6 in cents (``_q0``..``_q6``, bigint) for every labelled row.

    Three steps, all keyed by (series, block): reduce each block to one max-plus
    matrix; fold each series' block matrices backwards (one small group per
    series, one row per block); finish each block from its incoming vector. With
    ``stored``, ``lab`` is read from a written table already and is not written again.
    """
    c = tr.cost_cents(cost)
    keys = [*series, BLOCK]
    keep = list(keep) if keep is not None else [col for col in lab.columns if col not in (D,)]
    for k in keys + ["z", D]:
        if k not in keep:
            keep.append(k)

    # The labelled rows feed two branches (block products and the final pass).
    lab = lab.select(*keep) if stored else materialize(lab.select(*keep), "labelled-ticks")
    key_schema = [lab.schema[k] for k in keys]
    products = _block_products(lab, keys, c)

    in_schema = T.StructType([*key_schema, *[T.StructField(f"_w{i}", T.LongType()) for i in range(3)]])

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(BLOCK).reset_index(drop=True)
        mats = pdf[[f"m{i}" for i in range(9)]].to_numpy(dtype=np.int64).reshape(-1, 3, 3)
        w = mp.incoming_values(mats)
        out = pdf[keys].copy()
        for i in range(3):
            out[f"_w{i}"] = w[:, i]
        return out

    incoming = products.groupBy(*series).applyInPandas(fold, in_schema) if series else products.groupBy(
        F.lit(0)
    ).applyInPandas(fold, in_schema)

    joined = lab.select(*keep).join(incoming, on=keys, how="inner")
    q_names = [f"_q{k}" for k in range(7)]
    out_schema = _q_schema(joined, keep, q_names)

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("z").reset_index(drop=True)
        d = pdf[D].to_numpy(dtype=np.int64)
        w = pdf[["_w0", "_w1", "_w2"]].iloc[0].to_numpy(dtype=np.int64)
        q = mp.slot_values(d, mp.values_after(mp.transition_matrices(d, c), w), c)
        out = pdf[keep].copy()
        for k in range(7):
            out[q_names[k]] = q[:, k]
        return out

    return joined.groupBy(*keys).applyInPandas(finish, out_schema)


def add_greedy_actions(df: DataFrame, q_cols: Sequence[str] = Q_COLS) -> DataFrame:
    flat, short, long_ = tr.greedy_actions([F.col(c) for c in q_cols])
    return df.withColumns({"action_flat": flat, "action_short": short, "action_long": long_})


def bellman_sweeps(
    lab: DataFrame,
    sweeps: int = 5,
    cost: float = tr.DEFAULT_COST,
    series: Sequence[str] = SERIES,
    rows_per_block: int = SWEEP_BLOCK,
) -> DataFrame:
    """q (cents, ``_q0``..``_q6``) after ``sweeps`` backward sweeps from zero.

    Row t depends on rows t .. t+sweeps-1 of its series. Positions cut each series into
    blocks of exactly ``rows_per_block`` rows. While the horizon is no longer than a
    block, each block gets the first rows of the next one. A longer horizon ends in a
    later block: the row there hands back the best value from its block's start, and the
    whole blocks between are one product of matrices each. No task reads more than two blocks.
    """
    if sweeps < 1:
        raise ValueError("sweeps must be at least 1")
    c = tr.cost_cents(cost)
    rows = lab.select("tick_id", *series, "z", D, F.floor(F.col("z") / rows_per_block).alias(BLOCK))
    if sweeps - 1 <= rows_per_block:
        return _short_sweeps(rows, sweeps, c, series, rows_per_block)
    return _long_sweeps(materialize(rows, "sweep-rows"), sweeps - 1, c, series, rows_per_block)


def _sweep_schema(rows: DataFrame) -> T.StructType:
    return T.StructType([rows.schema["tick_id"], rows.schema["z"], *[T.StructField(f"_q{k}", T.LongType()) for k in range(7)]])


def _with_slots(rows: pd.DataFrame, q: np.ndarray) -> pd.DataFrame:
    return rows[["tick_id", "z"]].assign(**{f"_q{k}": q[:, k] for k in range(7)})


def _short_sweeps(rows: DataFrame, sweeps: int, cost: int, series: Sequence[str], rows_per_block: int) -> DataFrame:
    """Sweeps over at most one block: its rows and the first ones of the next block."""
    own = F.struct(F.col(BLOCK).alias("block"), F.lit(True).alias("own"))
    before = F.struct((F.col(BLOCK) - 1).alias("block"), F.lit(False).alias("own"))
    lent = (F.col(BLOCK) > 0) & (F.col("z") % rows_per_block < sweeps - 1)
    placed = rows.select(
        "tick_id", *series, "z", D, F.inline(F.when(lent, F.array(own, before)).otherwise(F.array(own)))
    )

    def sweep(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("z", ignore_index=True)
        q = mp.bellman_sweeps(pdf[D].to_numpy(dtype=np.int64), sweeps, cost)
        own_rows = pdf["own"].to_numpy(dtype=bool)
        return _with_slots(pdf[own_rows], q[own_rows])

    return placed.groupBy(*series, "block").applyInPandas(sweep, _sweep_schema(rows))


def _long_sweeps(rows: DataFrame, ahead: int, cost: int, series: Sequence[str], rows_per_block: int) -> DataFrame:
    """Sweeps over more than a block, for rows that each look ``ahead`` rows ahead."""
    keys = [*series, BLOCK]
    blocks_ahead, rest = divmod(ahead, rows_per_block)
    end_names = ["_e0", "_e1", "_e2"]
    names = [f"_{kind}{i}" for kind, n in (("near", 9), ("far", 9), ("tail", 3)) for i in range(n)]
    longs = [T.StructField(n, T.LongType()) for n in (*end_names, *names)]
    key_fields = [rows.schema[k] for k in keys]

    def ends(pdf: pd.DataFrame) -> pd.DataFrame:
        # Best values from the block's start up to each row, for the row that looks just so far.
        pdf = pdf.sort_values("z", ignore_index=True)
        upto = mp.prefix_products(mp.transition_matrices(pdf[D].to_numpy(dtype=np.int64), cost)).max(axis=2)
        out = pdf[list(series)].assign(z=pdf["z"] - ahead)
        return out.assign(**{n: upto[:, i] for i, n in enumerate(end_names)})

    def between(pdf: pd.DataFrame) -> pd.DataFrame:
        # One row per block of a series: products of the whole blocks up to where its windows end.
        pdf = pdf.sort_values(BLOCK, ignore_index=True)
        m = pdf[[f"m{i}" for i in range(9)]].to_numpy(dtype=np.int64).reshape(-1, 3, 3)
        later = np.concatenate([m[1:], mp.identity()])
        parts = [mp.span_products(later, n).reshape(-1, 9) for n in (blocks_ahead - 1, blocks_ahead)]
        values = np.concatenate([*parts, mp.incoming_values(m)], axis=1)
        return pdf[keys].assign(**{n: values[:, i] for i, n in enumerate(names)})

    end_schema = T.StructType([*key_fields[:-1], rows.schema["z"], *longs[:3]])
    found = rows.groupBy(*keys).applyInPandas(ends, end_schema).where(F.col("z") >= 0)
    products = _block_products(rows, keys, cost)
    by_series = products.groupBy(*series) if series else products.groupBy(F.lit(0))
    jumps = by_series.applyInPandas(between, T.StructType([*key_fields, *longs[3:]]))

    def finish(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("z", ignore_index=True)
        moves = pdf[D].to_numpy(dtype=np.int64)
        values = pdf[names].iloc[0].to_numpy(dtype=np.int64)
        near, far, tail = values[:9].reshape(3, 3), values[9:18].reshape(3, 3), values[18:]
        in_far = (pdf["z"].to_numpy() % rows_per_block + rest >= rows_per_block)[:, None, None]
        handed = mp.matvec(np.where(in_far, far, near), pdf[end_names].to_numpy(dtype=np.int64))
        handed = np.where(pdf["_ends"].to_numpy(dtype=bool)[:, None], tail, handed)
        own = np.concatenate([mp.suffix_products(mp.transition_matrices(moves[1:], cost)), mp.identity()])
        return _with_slots(pdf, mp.slot_values(moves, mp.matvec(own, handed), cost))

    # Windows that reach past the end of the series meet no row there.
    joined = rows.join(found, [*series, "z"], "left").withColumn("_ends", F.col("_e0").isNull()).na.fill(0, end_names)
    return joined.join(jumps, keys).groupBy(*keys).applyInPandas(finish, _sweep_schema(rows))


def positional_pairs(clean: DataFrame, symbol_a: str, symbol_b: str) -> DataFrame:
    """The z-th tick of ``symbol_a`` next to the z-th tick of ``symbol_b``.

    Both series are indexed in one blocked pass, then paired by an equi-join on
    z, so only positions present in both series appear.
    """
    both = clean.filter(F.col("symbol").isin(symbol_a, symbol_b))
    idx = index_series(cut_into_blocks(both, SERIES, ORDER), SERIES).select("symbol", "z", "tick_id", "Price")
    a = idx.filter(F.col("symbol") == symbol_a).select("z", F.col("tick_id").alias("tick_id_a"), F.col("Price").alias("Price_a"))
    b = idx.filter(F.col("symbol") == symbol_b).select("z", F.col("tick_id").alias("tick_id_b"), F.col("Price").alias("Price_b"))
    return a.join(b, on="z", how="inner").select("z", "tick_id_a", "tick_id_b", "Price_a", "Price_b")


def action_counts(actions: DataFrame) -> DataFrame:
    """Greedy actions per (symbol, position, action), from the three action columns."""
    per_position = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("position"), F.col(f"action_{name}").alias("action"))
                for name in ("flat", "short", "long")
            ]
        )
    ).alias("_pa")
    return (
        actions.select("symbol", per_position)
        .groupBy("symbol", F.col("_pa.position").alias("position"), F.col("_pa.action").alias("action"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def best_returns(q: DataFrame) -> DataFrame:
    """Per symbol: labelled rows, first tick and best value from flat at z = 0."""
    first = F.col("z") == 0
    best = F.greatest(F.col("_q0"), F.col("_q1"), F.col("_q2"))
    return q.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.max(F.when(first, F.col("tick_id"))).alias("first_tick_id"),
        (F.max(F.when(first, best)) / 100.0).alias("best_return"),
    )


def bellman_step(q: DataFrame, cost: float = tr.DEFAULT_COST, series: Sequence[str] = SERIES) -> DataFrame:
    """One backward sweep over slot values in cents (``_q0``..``_q6``) -> ``_n0``..``_n6``.

    The next row of a series is found by an equi-join on (series, z + 1), which
    spreads even one long series over all tasks.
    """
    c = tr.cost_cents(cost)
    nxt = q.select(
        *series,
        (F.col("z") - 1).alias("z"),
        F.greatest("_q0", "_q1", "_q2").alias("_vf"),
        F.greatest("_q3", "_q4").alias("_vs"),
        F.greatest("_q5", "_q6").alias("_vl"),
    )
    j = q.join(nxt, on=[*series, "z"], how="left")
    vf, vs, vl = (F.coalesce(F.col(n), F.lit(0)) for n in ("_vf", "_vs", "_vl"))
    d = F.col(D)
    values = [d - c + vl, -d - c + vs, vf, vf, -d + vs, vf, d + vl]
    return j.select("tick_id", *series, "z", *[v.alias(f"_n{k}") for k, v in enumerate(values)])
