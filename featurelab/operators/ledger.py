"""Trades that a labelled series prescribes, found without walking a series in one task.

Following the greedy actions from flat is sequential: the action depends on the position,
which depends on all earlier rows. But each row maps the three positions to three
positions, and such maps can be composed: every block of rows becomes one map, one row
per block gives the position each block starts in, and the blocks are then walked in
parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions import trading as tr
from featurelab.io import materialize
from featurelab.operators.ordered import BLOCK, row_index

_MOVES = ["_to0", "_to1", "_to2"]
_KEYS = ["symbol", BLOCK]


def compose_prefixes(moves: np.ndarray) -> np.ndarray:
    """For every row t and first position p, the position after rows 0..t; ``moves`` has one map per row."""
    found, step = moves.copy(), 1
    while step < len(found):
        found[step:] = np.take_along_axis(found[step:], found[:-step], axis=1)
        step *= 2
    return found


def _block_map(pdf: pd.DataFrame) -> pd.DataFrame:
    last = compose_prefixes(pdf.sort_values("z")[_MOVES].to_numpy(dtype=np.int64))[-1]
    return pdf.iloc[:1][_KEYS].assign(**{name: last[i] for i, name in enumerate(_MOVES)})


def _start_positions(pdf: pd.DataFrame) -> pd.DataFrame:
    """Position at the start of each block of a series; one row per block."""
    pdf = pdf.sort_values(BLOCK, ignore_index=True)
    after = compose_prefixes(pdf[_MOVES].to_numpy(dtype=np.int64))[:, tr.FLAT]
    last = np.arange(len(pdf)) == len(pdf) - 1
    return pdf[_KEYS].assign(start=np.concatenate([[tr.FLAT], after[:-1]]), last=last)


def _openings_and_closings(pdf: pd.DataFrame) -> pd.DataFrame:
    """The rows of a block at which a trade opens or closes, in order."""
    pdf = pdf.sort_values("z", ignore_index=True)
    after = compose_prefixes(pdf[_MOVES].to_numpy(dtype=np.int64))[:, pdf["start"].iloc[0]]
    before = np.concatenate([pdf["start"].iloc[:1], after[:-1]])
    events = pdf[["symbol", "z", "tick_id", "cents"]].assign(position=after)[(before == tr.FLAT) != (after == tr.FLAT)]
    if pdf["last"].iloc[0] and after[-1] != tr.FLAT:
        # Still open at the end: it closes at the tick after the last labelled one.
        end = pdf.iloc[-1:]
        close = {"symbol": end["symbol"], "z": end["z"] + 1, "tick_id": end["next_tick_id"], "cents": end["next_cents"]}
        events = pd.concat([events, pd.DataFrame(close).assign(position=tr.FLAT)])
    return events


def trade_ledger(labels: DataFrame, multiplier: int = tr.DEFAULT_MULTIPLIER, cost: float = tr.DEFAULT_COST) -> DataFrame:
    """``symbol``, ``trade_no``, ``side``, ``entry_tick_id``, ``exit_tick_id`` and ``profit`` of every trade.

    ``labels`` holds the labelled rows with their block, ``z``, ``tick_id``, ``Price``,
    those of the next tick, and the greedy action of each position.
    """
    actions = {tr.FLAT: "action_flat", tr.SHORT: "action_short", tr.LONG: "action_long"}
    rows = materialize(
        labels.select(
            *_KEYS,
            "z",
            "tick_id",
            tr.to_cents(F.col("Price")).alias("cents"),
            "next_tick_id",
            tr.to_cents(F.col("next_Price")).alias("next_cents"),
            *[tr.position_transition(F.lit(p), F.col(actions[p])).alias(f"_to{p}") for p in sorted(actions)],
        ),
        "position-moves",
    )
    block = f"symbol string, {BLOCK} bigint"
    maps = rows.select(*_KEYS, "z", *_MOVES).groupBy(*_KEYS).applyInPandas(_block_map, f"{block}, _to0 int, _to1 int, _to2 int")
    starts = maps.groupBy("symbol").applyInPandas(_start_positions, f"{block}, start int, last boolean")
    events = (
        rows.join(starts, _KEYS)
        .groupBy(*_KEYS)
        .applyInPandas(_openings_and_closings, "symbol string, z bigint, tick_id bigint, cents bigint, position int")
    )
    # Openings and closings take turns, so every two of them are a trade.
    numbered = row_index(events, ["z"], ["symbol"], z_col="n")
    opens = F.col("n") % 2 == 0
    trades = numbered.groupBy("symbol", (F.floor(F.col("n") / 2) + 1).alias("trade_no")).agg(
        F.max(F.when(opens, F.col("position"))).alias("position"),
        F.max(F.when(opens, F.col("tick_id"))).alias("entry_tick_id"),
        F.max(F.when(~opens, F.col("tick_id"))).alias("exit_tick_id"),
        F.sum(F.when(opens, -F.col("cents")).otherwise(F.col("cents"))).alias("rise"),
    )
    long = F.col("position") == tr.LONG
    gain = F.when(long, F.col("rise")).otherwise(-F.col("rise")) * multiplier - tr.cost_cents(cost)
    return trades.select(
        "symbol",
        "trade_no",
        F.when(long, "long").otherwise("short").alias("side"),
        "entry_tick_id",
        "exit_tick_id",
        (gain / 100.0).alias("profit"),
    )
