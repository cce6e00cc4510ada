"""Trading rules of the tick labelling job as Column expressions.

Positions: 0 flat, 1 short, 2 long.  Actions: 0 buy, 1 sell, 2 hold.
The seven legal (position, action) pairs are numbered as "slots":

    slot  position  action  new position  one-step reward
    0     flat      buy     long          d - c
    1     flat      sell    short         -d - c
    2     flat      hold    flat          0
    3     short     buy     flat          0
    4     short     hold    short         -d
    5     long      sell    flat          0
    6     long      hold    long          d

with d = multiplier x (next price - price) and c the entry cost. Money is kept
as integer hundredths ("cents") so sums are exact and ties stay ties.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FLAT, SHORT, LONG = 0, 1, 2
BUY, SELL, HOLD = 0, 1, 2
POSITION_NAMES = {FLAT: "flat", SHORT: "short", LONG: "long"}

# Defaults of the labelling job: reward multiplier and entry cost per trade.
DEFAULT_MULTIPLIER = 1000
DEFAULT_COST = 26.03

# (position, action) of each slot, and the position each slot ends in.
SLOTS = [(FLAT, BUY), (FLAT, SELL), (FLAT, HOLD), (SHORT, BUY), (SHORT, HOLD), (LONG, SELL), (LONG, HOLD)]
SLOT_END = [LONG, SHORT, FLAT, FLAT, SHORT, FLAT, LONG]


def to_cents(price: Column) -> Column:
    """Whole hundredths of a price (prices carry two decimals)."""
    return F.round(price * 100).cast("bigint")


def cost_cents(cost: float) -> int:
    return int(round(cost * 100))


def position_transition(position: Column, action: Column) -> Column:
    """Position after taking ``action`` in ``position``.

    Illegal pairs (long, buy) and (short, sell) end flat; any action other than
    buy or sell holds.
    """
    return (
        F.when(action == BUY, F.when(position == FLAT, F.lit(LONG)).otherwise(F.lit(FLAT)))
        .when(action == SELL, F.when(position == FLAT, F.lit(SHORT)).otherwise(F.lit(FLAT)))
        .otherwise(position)
    )


def step_reward_cents(d_cents: Column, position: Column, new_position: Column, cost: int) -> Column:
    """One-step profit in cents of moving from ``position`` to ``new_position``.

    Entry pays the cost; closing earns nothing; any other pair earns 0.
    """
    return (
        F.when((position == FLAT) & (new_position == LONG), d_cents - cost)
        .when((position == FLAT) & (new_position == SHORT), -d_cents - cost)
        .when((position == SHORT) & (new_position == SHORT), -d_cents)
        .when((position == LONG) & (new_position == LONG), d_cents)
        .otherwise(F.lit(0).cast("bigint"))
    )


def slot_rewards_cents(d_cents: Column, cost: int) -> list[Column]:
    """reward0..reward6 in cents for a price move of ``d_cents``."""
    zero = F.lit(0).cast("bigint")
    return [d_cents - cost, -d_cents - cost, zero, zero, -d_cents, zero, d_cents]


def greedy_actions(q: list[Column]) -> tuple[Column, Column, Column]:
    """Best legal action in each position from the seven slot values.

    Flat: the first index of the largest of q0, q1, q2, but hold when that
    largest value is negative. Short: buy when q3 >= q4, else hold. Long: sell
    when q5 >= q6, else hold.
    """
    best = F.greatest(q[0], q[1], q[2])
    argmax = F.when(q[0] == best, F.lit(0)).when(q[1] == best, F.lit(1)).otherwise(F.lit(2))
    flat = F.when(best < 0, F.lit(HOLD)).otherwise(argmax)
    short = F.when(q[3] >= q[4], F.lit(BUY)).otherwise(F.lit(HOLD))
    long_ = F.when(q[5] >= q[6], F.lit(SELL)).otherwise(F.lit(HOLD))
    return flat.cast("int"), short.cast("int"), long_.cast("int")


def row_argmax(values: list[Column]) -> tuple[Column, Column]:
    """Largest of several values in a row and its first 0-based index."""
    arr = F.array(*values)
    best = F.array_max(arr)
    return best, (F.array_position(arr, best) - 1).cast("int")
