"""Max-plus algebra for the backward Q-value recurrence, vectorised with NumPy.

Let V(t) = (V_flat, V_short, V_long) be the best undiscounted value of each
position at row t. One backward step is a matrix product in the (max, +)
semiring, V(t) = M(t) (x) V(t+1), with

                 to flat   to short   to long
    M(t) = flat  [   0      -d - c     d - c ]
           short [   0      -d         -inf  ]
           long  [   0      -inf       d     ]

where d is the row's price move (in cents x multiplier) and c the entry cost.
The product is associative, so the recurrence over a series is a parallel
scan: blocks are reduced to one 3x3 matrix each, the per-series chain of block
matrices is folded backwards, and each block then finishes locally from the
vector handed in by its successor. All arithmetic is in int64 cents, so the
result is exact and independent of how the series is cut into blocks.
"""

from __future__ import annotations

import numpy as np

# Stand-in for minus infinity, clamped after every product so sums never overflow.
NEG = -(1 << 60)


def transition_matrices(d: np.ndarray, cost: int) -> np.ndarray:
    """One 3x3 max-plus matrix per row from price moves ``d`` (int64 cents)."""
    d = np.asarray(d, dtype=np.int64)
    m = np.full((len(d), 3, 3), NEG, dtype=np.int64)
    m[:, 0, 0] = 0
    m[:, 0, 1] = -d - cost
    m[:, 0, 2] = d - cost
    m[:, 1, 0] = 0
    m[:, 1, 1] = -d
    m[:, 2, 0] = 0
    m[:, 2, 2] = d
    return m


def identity(n: int = 1) -> np.ndarray:
    e = np.full((n, 3, 3), NEG, dtype=np.int64)
    e[:, [0, 1, 2], [0, 1, 2]] = 0
    return e


def matmul(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row-wise max-plus product of two stacks of 3x3 matrices."""
    c = (a[:, :, :, None] + b[:, None, :, :]).max(axis=2)
    return np.maximum(c, NEG)


def matvec(a: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Row-wise max-plus product of 3x3 matrices with 3-vectors."""
    return np.maximum((a + v[:, None, :]).max(axis=2), NEG)


def reduce_product(m: np.ndarray) -> np.ndarray:
    """M[0] (x) M[1] (x) ... (x) M[n-1] as one 3x3 matrix, by pairwise reduction."""
    if len(m) == 0:
        return identity(1)[0]
    a = m
    while len(a) > 1:
        if len(a) % 2:
            a = np.concatenate([a, identity(1)])
        a = matmul(a[0::2], a[1::2])
    return a[0]


def suffix_products(m: np.ndarray) -> np.ndarray:
    """S[t] = M[t] (x) M[t+1] (x) ... (x) M[n-1] for every t (Hillis-Steele scan)."""
    s = m.copy()
    n = len(s)
    step = 1
    while step < n:
        s[: n - step] = matmul(s[: n - step], s[step:])
        step *= 2
    return s


def values_after(m: np.ndarray, v_end: np.ndarray) -> np.ndarray:
    """V(t+1) for every row t of one block, given V after the block's last row."""
    n = len(m)
    out = np.empty((n, 3), dtype=np.int64)
    if n == 0:
        return out
    out[n - 1] = v_end
    if n > 1:
        s = suffix_products(m[1:])
        out[: n - 1] = matvec(s, np.broadcast_to(v_end, (n - 1, 3)).copy())
    return out


def slot_values(d: np.ndarray, v_next: np.ndarray, cost: int) -> np.ndarray:
    """q0..q6 (n x 7) from price moves and the position values of the next row."""
    d = np.asarray(d, dtype=np.int64)
    vf, vs, vl = v_next[:, 0], v_next[:, 1], v_next[:, 2]
    return np.stack([d - cost + vl, -d - cost + vs, vf, vf, -d + vs, vf, d + vl], axis=1)


def position_values(q: np.ndarray) -> np.ndarray:
    """(V_flat, V_short, V_long) from q0..q6."""
    return np.stack([q[:, 0:3].max(axis=1), q[:, 3:5].max(axis=1), q[:, 5:7].max(axis=1)], axis=1)


def incoming_values(block_products: np.ndarray) -> np.ndarray:
    """For blocks in series order, V after each block's last row.

    The last block is followed by nothing (value 0); block b is followed by the
    product of all later blocks applied to 0.
    """
    n = len(block_products)
    out = np.zeros((n, 3), dtype=np.int64)
    if n > 1:
        s = suffix_products(block_products[1:])
        out[: n - 1] = s.max(axis=2)
    return out


def prefix_products(m: np.ndarray) -> np.ndarray:
    """P[t] = M[0] (x) ... (x) M[t] for every t."""
    p = m.copy()
    step = 1
    while step < len(p):
        p[step:] = matmul(p[:-step], p[step:])
        step *= 2
    return p


def span_products(m: np.ndarray, length: int) -> np.ndarray:
    """M[t] (x) ... (x) M[t + length - 1] for every t, cut at the end of the array.

    Products over 1, 2, 4, ... matrices are built by doubling, and ``length`` is put
    together from them.
    """
    n = len(m)
    length = min(length, n)
    out, start, power, size = identity(n), np.arange(n), m, 1
    while size <= length:
        if length & size:
            out = matmul(out, np.concatenate([power, identity()])[np.minimum(start, n)])
            start = start + size
        power = matmul(power, np.concatenate([power[size:], identity(size)]))
        size *= 2
    return out


def _segment_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return matmul(a.reshape(-1, 3, 3), b.reshape(-1, 3, 3)).reshape(a.shape)


def window_values(m: np.ndarray, length: int) -> np.ndarray:
    """Best values after each row t over the ``length`` rows that follow it: M[t+1] (x) ... (x) M[t+length] (x) 0.

    The rows are cut into segments of ``length``: every window is the end of one segment
    and the beginning of the next, so the work does not grow with ``length`` but for a
    logarithm.
    """
    n = len(m)
    if length == 0 or n == 0:
        return np.zeros((n, 3), dtype=np.int64)
    length = min(length, n)
    segments = -(-n // length) + 1
    padded = np.concatenate([m, identity(segments * length - n)]).reshape(segments, length, 3, 3)
    ends, starts = padded.copy(), padded.copy()
    step = 1
    while step < length:
        ends[:, :-step] = _segment_products(ends[:, :-step], ends[:, step:])
        starts[:, step:] = _segment_products(starts[:, :-step], starts[:, step:])
        step *= 2
    after = np.arange(1, n + 1)
    last = np.minimum(after + length - 1, segments * length - 1)
    value = starts.reshape(-1, 3, 3)[last].max(axis=2)
    # A window that fills one segment is its whole product already.
    split = after % length != 0
    value[split] = matvec(ends.reshape(-1, 3, 3)[after[split]], value[split])
    return value


def bellman_sweeps(d: np.ndarray, sweeps: int, cost: int) -> np.ndarray:
    """q after ``sweeps`` backward sweeps from zero over one contiguous run of rows.

    Row t's result depends on rows t .. t+sweeps-1 only; rows past the end of
    the array count as the end of the series (value 0).
    """
    return slot_values(d, window_values(transition_matrices(d, cost), sweeps - 1), cost)
