"""The max-plus kernels against a plain serial backward pass."""

import numpy as np

from featurelab.operators import maxplus as mp

COST = 2603


def serial_q(d):
    """Direct backward recurrence q_k(t) = reward_k(t) + V_end(k)(t+1), V = 0 after the end."""
    n = len(d)
    q = np.zeros((n, 7), dtype=np.int64)
    vf = vs = vl = 0
    for t in range(n - 1, -1, -1):
        x = int(d[t])
        row = [x - COST + vl, -x - COST + vs, vf, vf, -x + vs, vf, x + vl]
        q[t] = row
        vf, vs, vl = max(row[0:3]), max(row[3:5]), max(row[5:7])
    return q


def blocked_q(d, cuts):
    """The three-step blocked scan over blocks [cuts[i], cuts[i+1])."""
    bounds = list(zip(cuts[:-1], cuts[1:]))
    mats = mp.transition_matrices(d, COST)
    products = np.stack([mp.reduce_product(mats[a:b]) for a, b in bounds])
    incoming = mp.incoming_values(products)
    out = []
    for (a, b), w in zip(bounds, incoming):
        out.append(mp.slot_values(d[a:b], mp.values_after(mats[a:b], w), COST))
    return np.concatenate(out)


def test_blocked_scan_equals_serial_pass():
    rng = np.random.default_rng(7)
    for _ in range(200):
        n = int(rng.integers(1, 40))
        d = rng.integers(-5, 6, size=n) * 1000
        cuts = sorted({0, n, *rng.integers(1, max(n, 2), size=int(rng.integers(0, 5))).tolist()})
        cuts = [c for c in cuts if 0 <= c <= n]
        assert np.array_equal(blocked_q(d, cuts), serial_q(d))


def test_golden_prices():
    cents = np.array([5000, 5005, 5002, 5003, 4995, 4996])
    d = 1000 * (cents[1:] - cents[:-1])
    q = serial_q(d) / 100.0
    assert q[0].tolist() == [77.94, 23.97, 73.97, 73.97, 50.0, 73.97, 103.97]
    assert np.allclose(blocked_q(d, [0, 2, 3, 5]), serial_q(d))


def test_sweeps_reach_the_fixed_point():
    rng = np.random.default_rng(3)
    d = rng.integers(-9, 10, size=30) * 1000
    assert np.array_equal(mp.bellman_sweeps(d, 30, COST), serial_q(d))
    one = mp.bellman_sweeps(d, 1, COST)
    assert np.array_equal(one, np.stack([d - COST, -d - COST, 0 * d, 0 * d, -d, 0 * d, d], axis=1))


def serial_sweeps(d, sweeps):
    """One sweep at a time over all rows."""
    q = np.zeros((len(d), 7), dtype=np.int64)
    for _ in range(sweeps):
        ahead = np.concatenate([mp.position_values(q)[1:], np.zeros((1, 3), dtype=np.int64)])
        q = mp.slot_values(d, ahead, COST)
    return q


def test_sweeps_equal_one_sweep_at_a_time():
    rng = np.random.default_rng(4)
    for n in (1, 2, 7, 30):
        d = rng.integers(-9, 10, size=n) * 1000
        for sweeps in range(1, 40):
            assert np.array_equal(mp.bellman_sweeps(d, sweeps, COST), serial_sweeps(d, sweeps))


def reachable(m):
    """Matrices with one value for everything that stands for minus infinity."""
    return np.where(m < mp.NEG // 2, mp.NEG, m)


def test_products_over_spans():
    m = mp.transition_matrices(np.random.default_rng(5).integers(-9, 10, size=11) * 1000, COST)
    for length in range(14):
        want = np.stack([mp.reduce_product(m[t : t + length]) for t in range(len(m))])
        assert np.array_equal(reachable(mp.span_products(m, length)), reachable(want))
    want = np.stack([mp.reduce_product(m[: t + 1]) for t in range(len(m))])
    assert np.array_equal(reachable(mp.prefix_products(m)), reachable(want))
