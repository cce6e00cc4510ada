"""Hard negatives against a full search over made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.llm.hard_negatives import ThresholdIndex, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, size int, block string"


def _brute(rows, percent=(80, 100)):
    kept = {}
    for i, vector, label in rows:
        if i is None or vector is None or label is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        kept[i] = min(kept.get(i, whole), whole)
    out = set()
    for a, (label, vector) in kept.items():
        if a % 10:
            continue
        scored = [(-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in kept.items() if i != a and len(v) == len(vector)]
        scored.sort()
        for p_score, p, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and percent[0] * -p_score <= -100 * s[0] <= percent[1] * -p_score]
            out |= {(a, p, r + 1, n, -p_score, -s) for r, (s, n, _) in enumerate(window[:5])}
    return out


def _run(spark, rows, **options):
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)
    found = [tuple(r) for r in hard_negatives(df, F.col("vec_id") % 10 == 0, **options).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("copies", [0, 120])
def test_random_vectors_in_small_blocks(spark, copies):
    rng = random.Random(copies)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(12)], rng.randrange(4)) for i in range(240)]
    # A third of the rows may be one vector under several labels.
    rows += [(1000 + i, rows[0][1], i % 3) for i in range(copies)]
    assert _run(spark, rows, block_rows=100) == _brute(rows)


def test_odd_rows(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.5]) for _ in range(3)], i % 2) for i in range(40)]
    rows += [(100, [0.5, 0.5], 0), (101, [0.5, 0.5], 0), (102, [0.4, 0.5], 1), (110, [], 1), (111, [], 1), (112, [], 0)]
    rows += [(120, None, 1), (130, [0.1, None, 0.2], 1), (140, [0.1, math.inf, 0.2], 1), (150, [0.1, 0.2, 0.3], None)]
    rows += [(None, [0.1, 0.2, 0.3], 1), (7, rows[7][1], 1), (8, [9.0, 9.0, 9.0], 1), (160, [0.0, 0.0, 0.0], 1)]
    assert _run(spark, rows) == _brute(rows)


def test_no_rows(spark):
    assert _run(spark, []) == set()


def test_index_gives_all_rows_over_the_threshold():
    rng = np.random.default_rng(1)
    vectors, queries = np.floor(rng.normal(size=(500, 16)) * 50), np.floor(rng.normal(size=(20, 16)) * 50)
    true = queries @ vectors.T
    for floor in (-1e9, 5_000.0, 15_000.0, 30_000.0, 1e9):
        index = ThresholdIndex(vectors, floor / np.sqrt((queries**2).sum(axis=1)).max())
        rows, scores = index.scores(queries, np.full(20, floor))
        assert (scores == true[:, rows]).all()
        assert set(np.flatnonzero((true >= floor).any(axis=0))) <= set(rows)
        assert floor < 1e9 or not len(rows)
