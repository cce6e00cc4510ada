"""Approximate reports and learned embeddings on the sf0.01 tables, checked against exact counts."""

import math

import numpy as np
import pandas as pd
import pytest

from featurelab.plans import articles, loans


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_approx_cardinality_within_bounds(spark, tables):
    exact = {r["feature"]: r["n_unique"] for r in loans.cardinality_report(spark, tables).collect()}
    approx = {r["feature"]: r["n_unique_approx"] for r in loans.approx_cardinality_report(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for f, n in exact.items():
        assert abs(approx[f] - n) <= max(1, 0.05 * n), (f, n, approx[f])
        if n <= 2:
            assert approx[f] == n


def test_approx_quantiles_rank_error(spark, tables):
    train = pd.read_parquet(f"{tables}/applications_train.parquet").drop_duplicates()
    got = loans.approx_quantiles(spark, tables).collect()
    pattern = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
    for r in got:
        col = train[r["feature"]].astype("string").str.strip()
        nums = np.sort(col[col.str.fullmatch(pattern[1:-1]).fillna(False)].astype(float).to_numpy())
        n = len(nums)
        if n == 0:
            assert r["value"] is None
            continue
        lo = np.searchsorted(nums, r["value"], side="left") + 1
        hi = np.searchsorted(nums, r["value"], side="right")
        target = r["quantile"] * n
        assert r["value"] in nums
        assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_vocabulary_sketches(spark, tables):
    vocab = {r["token"]: r["n_occurrences"] for r in articles.vocabulary(spark, tables).collect()}
    total = sum(vocab.values())
    size = articles.approx_vocabulary_size(spark, tables).first()["n_distinct_approx"]
    assert abs(size - len(vocab)) <= 0.02 * len(vocab)
    top = {r["token"]: r["n_approx"] for r in articles.approx_top_tokens(spark, tables).collect()}
    for t, n in vocab.items():
        if n >= 0.001 * total:
            assert t in top
    for t, n in top.items():
        assert vocab[t] >= 0.0005 * total
        assert abs(n - vocab[t]) <= 0.0005 * total


def test_embedding_laws_on_articles(spark, tables):
    vectors = {r["token"]: r["vector"] for r in articles.word2vec_fit(spark, tables).collect()}
    vocab = {r["token"] for r in articles.vocabulary(spark, tables).collect()}
    assert set(vectors) == vocab
    assert all(len(v) == 3 and all(math.isfinite(x) for x in v) for v in vectors.values())
    docs = {r["article_id"]: r for r in articles.article_features(spark, tables).collect()}
    for r in list(docs.values())[:40]:
        toks = r["filtered"]
        if not toks:
            assert r["vec"] == [0.0, 0.0, 0.0]
            continue
        mean = np.mean([vectors[t] for t in toks], axis=0)
        assert np.allclose(r["vec"], mean, rtol=1e-5, atol=1e-6)
    corr = {(r["i"], r["j"]): r["corr"] for r in articles.vector_corr(spark, tables).collect()}
    assert len(corr) == 9
    for i in range(3):
        assert math.isclose(corr[(i, i)], 1.0)
        for j in range(3):
            assert math.isclose(corr[(i, j)], corr[(j, i)], rel_tol=1e-9)
            assert -1.0 - 1e-12 <= corr[(i, j)] <= 1.0 + 1e-12
