"""Word embeddings kept in a table, and document vectors against MLlib's."""

import random

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from featurelab.operators import embeddings as emb
from featurelab.operators import text as ops


def test_embedding_laws(spark):
    df = spark.createDataFrame(
        [(1, "alpha beta gamma alpha"), (2, "beta delta"), (3, ""), (4, " ")], "id long, content string"
    )
    tok = ops.add_tokens(df)
    table = emb.fit_word_vectors(tok)
    rows = table.collect()
    vectors = {r["token"]: r["vector"] for r in rows}
    assert len(rows) == len(vectors) and set(vectors) == {"alpha", "beta", "gamma", "delta", ""}
    assert all(len(v) == 3 and np.isfinite(v).all() for v in vectors.values())
    docs = {r["id"]: r["vec"] for r in emb.document_vectors(table, tok, "id").collect()}
    expect = [sum(vectors[t][k] for t in ["alpha", "beta", "gamma", "alpha"]) / 4 for k in range(3)]
    assert all(abs(a - b) < 1e-9 for a, b in zip(docs[1], expect))
    assert docs[4] == [0.0, 0.0, 0.0]


@pytest.mark.parametrize("portion_tokens", [500_000, 3_000])
def test_words_of_one_topic_are_close(spark, portion_tokens):
    rng = random.Random(4)
    topics = [[f"{name}{i}" for i in range(12)] for name in ("sea", "law")]
    rows = [([rng.choice(topics[i % 2]) for _ in range(30)],) for i in range(400)]
    df = spark.createDataFrame(rows, "filtered array<string>")
    found = emb.fit_word_vectors(df, vector_size=8, passes=4, step_size=0.1, portion_tokens=portion_tokens)
    vectors = {r["token"]: np.array(r["vector"]) / np.linalg.norm(r["vector"]) for r in found.collect()}
    sea, law = (np.mean([vectors[w] for w in topic], axis=0) for topic in topics)
    right = sum((v @ sea > v @ law) == w.startswith("sea") for w, v in vectors.items())
    assert right == 24


def test_same_seed_same_vectors_and_long_lists_are_cut(spark, monkeypatch):
    df = spark.createDataFrame([(["a", "b", None, "c"] * 10,), (None,), ([],)], "filtered array<string>").coalesce(1)
    runs = [{r["token"]: r["vector"] for r in emb.fit_word_vectors(df).collect()} for _ in range(2)]
    assert runs[0] == runs[1] and set(runs[0]) == {"a", "b", "c"}
    monkeypatch.setattr(emb, "SENTENCE", 7)
    assert emb.fit_word_vectors(df).count() == 3


def test_no_text(spark):
    df = spark.createDataFrame([], "id long, filtered array<string>")
    vectors = emb.fit_word_vectors(df)
    assert vectors.count() == 0
    assert emb.document_vectors(vectors, df, "id").count() == 0


@pytest.mark.parametrize("frequent_share", [1e-4, 0.05, 1.0])
def test_document_vectors_equal_mllibs_with_one_token_in_half_of_all_places(spark, frequent_share):
    rng = random.Random(1)
    rows = [
        (i, ["the" if rng.random() < 0.5 else f"w{rng.randrange(400)}" for _ in range(rng.randrange(40))], i % 3) for i in range(300)
    ]
    df = spark.createDataFrame(rows, "id long, filtered array<string>, kind int")
    model = Word2Vec(vectorSize=3, minCount=2, seed=1, inputCol="filtered", outputCol="vec").fit(df)
    want = {r["id"]: r["v"] for r in model.transform(df).select("id", vector_to_array("vec").alias("v")).collect()}
    vectors = model.getVectors().select(F.col("word").alias("token"), vector_to_array("vector").alias("vector"))
    found = emb.document_vectors(vectors, df, "id", ["kind"], frequent_share=frequent_share).collect()
    assert len(found) == len(want)
    for r in found:
        assert r["kind"] == r["id"] % 3
        assert np.allclose(r["vec"], want[r["id"]], atol=1e-9, rtol=0)
