"""Tokenising, stop words and trigrams on small made-up documents."""

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer

from featurelab.functions.text import ENGLISH_STOP_WORDS
from featurelab.operators import text as ops

CASES = [
    ("The quick brown fox jumps", ["the", "quick", "brown", "fox", "jumps"], ["quick", "brown", "fox", "jumps"],
     ["quick brown fox", "brown fox jumps"]),
    ("The, end", ["the,", "end"], ["the,", "end"], []),
    ("A  b ", ["a", "", "b"], ["", "b"], []),
    ("", [""], [""], []),
    (" ", [], [], []),
    ("x\ty\nz\x0bw\x0cv\rU", ["x", "y", "z", "w", "v", "u"], ["x", "y", "z", "w", "v", "u"],
     ["x y z", "y z w", "z w v", "w v u"]),
    ("no break here\n\n", ["no break", "here"], ["no break"], []),
    (None, [], [], []),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id long, content string")


def test_golden_tokens(docs):
    out = {r["id"]: r for r in ops.add_tokens(docs).collect()}
    for i, (_, words, filtered, grams) in enumerate(CASES):
        assert out[i]["words"] == words, i
        assert out[i]["filtered"] == filtered, i
        assert out[i]["ngrams"] == grams, i


def test_tokens_match_mllib_tokenizer(docs):
    present = docs.filter("content IS NOT NULL")
    ours = {r["id"]: r["words"] for r in ops.add_tokens(present).collect()}
    theirs = {r["id"]: r["w"] for r in Tokenizer(inputCol="content", outputCol="w").transform(present).collect()}
    assert ours == theirs


def test_stop_list_is_sparks_default():
    assert ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_counts_and_vocabulary(spark):
    df = spark.createDataFrame([(1, "a b c a b c"), (2, "c d"), (3, None)], "id long, content string")
    tok = ops.add_tokens(df)
    vocab = {r["token"]: (r["n_docs"], r["n_occurrences"]) for r in ops.vocabulary(tok, "id").collect()}
    assert vocab == {"b": (1, 2), "c": (2, 3), "d": (1, 1)}
    top = ops.top_terms(ops.term_counts(tok, "ngrams", term="trigram"), 2, "trigram").collect()
    assert [(r["trigram"], r["n"], r["rank"]) for r in top] == [("b c b", 1, 1), ("c b c", 1, 2)]
    freq = {r["token"]: r["n_approx"] for r in ops.approx_frequent_terms(tok, support=0.4, error=0.2).collect()}
    # T = 6 filtered tokens: b and c reach 0.4 T and must be listed, nothing under 0.2 T may be.
    true = {"b": 2, "c": 3, "d": 1}
    assert {"b", "c"} <= set(freq) <= set(true)
    assert all(abs(freq[t] - true[t]) <= 0.2 * 6 for t in freq)
