"""Secret scan against a plain reading of its patterns, a full decoder and held-out texts.

All credentials here are made up for the tests.
"""

import itertools
import random
import re

import numpy as np
import pytest

from featurelab.llm import queries
from featurelab.llm import secrets as sec


def _texts(n, seed):
    rng = random.Random(seed)
    words = ["the", "station", "opened", "again", "with", "a", "small", "token", "of", "thanks", "Harbour", "In", "1987", ","]
    texts = []
    for i in range(n):
        parts = [rng.choice(words) for _ in range(rng.randint(40, 90))]
        if i % 4 == 0:
            value = "".join(rng.choice("abcdef0123456789") for _ in range(24))
            parts.insert(rng.randrange(len(parts)), rng.choice([f'token = "{value}"', f"password={value}", "AKIA" + value.upper()]))
        texts.append(" ".join(parts))
    return texts


@pytest.fixture(scope="module")
def tagger():
    return sec.fit_tagger(_texts(300, seed=1))


def test_patterns_drop_failing_matches_after_matching():
    cases = {
        "password: secret=abcd efgh": [],
        "token = abcdefghijkl": [(0, 20, "assign")],
        # The first match takes the second keyword with it, so nothing is left for it.
        "password: token = abcdefghijklmnop": [],
        "API_KEY:'a.b-c_d/e+f=='": [(0, 22, "assign")],
        # The long s is no letter of a keyword.
        "ſecret=abcdefghijklmnop": [],
        "AKIA" + "A" * 13: [],
        "AKIAAKIA" + "Z9" * 6: [(0, 20, "access")],
        "x0123456789abcdef!": [(1, 17, "hex")],
        "0123456789abcde": [],
        "\U0001f600 secret=0123456789abcdef": [(2, 25, "assign"), (9, 25, "hex")],
        "": [],
    }
    for text, spans in cases.items():
        assert sec.pattern_spans(text) == spans, text
    assign = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
    )
    for text in _texts(60, seed=2):
        slow = [(m.start(), m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 12]
        slow += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        slow += [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        assert sorted(sec.pattern_spans(text)) == sorted(slow)


def test_decoder_and_marginals_against_all_sequences():
    rng = np.random.default_rng(0)
    for _ in range(30):
        scores, moves = rng.normal(size=(5, 3)) * 3 + [3, 0, 0], rng.normal(size=(3, 3))
        paths = list(itertools.product(range(3), repeat=5))
        totals = np.array(
            [sum(scores[i, y] for i, y in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])) for p in paths]
        )
        assert tuple(sec.best_tags(scores, moves)) == paths[int(totals.argmax())]
        chance = np.exp(totals - totals.max())
        chance /= chance.sum()
        found, found_moves = sec.marginals(scores[None], moves)
        expected = np.zeros((5, 3))
        for p, c in zip(paths, chance):
            expected[np.arange(5), p] += c
        assert np.allclose(found[0], expected)
        assert np.isclose(found_moves[0, 1], sum(c * sum(a == 0 and b == 1 for a, b in zip(p, p[1:])) for p, c in zip(paths, chance)))


def test_tagger_finds_new_formats_in_unseen_texts(tagger):
    rng, missed, false = random.Random(5), 0, 0
    for text in _texts(200, seed=6):
        words = text.split(" ")
        false += sum(kind == "model" for _, _, kind in sec.secret_spans(text, tagger))
        secret = "".join(rng.choice("ghijkmnpqrstGHJKLMNPQRST23456789") for _ in range(30))
        at = rng.randrange(len(words))
        changed = " ".join([*words[:at], "Authorization:", "Bearer", secret, *words[at:]])
        start = changed.index(secret)
        missed += not any(a <= start and start + 30 <= b for a, b, _ in sec.secret_spans(changed, tagger))
    assert missed <= 10 and false <= 4


def test_long_texts_are_cut_between_tokens(tagger, monkeypatch):
    text = " ".join(_texts(20, seed=8))
    whole = sec.secret_spans(text, tagger)
    monkeypatch.setattr(sec, "_PIECE", 50)
    assert sec.secret_spans(text, tagger) == whole and whole


def test_query_columns_with_odd_rows(spark, scratch):
    key = "password=0123456789abcdef"
    rows = [(1, None, "x"), (2, "", "x"), (3, key, "x"), (3, key, "x"), (4, f"é {key}\nAKIA{'B7' * 8}", None), (None, "plain", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, secrets string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.document_secrets(spark, scratch)
    assert found.columns == ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]
    by_id = {r.doc_id: r for r in found.collect()}
    assert found.count() == 6
    assert by_id[1][1:4] == by_id[2][1:4] == (0, 0, 0) and by_id[1].spans == ""
    assert by_id[3].spans == "assign:0:25,hex:9:25"
    assert by_id[4][1:4] == (1, 1, 1) and by_id[4].spans == "assign:2:27,hex:11:27,access:28:48"
    import hashlib

    assert by_id[4].base_sha256 == hashlib.sha256(by_id[4].spans.encode()).hexdigest()
    assert by_id[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_documents(spark):
    assert sec.find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
