"""Prefix trie against one built node by node, on made-up chats."""

import hashlib
import random
from collections import defaultdict

import pytest

from featurelab.llm.prefix_trie import numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, node long"


def _brute(conversations):
    """The result rows for ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * (len(node[-1][1]) if node else 0)
    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node)).encode()
        parent = members[node[:-1]][0] if node else None
        rows.add(
            (convs[0], len(node), parent, len(convs), children[node], leaves[node], saved[node], hashlib.sha256(ends).hexdigest())
        )
    return rows


def _run(spark, conversations, rows=None):
    if rows is None:
        rows = [(c, i, *t, "clash", 1) for c, turns in conversations.items() for i, t in enumerate(turns)]
    turns = numbered_turns(spark.createDataFrame(rows, SCHEMA))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turns, ids).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("seed", [0, 1])
def test_random_conversations(spark, seed):
    rng = random.Random(seed)
    conversations = {}
    for _ in range(60):
        # A few different turns, so that many conversations share long beginnings.
        length = rng.choice([0, 1, 2, 3, 5, 8, 13])
        conversations[rng.randrange(-20_000, 20_000)] = [
            (rng.choice(["user", "user", "user", ""]), rng.choice(["", "hi", "hi", "hi", "\U0001f600 ok"])) for _ in range(length)
        ]
    assert _run(spark, conversations) == _brute(conversations)


def test_copies_and_one_long_conversation(spark):
    conversations = {c: [("user", "same")] * 3 for c in range(5000, 5300)}
    conversations[7] = [("user", "same")] * 70
    assert _run(spark, conversations) == _brute(conversations)


def test_nulls_ties_and_repeated_rows(spark):
    rows = [
        (1, None, None, "b", "x", 0), (1, 0, "user", None, "x", 0), (1, 0, "user", None, "x", 0), (1, 0, "user", "a", "x", 0),
        (2, 5, "", "b", "x", 0), (2, 9, "user", "", "x", 0), (None, 0, "user", "lost", "x", 0),
    ]
    conversations = {1: [("", "b"), ("user", ""), ("user", ""), ("user", "a")], 2: [("", "b"), ("user", "")]}
    assert _run(spark, conversations, rows) == _brute(conversations)


def test_no_conversations_and_no_turns(spark):
    assert _run(spark, {}) == set()
    assert _run(spark, {4: [], 9: []}) == _brute({4: [], 9: []})
