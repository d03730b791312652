"""Tries of conversations against one built turn by turn in plain Python.

The turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from shelfwise.llm import conversation_trie
from shelfwise.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(talks):
    """Rows of the trie of {conv: [(role, text), ...]}."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(conv)
        ends[tuple(talk)].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs), children[node],
                   leaves[node], saved[node],
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, convs in members.items())


def check(spark, talks, convs=None):
    rows = [(conv, turn, role or None, text or None) for conv, talk in talks.items()
            for turn, (role, text) in enumerate(talk)]
    random.Random(1).shuffle(rows)
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), convs)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                             "saved_tokens", "ends_sha256"]
    assert sorted(tuple(-1 if v is None else v for v in r) for r in found.collect()) == plain_trie(talks)


@pytest.mark.parametrize("band, chunk", [(16, 4096), (2, 3)])
def test_made_up_talks(spark, monkeypatch, band, chunk):
    """Short and long talks, with bands and chunks small enough for several levels of them."""
    monkeypatch.setattr(conversation_trie, "BAND", band)
    monkeypatch.setattr(conversation_trie, "IDS_PER_CHUNK", chunk)
    draw = random.Random(5)
    talks = {conv: [(draw.choice(["user", ""]), draw.choice(["hi", "hé", ""])) for _ in range(draw.randrange(1, 6))]
             for conv in range(-3, 120)}
    long = [("user", f"say {i}") for i in range(40)]
    talks |= {200: long, 201: long, 202: long[:33] + [("bot", "stop")], 203: long[:17], 204: [("user", "hi")] * 35}
    talks |= {conv: [("user", "same"), ("bot", "same")] for conv in range(300, 330)}
    check(spark, talks)
    talks |= {500: [], 501: []}
    check(spark, talks, spark.createDataFrame([(500,), (501,), (501,), (200,), (None,)], "conv_id long"))


def test_order_and_empty_tables(spark):
    """Null turns come first; rows that say the same twice are two turns."""
    rows = [(1, 2, "user", "b"), (1, None, "user", "a"), (2, 5, "user", "a"), (2, 6, "user", "b"),
            (3, 1, "user", "a"), (3, 1, "user", "a"), (None, 1, "user", "lost")]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.conv_id, r.depth, r.n_convs) for r in found} == {(1, 0, 3), (1, 1, 3), (1, 2, 2), (3, 2, 1)}
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(empty).count() == 0
    only = prefix_trie(empty, spark.createDataFrame([(7,), (10,)], "conv_id long")).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in only] == [(7, 0, 2, 1)]
