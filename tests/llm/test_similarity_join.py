"""The similarity join against comparing all pairs."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest

from shelfwise.llm import queries
from shelfwise.llm.graphs import components
from shelfwise.llm.shared import saved, saved_table


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(texts):
    sets = {k: shingles(t) for k, t in texts.items()}
    home = {k: k for k in texts}

    def find(k):
        while home[k] != k:
            k = home[k]
        return k

    by_shingle = {}
    for k, own in sets.items():
        for s in own:
            by_shingle.setdefault(s, []).append(k)
    near = {(a, b) for group in by_shingle.values() for a in group for b in group if a < b}
    for a, b in near:
        both = len(sets[a] & sets[b])
        if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            a, b = sorted((find(a), find(b)))
            home[b] = a
    return {k: (len(sets[k]), find(k)) for k in texts}


def made_up_texts():
    """Near copies at all distances around the limit, of all sizes, and odd texts."""
    draw = random.Random(3)
    texts = [None, "", "  \n", "One", "one", "one two three", "a b c d e", "a b c d e f"]
    for size in (6, 9, 14, 30, 80, 300):
        for _ in range(6):
            base = [f"w{draw.randrange(5000)}" for _ in range(size)]
            for _ in range(12):
                copy = list(base)
                for _ in range(draw.randrange(1 + size // 20 + 1)):
                    copy[draw.randrange(len(copy))] = f"x{draw.randrange(5000)}"
                del copy[:draw.randrange(1 + size // 8)]
                texts.append(" ".join(copy))
    return dict(enumerate(texts))


def test_stored_steps_leave_no_shuffle_files(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = blocks.getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    before = shuffle_files()
    for store in (saved, saved_table):
        store(spark.range(1000).repartition(4, "id"))
    for _ in range(50):  # files are removed in the background
        if not (left := shuffle_files() - before):
            break
        time.sleep(0.1)
    assert not left


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (100, 100)],
                                  "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}
