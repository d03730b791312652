"""The language model: exact unigram scores, a proper distribution, and a gain on held-out texts."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np

from shelfwise.llm import language_model, queries


def test_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 3000)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    words = {k: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t)), None]
             for k, t in texts.items()}
    held = {k for k in texts if zlib.crc32(str(k).encode()) % 10 == 0}
    counts = Counter(w for k, own in words.items() if k not in held for w in own)
    n, v = sum(counts.values()), len(counts)
    rows = queries.language_model_scores(spark, sf001).collect()
    assert len(rows) == len(texts)
    for row in rows:
        own = words[row.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in own)
        assert (row.held_out, row.train_tokens, row.n_tokens) == (row.doc_id in held, n, len(own))
        assert row.n_known == sum(w in counts for w in own)
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
    gain = sum(r.score - r.base_score for r in rows if r.held_out)
    assert gain > 0.05 * sum(r.n_tokens for r in rows if r.held_out)


def test_exchange_finds_word_groups():
    rng = np.random.default_rng(1)
    group = rng.integers(0, 3, 40)
    pairs = np.where(group[:, None] == group[None, :], 50.0, 1.0)
    home = language_model.exchange(np.pad(pairs, (0, 1), constant_values=1.0), 4)
    assert len({(g, h) for g, h in zip(group, home)}) == 3


def test_less_frequent_words_are_classed_by_their_neighbours(spark, monkeypatch):
    # Made-up words: those of two groups take turns, and all have one ending.
    rng = np.random.default_rng(2)
    texts = [" ".join(f"{'ab'[i % 2]}{rng.integers(1000)}same" for i in range(60)) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for held in (300_000, 400):
        monkeypatch.setattr(language_model, "HEAD_WORDS", held)
        rows = language_model.score_texts(docs).where("held_out").collect()
        assert sum(r.score - r.base_score for r in rows) > 0.15 * sum(r.n_tokens for r in rows)


def test_rare_words_share_a_row(spark):
    # Made-up words: one is met often, one only in the head, and the rest once each.
    texts = [f"often known w{i}x often" for i in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    counts = language_model.count_words(docs)
    often = language_model.often_met(counts)
    assert np.unpackbits(often).sum() == 3  # with the end
    head = np.sort(counts.where("n = 50").toArrow().column("word").to_numpy().view(np.uint64))
    context = spark.sparkContext
    rows = language_model.neighbour_classes(
        docs, context.broadcast((head, np.array([3, 4]), np.append(np.full(256, 5), 31))), context.broadcast(often)
    ).collect()
    assert len(rows) == 4 and sum(r.word is None for r in rows) == 1
    assert sum(sum(r.times) for r in rows) == 2 * 50 * 5
    assert {r.home: sum(r.times) for r in rows if r.word is None} == {5: 100}


def test_odd_tables(spark, odd):
    assert queries.language_model_scores(spark, odd).count() > 900
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [r.n_tokens for r in language_model.score_texts(docs).collect()] == [1, 1]
    assert language_model.score_texts(docs.limit(0)).count() == 0
