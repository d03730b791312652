"""Removed passages against looking at every string."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from shelfwise.llm import queries, repeated_passages


def plain_cut(texts, size=400):
    raw = {k: (t or "").encode() for k, t in texts.items()}
    seen = Counter(hash(b[i:i + size]) for b in raw.values() for i in range(len(b) - size + 1))
    out = {}
    for k, b in raw.items():
        end, removed, spans, kept = 0, 0, 0, []
        for i in range(len(b)):
            if i + size <= len(b) and seen[hash(b[i:i + size])] > 1:
                spans += i > end or not spans
                end = i + size
            if i < end:
                removed += 1
            else:
                kept.append(b[i])
        out[k] = (len(b), removed, spans, hashlib.sha256(bytes(kept)).hexdigest())
    return out


def cut(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
            for r in repeated_passages.without_repeats(df).collect()}


def test_made_up_repeats(spark):
    draw = random.Random(4)
    def prose(n):
        return "".join(draw.choice("abcdé  \n") for _ in range(n))
    passage = prose(900)
    texts = [None, "", "short", passage, passage, prose(300) + passage[:420] + prose(200),
             prose(90) + passage[100:499] + "#", passage[37:700] + passage[200:640], "ab" * 700, "x" * 1000,
             prose(50) + "x" * 420 + prose(9), prose(2000), passage[:380] + prose(400) + passage[380:]]
    for _ in range(30):
        i = draw.randrange(500)
        texts.append(prose(draw.randrange(300)) + passage[i:i + draw.randrange(380, 520)] + prose(draw.randrange(99)))
    texts = dict(enumerate(texts))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert cut(docs) == plain_cut(texts)
    assert cut(docs.limit(0)) == {}


def test_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in queries.repeated_passage_cuts(spark, sf001).collect()}
    assert found == plain_cut(texts)
