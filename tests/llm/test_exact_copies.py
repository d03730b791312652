"""Equal texts against a dictionary of all of them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from shelfwise.llm import exact_copies, queries


def normal(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_groups(rows, keep=max):
    """(key, keep_id, size, sha256) of every row, and the one that stays of each group."""
    groups = defaultdict(list)
    for key, text in rows:
        groups[normal(text)].append(key)
    out = Counter()
    for text, keys in groups.items():
        stays = keep((k for k in keys if k is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out.update((k, stays, len(keys), digest) for k in keys)
    return out, Counter(keep((k for k in keys if k is not None), default=None) for keys in groups.values())


def check(found, rows, keep=max):
    expected, stay = plain_groups(rows, keep)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == expected
    assert Counter(r.doc_id for r in found if r.kept) == stay
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        check(queries.exact_copy_groups(spark, folder).collect(), rows)


@pytest.mark.parametrize("memory", [exact_copies.TRIE_BYTES, 2000])
def test_odd_rows(spark, monkeypatch, memory):
    """Texts that begin, contain or repeat one another, in many small partitions; with little
    memory, subtrees leave the tries early."""
    draw = random.Random(7)
    texts = [None, "", "a", "A", "ab", "É", "é", "abc", "x" * 50_000, "X" * 50_000, "x" * 49_999 + "y"]
    rows = [(i, draw.choice(texts)) for i in range(400)]
    rows += [(i, "hot") for i in range(1000, 1300)] + [(None, "hot"), (None, "lost"), (None, "lost"), (5, "a"), (5, "a")]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows],
                                 "doc_id long, text string, keys string, entry int").repartition(6)
    entries = exact_copies.text_entries
    monkeypatch.setattr(exact_copies, "text_entries", lambda *given: entries(*given, memory=memory))
    check(exact_copies.exact_copies(docs, keep="largest").collect(), rows)
    check(exact_copies.exact_copies(docs).collect(), rows, min)
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_text_keys_and_choices(spark):
    docs = spark.createDataFrame([("b", "T"), ("a", "t")], "name string, text string")
    rows = exact_copies.exact_copies(docs, key="name").collect()
    assert {(r.name, r.keep_id, r.kept) for r in rows} == {("a", "a", True), ("b", "a", False)}
    with pytest.raises(ValueError):
        exact_copies.exact_copies(docs, key="name", keep="first")


def test_trie_holds_every_text():
    draw = random.Random(3)
    texts = ["".join(draw.choice("ab") for _ in range(draw.randrange(12))).encode() for _ in range(3000)]
    trie = exact_copies.RadixTrie()
    for place, text in enumerate(texts):
        trie.add(text, place)
    found = {text: places for text, places in trie.take_all()}
    assert found == {t: [i for i, other in enumerate(texts) if other == t] for t in set(texts)}
    assert not trie.held and not trie.root.below
