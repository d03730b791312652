"""Manifests against hash trees built level by level in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from shelfwise.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [None if v is None else str(v) for v in row]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and each leaf's siblings from the bottom up."""
    siblings, owners, level = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(level) > 1:
        for i, own in enumerate(owners):
            for leaf in own:
                siblings[leaf] += level[i ^ 1:(i ^ 1) + 1]
        owners = [sum(owners[i:i + 2], []) for i in range(0, len(level), 2)]
        level = [sha(*level[i:i + 2]) for i in range(0, len(level), 2)]
    return level[0], siblings


def plain_manifest(rows):
    """(doc_id, leaf, subroot, root, proof) of rows (doc_id, source, lang, n_chars, text), sorted."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf_of(row), row[0]))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([leaf for _, _, leaf, _ in sorted(groups[name])]) for name in names}
    root, tops = tree([trees[name][0] for name in names])
    return sorted((str(key), leaf, trees[name][0], root, sha(*own, *top))
                  for name, top in zip(names, tops)
                  for (_, _, leaf, key), own in zip(sorted(groups[name]), trees[name][1]))


def check(docs):
    rows = [tuple(r) for r in docs.select(*manifest.DOCUMENT_FIELDS).collect()]
    offered = manifest.row_digest(*(F.col(f) for f in manifest.DOCUMENT_FIELDS[:-1]), F.lit("changed"))
    made = manifest.build_manifest(docs, carried=offered)
    found = made.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest("witness"),
                        manifest.folded_root("leaf", "witness").alias("same"),
                        manifest.folded_root("carried", "witness").alias("other")).collect()
    assert sorted((str(r[0]), *r[1:5]) for r in found) == plain_manifest(rows)
    assert all(r.same == r.root != r.other for r in found)


def test_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        check(spark.read.parquet(f"{folder}/documents.parquet"))


def test_odd_rows(spark, monkeypatch):
    """Small blocks, so that a few rows take many rounds; null, repeated and clashing values."""
    monkeypatch.setattr(manifest, "BLOCK_BITS", 2)
    rows = [(i, "s", ("a", "b")[i % 7 == 0], i, f"text {i}", "x", 0) for i in range(150)]
    rows += [(None, None, None, None, None, None, 1), (3, "s", "ä", 1, "", "x", 1), (3, "s", "ä", 1, "", "x", 1),
             (3, "t", "ä", 1, "x" * 99_999, "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, "
                                       "tree string, place int").repartition(5)
    check(docs)
    for n in (1, 4, 5, 17):
        check(docs.where(f"lang = 'a'").orderBy("doc_id").limit(n))
    assert manifest.build_manifest(docs.limit(0)).count() == 0
