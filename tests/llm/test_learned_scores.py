"""Toxicity on held-out rows, and personal data against the plain patterns."""

from __future__ import annotations

import hashlib
import re
import zlib

from shelfwise.llm import personal_data, queries, toxicity


def test_held_out_toxicity(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    known = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.toxicity_scores(spark, folder).collect()
    assert len(rows) == 10_000
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held = [(row.predicted, known[row.doc_id]) for row in rows if row.held_out and row.doc_id in known]
    caught = sum(p and y for p, y in held)
    assert caught >= 0.9 * sum(y for _, y in held) and caught >= 0.9 * sum(p for p, _ in held)


def test_toxicity_of_odd_rows(spark, odd):
    # Made-up rows: null and empty texts, labels without documents, no labels at all.
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.1), (3, "fine words", 0.2)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(3, 0), (9, 1), (2, None)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, labels).count() == 3
    assert toxicity.score_toxicity(docs.limit(0), labels.limit(0)).count() == 0
    assert queries.toxicity_scores(spark, odd).count() > 900


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) < 256 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15)}
    found = [(m.start(), i, kind, m.end()) for i, (kind, (p, good)) in enumerate(tests.items())
             for m in re.finditer(p, text or "") if good(m[0], re.sub("[^0-9]", "", m[0]))]
    return ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(found))


def test_personal_data(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    # Made-up addresses and numbers.
    odd = [None, "", "a@b@c.de x@y", "é me.x@mail.example.com, +1 (555) 010-9999", "1.2.3.4.5.6.7.8 256.1.1.1",
           "4111 1111-1111 1111 and 4111111111111112", "0" * 5000, "@@ @a.b x@a..b a@b.c@d.e"]
    docs = spark.createDataFrame([*enumerate(odd, 10_000), *texts.items()], "doc_id long, text string")
    texts |= dict(enumerate(odd, 10_000))
    rows = queries.span_digests(personal_data.find_personal_data(docs),
                                ("email", "ip", "card", "phone")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        plain = plain_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(plain.encode()).hexdigest(), plain
        assert row.n_card == plain.count("card:") and set(plain.split(",")) - {""} <= set(row.spans.split(","))
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0
