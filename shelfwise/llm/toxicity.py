"""Toxicity scores from boosted trees over a few dense features of the whole text.

The lexicon is learned from labelled documents: words, and beginnings of words for
languages that compound, that stand far more often in toxic ones.  Features are the
lexicon's density, its hits near second-person words, and the rates of capitals,
punctuation and disguised words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.boosting import calibrated_trees
from shelfwise.llm.shared import fold, saved

#: Bound of the sample of labelled documents, and so of the lexicon learned from it.
LABELLED_ROWS = 20_000
STEM = 7
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours du dich dir dein deine ihr euch tu te toi ton ta tes "
                          "vous votre vos ti tus usted ustedes vosotros".split())
FEATURES = ["lexicon_weight", "lexicon_rate", "lexicon_hits", "strongest", "near_second_person",
            "capitals", "exclamations", "punctuation", "disguised", "length"]
_WORDS = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"(?<![A-Za-z])[A-Za-z]+[*@$0-9]+[A-Za-z]+")


def terms(words: list[str]) -> set[str]:
    """Words, and the beginnings of longer ones marked by a hyphen."""
    return {*words, *(w[:STEM] + "-" for w in words if len(w) > STEM)}


def text_features(text: str | None, lexicon: dict[str, float]) -> list[float]:
    """The FEATURES of one text; null and empty texts have zeros."""
    if not text:
        return [0.0] * len(FEATURES)
    words = _WORDS.findall(text.lower())
    hits: list[tuple[int, float]] = []
    if not lexicon.keys().isdisjoint(terms(words)):
        for i, word in enumerate(words):
            weight = max(lexicon.get(word, 0.0), lexicon.get(word[:STEM] + "-", 0.0)
                         if len(word) > STEM else 0.0)
            if weight:
                hits.append((i, weight))
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - 5):i + 6]) for i, _ in hits)
    n, size = max(1, len(words)), len(text)
    plain = sum(map(len, words))
    return [sum(w for _, w in hits) / n, len(hits) / n, math.log1p(len(hits)),
            max((w for _, w in hits), default=0.0), near / n,
            len(re.findall(r"[A-Z]{2,}", text)) / n, text.count("!") / size,
            (size - plain - text.count(" ")) / size,
            len(_DISGUISED.findall(text)) / n if plain < size else 0.0, math.log1p(size)]


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Terms of toxic texts and their log-odds, from rows of text and label."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (Counter(), Counter())
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found[label].update(terms(_WORDS.findall((text or "").lower())))
            names = list(found[0].keys() | found[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.string()), *(pa.array([own[t] for t in names], pa.int64())
                                                 for own in found)], ["term", "clean", "toxic"])

    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    odds = (F.log((F.col("toxic") + 0.1) / (totals.get(1, 0) + 1))
            - F.log((F.col("clean") + 0.5) / (totals.get(0, 0) + 1)))
    best = (rows.select("text", F.col("label").cast("int")).mapInArrow(
                count, "term string, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where("toxic >= 4").withColumn("odds", odds).where("odds > 2"))
    return {r["term"]: r["odds"] for r in best.collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", threshold: float = 0.3) -> DataFrame:
    """One row per document: key, held_out, score and predicted.

    Documents whose key's fold (of four) is 2 are held out: their labels are never read.
    Rows without a label, and labels without a document, are no help and no harm.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    known = labels.where(F.col(label).isin(0, 1) & (fold(key, 4) != 2)).select(
        F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
    share = min(1.0, LABELLED_ROWS / max(1, known.count()))
    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= int(share * (1 << 20))
    sample = saved(docs.join(F.broadcast(known.where(spread)), "id"))
    lexicon = docs.sparkSession.sparkContext.broadcast(
        learn_lexicon(sample.where(fold("id", 4).isin(0, 1)).select("text", "label")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py(), lexicon.value) for t in batch.column("text")]
            values = np.array(rows, np.float64).reshape(-1, len(FEATURES)).T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "text"), *map(pa.array, values)],
                [*(c for c in batch.schema.names if c != "text"), *FEATURES])

    kind = docs.schema["id"].dataType.simpleString()
    columns = ", ".join(f"{name} double" for name in FEATURES)
    part = F.when(fold("id", 8) == 3, 0).otherwise(1)  # neither part taught the lexicon
    learned = calibrated_trees(
        sample.where(fold("id", 4) == 3).select("id", "label", "text").mapInArrow(
            measure, f"id {kind}, label int, {columns}").withColumn("part", part), FEATURES)
    scored = learned(docs.mapInArrow(measure, f"id {kind}, {columns}"))
    return scored.select(F.col("id").alias(key), F.coalesce(fold("id", 4) == 2, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
