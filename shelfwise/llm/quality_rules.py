"""Quality filtering by a learned decision list over text statistics.

Statistics are counted inside each row with SQL array functions, so words are
never shuffled.  Sequential covering then learns ordered rules from labelled
rows: each rule grows by the threshold that best separates low quality, is pruned
on rows kept apart, and takes the rows it covers out of the learning set.  The
rules become Spark conditions that people can read.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import fold, saved

SPACES = r"[\x20\x09-\x0D]+"
#: Bound of the sample of labelled documents that rules are learned from.
LABELLED_ROWS = 20_000
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FEATURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capital_runs_per_word": "n_capital_runs / greatest(n_words, 1)",
    "mark_runs_per_word": "n_mark_runs / greatest(n_words, 1)",
}


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``counts``, a struct of the text's statistics; null texts count as empty.

    n_repeat_words counts words inside three-word runs that stand twice or more in the text.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, SPACES), "")
    lines = F.filter(F.split(body, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    first = docs.withColumn("_words", words).withColumn("_lines", lines)
    runs = F.transform("_words", lambda word, i: F.struct(
        F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("run"),
        i.alias("at")))
    second = first.withColumn("_runs", F.array_sort(F.slice(
        runs, 1, F.greatest(F.size("_words") - 2, F.lit(0)))))
    pairs = F.zip_with("_runs", F.slice("_runs", 2, F.greatest(F.size("_runs"), F.lit(1))),
                       lambda a, b: F.when(a["run"] == b["run"], F.array(
                           a["at"], a["at"] + 1, a["at"] + 2, b["at"], b["at"] + 1, b["at"] + 2)))
    repeated = F.size(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    counts = F.struct(*(value.cast("long").alias(name) for name, value in {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count(body, F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated,
        "n_lines": F.size("_lines"),
        "n_capital_runs": F.regexp_count(body, F.lit(r"\p{Lu}{2,}")),
        "n_mark_runs": F.regexp_count(body, F.lit(r"[!?]{2,}")),
    }.items()))
    return second.withColumn("counts", counts).drop("_words", "_lines", "_runs")


def fails_basics(counts: str = "counts") -> Column:
    """Too short, or mostly repeated."""
    n = F.col(f"{counts}.n_words")
    return (n < 50) | (100 * F.col(f"{counts}.n_repeat_words") > 50 * n)


def features(df: DataFrame, counts: str = "counts") -> DataFrame:
    """Replace the struct of counts by the features that rules may use."""
    return df.select(*(c for c in df.columns if c != counts), F.col(f"{counts}.*")).withColumns(
        {name: F.expr(text).cast("double") for name, text in FEATURES.items()})


def learn_rules(labelled: DataFrame, bad: str, key: str, steps: int = 16, rules: int = 8,
                depth: int = 3, purity: float = 0.9, least: int = 5
                ) -> list[list[tuple[str, str, float]]]:
    """Ordered rules, each a list of (feature, '>' or '<=', threshold), that find ``bad`` rows.

    ``labelled`` has the features, a boolean ``bad`` and a key; rows with null labels are
    left out.  Thresholds are the features' quantiles.  A quarter of the rows prunes.
    Rules below ``purity`` there or covering under ``least`` bad rows end the search.
    Without labels there are no rules.
    """
    names = list(FEATURES)
    labelled = labelled.where(F.col(bad).isNotNull())
    marks = [i / steps for i in range(steps + 1)]
    cuts = labelled.groupBy(F.col(bad)).agg(
        *(F.percentile_approx(n, marks, 10_000).alias(n) for n in names)).collect()
    cuts = {n: sorted({value for row in cuts for value in row[n] or []}) for n in names}
    if not any(cuts.values()):
        return []
    bins = F.array(*(thresholds_under(n, cuts[n]) for n in names))
    rows = saved(labelled.select(F.col(bad).cast("int").alias("bad"), bins.alias("bins"),
                                 (F.coalesce(fold(key, 4), F.lit(0)) == 3).alias("prunes")))
    found: list[list[tuple[int, str, int]]] = []
    left = rows
    while len(found) < rules:
        rule: list[tuple[int, str, int]] = []
        covered = left.where(~F.col("prunes"))
        while len(rule) < depth:
            cells = (covered.select("bad", F.posexplode("bins").alias("feature", "bin"))
                     .groupBy("feature", "bin")
                     .agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect())
            step = best_step([tuple(row) for row in cells], least)
            if step is None:
                break
            rule.append(step)
            covered = covered.where(condition([step]))
        tried = [rule[:n] for n in range(1, len(rule) + 1)]
        if not tried:
            break
        held = left.where("prunes").agg(*(f for i, r in enumerate(tried) for f in (
            F.sum(F.when(condition(r), F.col("bad"))).alias(f"bad_{i}"),
            F.sum(F.when(condition(r), 1 - F.col("bad"))).alias(f"good_{i}")))).first()
        scored = [((held[f"bad_{i}"] or 0), (held[f"good_{i}"] or 0)) for i in range(len(tried))]
        pure = [i for i, (b, g) in enumerate(scored) if b and b >= purity * (b + g)]
        if not pure:
            break
        rule = tried[max(pure, key=lambda i: (scored[i][0] - scored[i][1] / (1 - purity), -i))]
        found.append(rule)
        left = left.where(~condition(rule))
    return [[(names[f], sign, cuts[names[f]][t]) for f, sign, t in rule] for rule in found]


def thresholds_under(name: str, cuts: list[float]) -> Column:
    """How many of the thresholds are below the value."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col(name)))


def condition(rule: list[tuple[int, str, int]]) -> Column:
    """A rule over binned rows: threshold t is passed when the bin is above t."""
    return reduce(lambda a, b: a & b, (
        F.get("bins", F.lit(f)) > t if sign == ">" else F.get("bins", F.lit(f)) <= t
        for f, sign, t in rule))


def best_step(cells: list[tuple[int, int, int, int]], least: int) -> tuple[int, str, int] | None:
    """The threshold with the highest gain in bad rows' share, or none that gains.

    ``cells`` has (feature, bin, bad, good) counts."""
    best, choice = 0.0, None
    by_feature: dict[int, dict[int, tuple[int, int]]] = {}
    for feature, place, bad, good in cells:
        by_feature.setdefault(feature, {})[place] = (bad, good)
    for feature, counts in sorted(by_feature.items()):
        all_bad, all_good = (sum(c[i] for c in counts.values()) for i in (0, 1))
        if not all_bad or not all_good:
            return None
        base = math.log2(all_bad / (all_bad + all_good))
        low_bad = low_good = 0
        for place in sorted(counts):
            low_bad, low_good = low_bad + counts[place][0], low_good + counts[place][1]
            for sign, bad, good in (("<=", low_bad, low_good),
                                    (">", all_bad - low_bad, all_good - low_good)):
                gain = bad * (math.log2(bad / (bad + good + 1)) - base) if bad >= least else 0.0
                if gain > best + 1e-9:
                    best, choice = gain, (feature, sign, place)
    return choice


def rejected_by(rules: list[list[tuple[str, str, float]]]) -> Column:
    """The number of the first rule that a row of features meets, from 1; null if none."""
    verdict = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        met = reduce(lambda a, b: a & b, (
            F.col(name) > value if sign == ">" else F.col(name) <= value
            for name, sign, value in rules[number - 1]))
        verdict = F.when(met, number).otherwise(verdict)
    return verdict


def judged(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> DataFrame:
    """``_row`` (a struct of all the row's columns), the counts, base_failed, rule and kept.

    Rules are learned from at most about LABELLED_ROWS documents, so all others are read once.
    """
    known = (labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("_id"))
             .agg((F.min(label) == 0).alias("_bad")))
    share = LABELLED_ROWS / max(1, known.count())
    sample = known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < share * (1 << 20))
    labelled = docs.select(F.col(key).alias("_id"), F.col(text).alias("_text")).join(
        F.broadcast(sample), "_id")
    rules = learn_rules(features(saved(with_text_counts(labelled, "_text").drop("_text"))),
                        "_bad", "_id")
    rows = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"))
    counted = with_text_counts(rows, "_text").drop("_text")
    return (features(counted.withColumn("base_failed", fails_basics()))
            .withColumn("rule", rejected_by(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality") -> DataFrame:
    """One row per document: key, the counts, base_failed, rule and kept.

    ``labels`` has the key and a 0/1 quality for some documents; a null key has no label, and
    of several labels the lowest counts.
    """
    return judged(docs, labels, key, text, label).select(
        F.col("_row")[key].alias(key), *COUNTS, "base_failed", "kept", "rule")


def good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "quality") -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns.

    Every row is judged by its own text, so null and repeated keys make no difference.
    """
    # inline drops null arrays; a filter would be pushed down and count each text once per use
    return judged(docs, labels, key, text, label).select(
        F.inline(F.when(F.col("kept"), F.array("_row"))))
