"""Personal data in text: formats that can be checked, and candidates chosen by trees.

E-mail and IP addresses, card numbers and international phone numbers are found by
their formats.  Beside them, a wide net takes every run of digits with separators.
Boosted trees learn from the numbers that pass a check and those that pass none,
looking only at format and context, and add the candidates that are as sure.
Spans count code points, end exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.boosting import calibrated_trees
from shelfwise.llm.shared import fold, saved
from shelfwise.llm.spans import overlap_test

KINDS = ("email", "ip", "card", "phone", "number")
#: Bound of the sample of candidates that the trees learn from.
LEARNED_ROWS = 20_000
FEATURES = ["digits", "length", "groups", "longest", "separators", "dots", "plus", "brackets",
            "named", "joined"]
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER_RUN = re.compile(r"[0-9\x20().-]{7,}")
# Words that name a number before it, in English, German, French and Spanish.
_NAMES = re.compile(r"(tel|phone|call|fax|mobil|card|karte|carte|tarjeta|ssn|iban|konto|account)"
                    r"[^0-9]{0,12}\Z", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    """Whether every second digit from the right, doubled, completes a multiple of ten."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def email_spans(text: str) -> list[tuple[str, int, int]]:
    """Addresses, found from their at signs so that long words cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    return found


def checked_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of everything whose format can be checked, by start, then kind."""
    found = email_spans(text)
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 9 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def candidates(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple]:
    """(start, end, whether a checked span overlaps, features) of every number of some length."""
    overlaps = overlap_test(known)
    for m in _NUMBER_RUN.finditer(text):  # a number begins with a digit or bracket and ends with a digit
        start, end = m.end() - len(m[0].lstrip(" ).-")), m.start() + len(m[0].rstrip(" ().-"))
        if end - start < 7:
            continue
        value = text[start:end]
        groups = re.findall("[0-9]+", value)
        digits = sum(map(len, groups))
        if digits >= 7:
            before = text[max(0, start - 24):start]
            yield (start, end, overlaps(start, end), [
                float(x) for x in (
                    digits, len(value), len(groups), max(map(len, groups)), len(value) - digits,
                    value.count("."), before.rstrip()[-1:] == "+", "(" in value,
                    bool(_NAMES.search(before)), before[-1:].isalnum() or text[end:end + 1].isalnum())])


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       sure: float = 0.9) -> DataFrame:
    """One row per document: its key and ``spans`` (kind, start, end) in its whole text."""
    names = ["id", "spans", "found"]
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    candidate = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.bool_()),
                           ("features", pa.list_(pa.float64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, found = [], []
            for value in batch.column("scanned"):
                value = value.as_py() or ""
                own = checked_spans(value)
                spans.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in own])
                found.append([dict(zip(("start", "end", "label", "features"), c, strict=True))
                              for c in candidates(value, own)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, pa.list_(span)),
                                              pa.array(found, pa.list_(candidate))], names)

    kind = docs.schema[key].dataType.simpleString()
    rows = saved(docs.select(F.col(key).alias("id"), F.col(text).alias("scanned")).mapInArrow(
        scan, f"id {kind}, spans array<struct<kind:string,start:int,end:int>>, "
              "found array<struct<start:int,end:int,label:boolean,features:array<double>>>")
        .withColumn("row", F.monotonically_increasing_id()))
    flat = rows.select("row", F.explode("found").alias("c")).select(
        "row", "c.start", "c.end", "c.label", *(F.get("c.features", F.lit(i)).alias(name)
                                                for i, name in enumerate(FEATURES)))
    share = min(1.0, LEARNED_ROWS / max(1, flat.count()))
    place = F.concat_ws(":", "row", "start")
    learned = calibrated_trees(
        flat.where(F.pmod(F.xxhash64(place), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
        .withColumn("part", fold(place, 2)), FEATURES, depth=3)
    added = (learned(flat.where("not label")).where(F.col("score") >= sure).groupBy("row")
             .agg(F.collect_list(F.struct(F.lit("number").alias("kind"), "start", "end")).alias("more")))
    both = F.concat("spans", F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    in_order = F.transform(F.array_sort(F.transform(both, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit(list(KINDS)), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.join(added, "row", "left").select(F.col("id").alias(key), in_order.alias("spans"))
