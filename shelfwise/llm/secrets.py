"""Secrets in text: known patterns, and random strings found by token efficiency.

A language-model vocabulary spells ordinary words and identifiers with few
tokens; keys and passwords need a token for every character or two.  Strings
whose characters per token fall under a limit are therefore reported, unless
they are digests or identifiers of a known form.  Spans count code points,
end exclusive.  Null and empty texts have no spans.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.spans import overlap_test
from shelfwise.llm.text_arrays import small_slices

KINDS = ("assign", "access", "hex", "random")
SPLIT = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                   ("end", pa.int32())]))
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_HINTS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_DENSE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_DIGEST = re.compile(r"(?:[0-9a-f]+|[0-9A-F]+)\Z")
_DIGEST_SIZES = {32, 40, 56, 64, 96, 128}
_UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\Z")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])|(?=.*[a-z][A-Z])(?=.*[A-Z][A-Z]?[a-z])(?=.*[+/=])")


@lru_cache(maxsize=2)
def vocabulary(path: str, *special: str) -> tiktoken.Encoding:
    """The encoding of a ``.tiktoken`` rank file; ids of special tokens follow the ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={word: len(ranks) + i for i, word in enumerate(special)})


def secret_spans(text: str | None, encoding: tiktoken.Encoding,
                 chars_per_token: float = 2.2) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = overlap_test(found)
    for m in _DENSE.finditer(text):
        word, (start, end) = m[0], m.span()
        if known(start, end) or not _MIXED.match(word):
            continue
        if _UUID.match(word) or len(word) in _DIGEST_SIZES and _DIGEST.match(word):
            continue
        if len(word) < chars_per_token * len(encoding.encode_ordinary(word)):
            found.append(("random", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def rank_file(folder: str | None = None) -> str:
    """The default vocabulary, in ``folder`` or the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 ranks: str | None = None, chars_per_token: float = 2.2) -> DataFrame:
    """One row per document: its key and ``spans``, the secrets of its whole text."""
    ranks = ranks or rank_file()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(ranks)
        for batch in batches:
            for part in small_slices(batch, "scanned"):
                spans = [[dict(zip(("kind", "start", "end"), span, strict=True))
                          for span in secret_spans(value, encoding, chars_per_token)]
                         for value in part.column("scanned").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(spans, _SPANS_ARROW)], ["id", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("id"), F.col(text).alias("scanned"))
            .mapInArrow(scan, f"id {kind}, spans {SPANS_TYPE}").withColumnRenamed("id", key))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]",
                   ranks: str | None = None, chars_per_token: float = 2.2) -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by ``mark``."""
    ranks = ranks or rank_file()
    place = docs.columns.index(text)

    def clean(value: str | None, encoding: tiktoken.Encoding) -> str | None:
        if not value:
            return value
        out, at = [], 0
        for _, start, end in secret_spans(value, encoding, chars_per_token):
            if start >= at:
                out += [value[at:start], mark]
            at = max(at, end)
        return "".join([*out, value[at:]])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(ranks)
        for batch in batches:
            kind = batch.schema.field(place).type
            values = [clean(value, encoding) for value in batch.column(place).to_pylist()]
            columns = list(batch.columns)
            columns[place] = pa.array(values, kind)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(scan, docs.schema)
