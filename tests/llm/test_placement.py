"""Packing and sharding: every id and row has one place, and places fill up."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfwise.llm import packing, queries, sharding


def test_ids_equal_the_full_tokenizer(spark, sf001):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").limit(300).collect()]
    texts += ["", " ", "  two  spaces", " lead", "tail ", "a \n b\n\n c \t d", "x  y 　 z",
              "it's we'll 'tis", "<|endoftext|> plain", "\U0001F600 \U0001F600", "a\n b", "\n", "a  "]
    texts += ["a \u00a0 \u00a0 b", "\u00a0 \u00a0", "a\u00a0 b \u2003c", "a \u00a0b", "a\n \n b", "<|endoftext|>",
              "one <|endoftext|> two<|endoftext|>", "a <|endoftext| b"]
    full = Tokenizer.from_file(packing.tokenizer_file())
    encoding = packing.vocabulary(packing.rank_file(), packing.END_OF_TEXT)
    expected = full.encode_batch(texts, add_special_tokens=False)
    for text, ids, found in zip(texts, packing.token_ids(pa.array(texts), encoding), expected, strict=True):
        assert ids.tolist() == found.ids, text[:50]


def check_packed(rows, texts, size):
    full = Tokenizer.from_file(packing.tokenizer_file())
    pieces, packs = defaultdict(list), defaultdict(list)
    for row in rows:
        pieces[row.doc_id].append(row)
        packs[row.sequence_id].append((row.offset, row.length))
    for key, text in texts.items():
        ids = np.array([*full.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for row in sorted(pieces[key], key=lambda r: r.start):
            assert row.start == at and row.doc_tokens == len(ids)
            assert row.ids_crc32 == zlib.crc32(ids[at:at + row.length].tobytes())
            at += row.length
        assert at == len(ids)
    for found in packs.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= size
    return sum(r.length for r in rows) / (size * len(packs)) if packs else 1


def test_packed_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        filled = check_packed(queries.packed_sequences(spark, folder).collect(), texts, 1024)
        assert filled > 0.98
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b c " * 999)], "doc_id long, text string")
    rows = packing.pack_documents(docs, 64).collect()
    check_packed(rows, {1: None, 2: "", 3: "a b c " * 999}, 64)
    assert all(len(r.ids) == r.length for r in rows)
    assert packing.pack_documents(docs.limit(0), 64).count() == 0


def test_shards(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        rows = queries.byte_shards(spark, folder).collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts)
        by_shard, homes = defaultdict(list), defaultdict(set)
        for row in rows:
            raw = (texts[row.doc_id] or "").encode()
            assert (row.size, row.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
            by_shard[row.shard].append(row)
            homes[raw].add(row.shard)
        assert sorted(by_shard) == list(range(24))
        assert all(len(shards) == 1 for shards in homes.values())
        sizes = [sum(r.size for r in own) for own in by_shard.values()]
        largest = max(sum(r.size for r in rows if texts[r.doc_id] == t) for t in texts.values() if t)
        assert max(sizes) - min(sizes) <= 2 * largest, (sizes, largest)
        for own in by_shard.values():
            assert sorted(r.slot for r in own) == list(range(len(own)))


def test_few_rows_and_none(spark):
    docs = spark.createDataFrame([(1, None, None, "x"), (2, "", "s", None), (2, "b", "s", "x")],
                                 "doc_id long, text string, source string, lang string")
    assert sharding.shard_documents(docs).count() == 3
    assert sharding.shard_documents(docs.limit(0)).count() == 0
