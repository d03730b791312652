"""Packing tokenised documents into fixed-size training sequences.

Documents are cut at the sequence size; full pieces are sequences of their own.
The remainders are packed shortest-pack-first over their length histogram:
lengths are placed longest first into the packs that are shortest so far, as
counts of packing patterns, never document by document.  A document then
finds its place from its rank among the remainders of its length.  The histogram
has one count per length and the patterns are bounded by it, whatever the number
of documents.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from shelfwise.llm.secrets import rank_file, vocabulary
from shelfwise.llm.shared import saved, saved_table
from shelfwise.llm.text_arrays import EXACT, hash_spans, small_slices, text_bytes

ONE_SPACE = np.arange(256) == 32
END_OF_TEXT = "<|endoftext|>"
_WHITE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: Texts in which a space may belong to more than the word after it, or a special token stands.
_UNEVEN = rf"\A | \z| {_WHITE}|{_WHITE} |<\|endoftext\|>"


@lru_cache(maxsize=2)
def begins_with_space(encoding: tiktoken.Encoding) -> np.ndarray:
    """For every id, whether its bytes begin with a space."""
    return np.array([encoding.decode_bytes([i])[:1] == b" "
                     for i in range(encoding.max_token_value + 1)])


def token_ids(texts: pa.Array, encoding: tiktoken.Encoding) -> Iterator[np.ndarray]:
    """The ids of whole texts, as the full tokenizer gives them.

    A space between characters that are not white space always begins a new piece of text
    for the encoding, so every distinct word with its space is encoded once for all texts.
    Texts with a space beside other white space or at an end, or with a special token, are
    encoded whole.
    """
    raw, at = text_bytes(texts)
    hashes, firsts, begins, ends = hash_spans(raw, at, ONE_SPACE, EXACT)
    uneven = pc.match_substring_regex(texts.fill_null(""), _UNEVEN).to_numpy(zero_copy_only=False)
    sizes = np.diff(firsts)
    plain = ~uneven & (sizes > 0)
    among = np.repeat(plain, sizes)
    hashes, begins, ends = hashes[among], begins[among], ends[among]
    firsts = np.append(0, np.cumsum(sizes * plain))
    opening = firsts[:-1][plain]
    hashes[opening] ^= np.uint64(0x5851F42D4C957F2D)  # a text's first word has no space
    _, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
    unspaced = np.isin(sample, opening)
    memory = raw.tobytes()
    spelled = list(map(memory.__getitem__, map(slice, begins[sample].tolist(),
                                               ends[sample].tolist())))
    later = np.flatnonzero(~unspaced)
    joined = b" ".join([b"", *(spelled[i] for i in later.tolist())]).decode()
    ids = np.array(encoding.encode_ordinary(joined), np.uint32)
    starts = np.flatnonzero(begins_with_space(encoding)[ids])
    if len(starts) != len(later):
        raise ValueError("the vocabulary joins words across a space")
    alone = [encoding.encode_ordinary(spelled[i].decode()) for i in np.flatnonzero(unspaced).tolist()]
    length, place = np.zeros(len(sample), np.int32), np.zeros(len(sample), np.int32)
    length[later], place[later] = np.diff(np.append(starts, len(ids))), starts
    length[unspaced] = [len(own) for own in alone]
    place[unspaced] = len(ids) + np.cumsum(length[unspaced]) - length[unspaced]
    ids = np.concatenate([ids, *(np.array(own, np.uint32) for own in alone)])
    sizes = length[word]
    ends_at = np.cumsum(sizes, dtype=np.int64)
    flat = ids[np.repeat((place[word] - (ends_at - sizes)).astype(np.int32), sizes)
               + np.arange(sizes.sum(), dtype=np.int32)]
    ends_at = np.append(0, ends_at)
    for i, whole in enumerate(~plain):
        if whole:
            text = memory[at[i]:at[i + 1]].decode()
            yield np.array(encoding.encode(text, allowed_special="all"), np.uint32)
        else:
            yield flat[ends_at[firsts[i]]:ends_at[firsts[i + 1]]]


def token_pieces(docs: DataFrame, size: int = 1024, end_id: int = 0, key: str = "doc_id",
                 text: str = "text", ranks: str | None = None, with_ids: bool = False) -> DataFrame:
    """Cut every document's ids, and ``end_id`` after them, into pieces of at most ``size``.

    Returns key, start, length, ids_crc32 (of little-endian unsigned 32-bit ids),
    doc_tokens, the task ``part`` and the piece's ``place`` among that task's pieces
    of its length, and the ``ids`` if asked.  Null and empty texts are ``end_id`` alone.
    """
    ranks = ranks or rank_file()
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "part", "place"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(ranks, END_OF_TEXT)
        part, places = TaskContext.get().partitionId(), [0] * (size + 1)
        for whole in batches:
            for batch in small_slices(whole, "packed", 8 << 20):
                rows: list[tuple] = []
                tokens: list[np.ndarray] = []
                for row, ids in enumerate(token_ids(batch.column("packed"), encoding)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), size):
                        piece = ids[start:start + size]
                        rows.append((row, start, len(piece), zlib.crc32(piece), len(ids), part,
                                     places[len(piece)]))
                        places[len(piece)] += 1
                        if with_ids:
                            tokens.append(piece.astype(np.int32))
                owner, *numbers = np.array(rows, np.int64).T
                columns = [batch.column("id").take(pa.array(owner)), *map(pa.array, numbers)]
                if with_ids:
                    columns.append(pa.array(tokens, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names + ["ids"] * with_ids)

    kind = docs.schema[key].dataType.simpleString()
    schema = (f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
              "part long, place long" + ", ids array<int>" * with_ids)
    return (docs.select(F.col(key).alias("id"), F.col(text).alias("packed"))
            .mapInArrow(cut, schema).withColumnRenamed("id", key))


def packing_patterns(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, times) of packs that hold every length as often as ``counts`` says.

    Shortest-pack-first: going from the longest length down, each is added to the
    open packs with the most room left, as many at once as there are; what fits in none
    opens new packs.
    """
    open_packs: list[dict[tuple[int, ...], int]] = [{} for _ in range(size + 1)]  # by room left
    for length in sorted(counts, reverse=True):
        left, room = counts[length], size
        while left and room >= length:
            if not open_packs[room]:
                room -= 1
                continue
            pack, times = open_packs[room].popitem()
            used = min(times, left)
            if times > used:
                open_packs[room][pack] = times - used
            grown, rest = (*pack, length), open_packs[room - length]
            rest[grown] = rest.get(grown, 0) + used
            left -= used
        while left:  # a new pack takes as many of this length as fit
            fit = min(left, size // length)
            times = left // fit
            pack, rest = (length,) * fit, open_packs[size - length * fit]
            rest[pack] = rest.get(pack, 0) + times
            left -= fit * times
    return [item for packs in open_packs for item in packs.items()]


def pack(pieces: DataFrame, size: int = 1024) -> DataFrame:
    """Add sequence_id and offset to ``token_pieces`` rows that are already stored.

    Ranks within a length come from per-task counts, so no length is sorted in one task.
    """
    spark = pieces.sparkSession
    before = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    counted = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # stored, so that its size is known: while it is small, the pieces and their ids stay where they are
    skipped = saved_table(counted.select("length", "part",
                                         F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")))
    counts = {row["length"]: row["n"]
              for row in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, first, taken = [], 0, dict.fromkeys(counts, 0)
    for lengths, times in packing_patterns(counts, size):
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], taken[length] + times, first, offset))
            taken[length] += times
            offset += length
        first += times
    # one row per length: the ranks at which its slots begin, and where they lead
    by_length: dict[int, list] = {}
    for length, low, _, sequence, offset in slots:
        by_length.setdefault(length, []).append((low, sequence, offset))
    rows = [(length, sorted(found)) for length, found in by_length.items()]
    places = spark.createDataFrame(
        rows, "length long, slots array<struct<low:long,sequence:long,offset:long>>")
    ranked = (pieces.join(skipped, ["length", "part"])
              .withColumn("rank", F.col("earlier") + F.col("place"))
              .join(F.broadcast(places), "length"))
    slot = F.element_at(F.filter("slots", lambda s: s["low"] <= F.col("rank")), -1)
    return (ranked.withColumn("slot", slot)
            .withColumn("sequence_id", F.col("slot.sequence") + F.col("rank") - F.col("slot.low"))
            .withColumn("offset", F.col("slot.offset"))
            .drop("slots", "slot", "rank", "earlier", "part", "place"))


def pack_documents(docs: DataFrame, size: int = 1024, key: str = "doc_id", text: str = "text",
                   with_ids: bool = True) -> DataFrame:
    """Tokenise, cut and pack documents; one row per piece, with its ids if asked."""
    pieces = token_pieces(docs, size, key=key, text=text, with_ids=with_ids)
    return pack(saved_table(pieces) if with_ids else saved(pieces), size)


def tokenizer_file(folder: str | None = None) -> str:
    """The full tokenizer whose ids these are, in ``folder`` or the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
