"""Benchmark passages in documents, found by SimHash windows and verified exactly.

Wherever a document shares a five-word shingle with a benchmark item, a window of
the item's size is laid over it (elsewhere the similarity is zero).  An item's commonest
shingles lay no windows as long as they weigh less together than the limit asks for: no
window can reach it by them alone, and a phrase in every item would pair them all.  The window's
64-bit SimHash over its words is looked up among the items' fingerprints: these are
indexed by four blocks of 16 bits, and since two fingerprints within ``RADIUS`` bits
must agree in one block up to a quarter of that, trying those few changes of each
block finds all of them.  Candidates are kept if their weighted shingle similarity
reaches the limit; an item's shingle weighs less the more items of the whole benchmark
have it, and one that is not the item's weighs fully.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import saved_table
from shelfwise.llm.text_arrays import SHINGLE, shingle_hashes, small_slices, word_hashes

RADIUS = 15
BLOCKS = 4
#: Benchmark text that is indexed at once; a larger benchmark takes several passes.
BENCHMARK_BYTES = 16 << 20
_SIEVE = np.uint64((1 << 22) - 1)
_MASKS = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1)
                   for bits in combinations(range(16), n)], np.uint16)


def fingerprint(words: np.ndarray) -> np.uint64:
    """The SimHash of word hashes: each bit is the majority among the words."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(0, dtype=np.int64) > len(words)).view(np.uint64)[0]


def weights(shingles: np.ndarray, common: np.ndarray, items: np.ndarray) -> np.ndarray:
    """One over the number of items that have each shingle."""
    if not len(common):
        return np.ones(len(shingles))
    place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
    return 1 / np.where(common[place] == shingles, items[place], 1)


def seeds(shingles: np.ndarray, counts: np.ndarray, weight: np.ndarray, least: float) -> np.ndarray:
    """An item's shingles without its commonest, which alone stay below the limit."""
    order = np.argsort(weight, kind="stable")
    total = np.cumsum((counts * weight)[order])
    return shingles[order[(total >= 0.99 * least * total[-1:]) | (weight[order] == 1)]]


class ItemIndex:
    """Fingerprints and weighted shingles of benchmark items of at least five words.

    ``common`` holds the shingles that several items of the benchmark have, ascending, and
    the number of these items.  Only windows of similarity ``least`` or more are found.
    """

    def __init__(self, keys: list, texts: list[str | None], common: tuple[np.ndarray, np.ndarray],
                 least: float) -> None:
        self.least = least
        words, at = word_hashes(pa.array(texts, pa.string()))
        all_items = [(key, words[at[i]:at[i + 1]]) for i, key in enumerate(keys)]
        self.items = [(key, own) for key, own in all_items if len(own) >= SHINGLE]
        self.keys = [key for key, _ in self.items]
        self.sizes = np.array([len(own) for _, own in self.items], np.int64)
        shingles = [shingle_hashes(own) for _, own in self.items] or [np.zeros(0, np.uint64)]
        self.counts = [np.unique(s, return_counts=True) for s in shingles]
        self.weights = [weights(found, *common) for found, _ in self.counts]
        laid = [np.isin(own, seeds(*count, weight, least)) for own, count, weight in
                zip(shingles, self.counts, self.weights, strict=False)] or [np.zeros(0, bool)]
        flat = np.concatenate([own[lays] for own, lays in zip(shingles, laid, strict=True)])
        order = np.argsort(flat, kind="stable")
        self.seeds = flat[order]
        self.seed_item = np.repeat(np.arange(len(laid)), [lays.sum() for lays in laid])[order]
        self.seed_place = np.concatenate([np.flatnonzero(lays) for lays in laid])[order]
        self.sieve = np.zeros(int(_SIEVE) + 1, bool)
        self.sieve[(self.seeds & _SIEVE).astype(np.int64)] = True
        self.prints = np.array([fingerprint(own) for _, own in self.items], np.uint64)
        self.blocks = []
        for part in self.prints.view(np.uint16).reshape(-1, BLOCKS).T:
            by_value: dict[int, list[int]] = {}
            for item, value in enumerate(part.tolist()):
                by_value.setdefault(value, []).append(item)
            taken = np.zeros(1 << 16, bool)
            taken[list(by_value)] = True
            self.blocks.append((by_value, taken))

    def near(self, print_: np.uint64) -> set[int]:
        """All items whose fingerprint is within RADIUS bits."""
        found: set[int] = set()
        for value, (by_value, taken) in zip(np.array([print_]).view(np.uint16), self.blocks,
                                            strict=True):
            tried = value ^ _MASKS
            for hit in tried[taken[tried]].tolist():
                found.update(by_value[hit])
        return {i for i in found if int(self.prints[i] ^ print_).bit_count() <= RADIUS}

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item's and a window's shingles, with counts."""
        ours, n_ours = self.counts[item]
        theirs, n_theirs = np.unique(shingle_hashes(window), return_counts=True)
        both = np.union1d(ours, theirs)
        a, b = np.zeros(len(both)), np.zeros(len(both))
        a[np.searchsorted(both, ours)] = n_ours
        b[np.searchsorted(both, theirs)] = n_theirs
        weight = np.ones(len(both))
        weight[np.searchsorted(both, ours)] = self.weights[item]
        return float((np.minimum(a, b) * weight).sum() / (np.maximum(a, b) * weight).sum())

    def leaks(self, texts: pa.Array) -> list[tuple[int, object, int, int, float]]:
        """(row, item key, first word, end word, similarity), the best window per row and item."""
        words, at = word_hashes(texts)
        if len(words) < SHINGLE or not self.items:
            return []
        shingles = shingle_hashes(words)
        hits = np.flatnonzero(self.sieve[(shingles & _SIEVE).astype(np.int64)])
        low, high = (np.searchsorted(self.seeds, shingles[hits], side) for side in ("left", "right"))
        rows = np.searchsorted(at, hits, "right") - 1
        inside = (high > low) & (hits + SHINGLE <= at[rows + 1])
        hits, low, high, rows = hits[inside], low[inside], high[inside], rows[inside]
        repeat = high - low
        seed = np.repeat(low, repeat) + np.arange(repeat.sum()) - np.repeat(
            np.cumsum(repeat) - repeat, repeat)
        row = np.repeat(rows, repeat)
        start = np.maximum(np.repeat(hits, repeat) - self.seed_place[seed], at[row])
        end = np.minimum(start + self.sizes[self.seed_item[seed]], at[row + 1])
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for r, s, e in np.unique(np.stack([row, start, end], 1), axis=0).tolist():
            window = words[s:e]
            for item in self.near(fingerprint(window)):
                score = self.similarity(item, window)
                if score >= self.least and score > best.get((r, item), (0.0,))[0]:
                    best[r, item] = (score, s - int(at[r]), e - int(at[r]))
        return [(r, self.keys[item], s, e, score) for (r, item), (score, s, e) in best.items()]


def common_shingles(items: DataFrame) -> DataFrame:
    """The shingles that several items have: ``shingle``, number of ``items``, their ``shares``."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, at = word_hashes(batch.column("t"))
            for share, low, high in zip(batch.column("share").to_pylist(), at, at[1:], strict=False):
                if high - low >= SHINGLE:
                    own = np.unique(shingle_hashes(words[low:high])).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own), pa.array(np.full(len(own), share), pa.int64())], ["shingle", "share"])

    return saved_table(items.select("t", "share").mapInArrow(spread, "shingle long, share long")
                       .groupBy("shingle").agg(F.count("*").alias("items"), F.collect_set("share").alias("shares"))
                       .where("items > 1"))


def item_indexes(benchmark: DataFrame, key: str, text: str, least: float,
                 size: int = BENCHMARK_BYTES) -> Iterator[ItemIndex]:
    """Indexes of a benchmark, each over a share of about ``size`` bytes."""
    items = benchmark.where(F.col(text).isNotNull()).select(F.col(key).alias("k"),
                                                            F.col(text).alias("t"))
    shares = -(-(items.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // size) or 1
    items = items.withColumn("share", F.pmod(F.xxhash64("t"), F.lit(shares)))
    common = common_shingles(items)
    for share in range(shares):
        rows = items.where(F.col("share") == share).collect()
        own = common.where(F.array_contains("shares", F.lit(share).cast("long"))).select("shingle", "items").toArrow()
        shingle = own.column("shingle").to_numpy().view(np.uint64)
        order = np.argsort(shingle)
        yield ItemIndex([row["k"] for row in rows], [row["t"] for row in rows],
                        (shingle[order], own.column("items").to_numpy()[order]), least)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, key: str = "doc_id",
               text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and item found in it: keys, word span and similarity.

    Null and empty texts, and items under five words, match nothing.
    """
    spark = docs.sparkSession
    kinds = [docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()]
    found = None
    for index in item_indexes(benchmark, item, item_text, least):
        shared = spark.sparkContext.broadcast(index)

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in small_slices(batch, "scanned"):
                    leaks = shared.value.leaks(part.column("scanned"))
                    if leaks:
                        row, keys, start, end, score = zip(*leaks, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [part.column("id").take(pa.array(row)), pa.array(keys),
                             pa.array(start, pa.int32()), pa.array(end, pa.int32()),
                             pa.array(score)], ["id", "item", "start_word", "end_word", "similarity"])

        part = docs.select(F.col(key).alias("id"), F.col(text).alias("scanned")).mapInArrow(
            scan, f"id {kinds[0]}, item {kinds[1]}, start_word int, end_word int, similarity double")
        found = part if found is None else found.unionByName(part)
    return found.withColumnsRenamed({"id": key, "item": item})


def without_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.8, text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Null and empty texts hold none and stay; so does every repeated row of a clean text.
    """
    place = docs.columns.index(text)
    for index in item_indexes(benchmark, item, item_text, least):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[leak[0] for leak in shared.value.leaks(batch.column(place))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
