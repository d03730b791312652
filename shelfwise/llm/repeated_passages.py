"""Removal of long passages that stand in more than one place of a corpus.

A passage is a string of SIZE bytes; every byte of one that starts anywhere else too is
removed.  Starts are grouped by an anchor that only the passage's own bytes choose (the
least hashed eight bytes among its first REACH), so equal passages are in equal places
of equal groups.  For a group of starts, the bytes common to all its passages (the core)
and those of all together (the hull) are hashed.  A core that stands once rules all its
starts out, and a hull that stands twice settles all of them; only groups between the
two are looked at again in smaller parts, at last start by start.  So the table has a
row for some 64 bytes of text, and rows for single bytes only at the ends of repeats.

Groups are counted in each slice of texts before they are shuffled, so a passage that
stands in very many documents sends two rows per slice to the task that counts it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.shared import saved_table
from shelfwise.llm.similarity_join import SIEVE_BITS, bit_table
from shelfwise.llm.text_arrays import EXACT, mixed, powers, small_slices, text_bytes

SIZE = 400
REACH = 128
WIDTHS = (128, 16, 1)


def anchors(raw: np.ndarray) -> np.ndarray:
    """For every position with REACH + 8 bytes after it, the place of its anchor."""
    grams = np.ndarray((len(raw) - 7,), "<u8", raw, 0, (1,))
    least = (mixed(grams) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while step < REACH:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def passage_groups(texts: pa.Array, width: int, parent: int | None, sieve: np.ndarray | None
                   ) -> tuple[np.ndarray, ...]:
    """(row, first start, last start, core hash, hull hash) of the groups of ``width`` starts
    whose parent group's core is in the sieve."""
    raw, at = text_bytes(texts)
    none = tuple(np.zeros(0, np.int64) for _ in range(5))
    if len(raw) < SIZE:
        return none
    raw = np.ascontiguousarray(raw)
    sizes = np.maximum(np.diff(at) - SIZE + 1, 0)
    row = np.repeat(np.arange(len(sizes)), sizes)
    start = at[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    if not len(start):
        return none
    anchor = anchors(raw)[start]
    part = (anchor - start) // width
    new = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0)
                         | (np.diff(row, prepend=-1) != 0))
    last = np.append(new[1:], len(start)) - 1
    row, first, last, anchor, part = row[new], start[new], start[last], anchor[new], part[new]
    up, down = powers(1 << max(21, len(raw).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(EXACT[raw] * up[:len(raw)], dtype=np.uint64))

    def hashed(low: np.ndarray, high: np.ndarray, tag: np.ndarray) -> np.ndarray:
        return mixed(mixed((sums[high] - sums[low]) * down[low]) + tag.astype(np.uint64))

    def core(part: np.ndarray, width: int) -> np.ndarray:
        low = anchor - part * width
        return hashed(low, low - width + 1 + SIZE, part + width * 1000)

    if parent:
        bits = core(part * width // parent, parent) % np.uint64(SIEVE_BITS)
        known = (sieve[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)) & 1).astype(bool)
        row, first, last, anchor, part = (x[known] for x in (row, first, last, anchor, part))
    hull = hashed(first, last + SIZE, (anchor - first) * 1000 + anchor - last)
    return row, first - at[row], last - at[row], core(part, width).view(np.int64), hull.view(np.int64)


def counted_in_slice(doc: np.ndarray, first: np.ndarray, last: np.ndarray, core: np.ndarray,
                     hull: np.ndarray) -> tuple[np.ndarray, ...]:
    """Thin out the groups whose core stands three times or more in one slice of texts.

    Two of them stay to be counted with those of other slices.  If all their hulls are
    equal, the others are settled, and get keys of their own in place of the core.  If not,
    the others go, and the core is open: its smaller parts will find them again.
    Returns the columns, whether a group is settled, and whether its core is open.
    """
    order = np.lexsort((hull, core))
    ranked = core[order]
    begins = np.flatnonzero(np.r_[True, ranked[1:] != ranked[:-1]][:len(core)])
    sizes = np.diff(np.append(begins, len(core)))
    begins, ends = order[begins], order[begins + sizes - 1]
    alike, extra = np.zeros(len(core), bool), np.zeros(len(core), bool)
    alike[order] = np.repeat(hull[begins] == hull[ends], sizes)
    extra[order] = np.repeat(sizes > 2, sizes)
    is_open = extra & ~alike
    extra[begins] = extra[ends] = False
    settled = extra & alike
    own = mixed(doc.view(np.uint64) ^ mixed(first.view(np.uint64))).view(np.int64)
    stays = ~extra | settled
    return tuple(x[stays] for x in (doc, first, last, np.where(settled, own, core), hull,
                                    settled, is_open))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, spans) with the repeated passages' byte spans; ``docs`` has doc and text."""
    found, parent, sieve = None, None, None
    names = ["doc", "first", "last", "core", "hull", "known", "forced"]
    for width in WIDTHS:
        shared = docs.sparkSession.sparkContext.broadcast(sieve)

        def read(batches: Iterator[pa.RecordBatch], width=width, parent=parent, shared=shared
                 ) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in small_slices(whole, "text", 2 << 20):
                    row, *columns = passage_groups(batch.column("text"), width, parent, shared.value)
                    columns = counted_in_slice(batch.column("doc").to_numpy()[row], *columns)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)

        groups = docs.mapInArrow(read, "doc long, first long, last long, core long, hull long, "
                                       "known boolean, forced boolean")
        core, hull = Window.partitionBy("core"), Window.partitionBy("core", "hull")
        groups = saved_table(groups.withColumn("n", F.count("*").over(core)).where("n > 1 or known")
                             .withColumn("settled", F.col("known") | (F.count("*").over(hull) > 1))
                             .withColumn("open", F.some(F.col("forced") | ~F.col("settled")).over(core))
                             .select("doc", "first", "last", "core", "settled", "open"))
        spans = groups.where("settled").select("doc", "first", (F.col("last") + SIZE).alias("end"))
        found = spans if found is None else found.union(spans)
        place = F.expr(f"pmod(core, {SIEVE_BITS})")  # the low bits, whatever the sign
        sieve, parent = bit_table(groups.where("open").select(place.alias("place"))), width
    return found.groupBy("doc").agg(F.collect_list("first").alias("firsts"),
                                    F.collect_list("end").alias("ends"))


def cut_out(texts: pa.Array, firsts: pa.Array, ends: pa.Array) -> list[pa.Array]:
    """n_bytes, n_removed, n_spans and the kept bytes of texts without their lists of spans."""
    raw, at = text_bytes(texts)
    spans = pc.fill_null(pc.list_value_length(firsts), 0).to_numpy(zero_copy_only=False)
    start = np.repeat(at[:-1], spans)
    change = np.bincount(start + firsts.flatten().to_numpy(), minlength=len(raw) + 1)
    change -= np.bincount(start + ends.flatten().to_numpy(), minlength=len(raw) + 1)
    covered = np.cumsum(change[:-1]) > 0
    begins = covered.copy()
    begins[1:] &= ~covered[:-1]
    opening = at[:-1][at[:-1] < len(raw)]
    begins[opening] = covered[opening]
    removed, runs = (np.append(0, np.cumsum(x))[at] for x in (covered, begins))
    kept = pa.Array.from_buffers(pa.large_binary(), len(texts), [
        None, pa.py_buffer((at - removed).astype(np.int64)), pa.py_buffer(raw[~covered].tobytes())])
    return [*(pa.array(np.diff(x), pa.int64()) for x in (at, removed, runs)), kept.cast(pa.binary())]


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, n_bytes, n_removed, n_spans and the ``kept`` bytes.

    Texts are their UTF-8 bytes, null ones empty.  No copy of a repeated passage stays.
    """
    docs = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("doc", F.xxhash64("id", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in small_slices(whole, "text", 4 << 20):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), *cut_out(*map(batch.column, ("text", "firsts", "ends")))],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["id"].dataType.simpleString()
    return (docs.join(repeated_spans(docs.select("doc", "text")), "doc", "left")
            .select("id", "text", "firsts", "ends")
            .mapInArrow(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", key))
