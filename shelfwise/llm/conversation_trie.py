"""The trie of conversation beginnings, with totals over every subtree.

A node is a distinct sequence of first turns.  Its identity is the exclusive-or of its
turns' hashes, each taken with its depth, so running totals over sorted turns name all
nodes and no conversation has to fit in a task.

Totals over subtrees go up in bands of 16 levels: a node adds its own figures to the
nodes above it in its band only.  The bands' top nodes form a trie of their own, a
sixteenth as deep, whose totals are found in the same way and then added to the band
above each.  So rounds grow with the logarithm of the depth, and rows by 16 at most.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.runs import numbered
from shelfwise.llm.shared import saved, saved_table

BAND = 16
NODE = ("a", "b")  # the two hashes that name a node
IDS_PER_CHUNK = 4096


def turn_steps(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, depth, a, b, from_a, from_b, size, last) per turn: its node, its parent's node,
    the text's bytes, and whether it is the conversation's last turn."""
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    narrow = saved_table(turns.select(
        F.col(conv).cast("long").alias("conv"), F.col(turn).alias("turn"), F.octet_length(said[1]).cast("long").alias("size"),
        F.xxhash64(F.lit(1), *said).alias("x"), F.xxhash64(F.lit(2), *said).alias("y")))
    # the parts of a conversation that lie in one task are summed first, then what lies before them
    rows = numbered(narrow, "conv", ["turn", "x", "y", "size"]).select(
        "conv", "n", "size", (F.col("place") + 1).alias("depth"),
        F.floor(F.col("place") / IDS_PER_CHUNK).alias("part"),
        F.xxhash64("place", "x").alias("x"), F.xxhash64("place", "y").alias("y"))
    rows = saved(rows)
    so_far = Window.partitionBy("conv", "part").orderBy("depth")
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.where(F.col("n") > IDS_PER_CHUNK).groupBy("conv", "part")
              .agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
              .select("conv", "part", F.bit_xor("x").over(earlier).alias("before_a"),
                      F.bit_xor("y").over(earlier).alias("before_b")))
    steps = (rows.withColumn("a", F.bit_xor("x").over(so_far)).withColumn("b", F.bit_xor("y").over(so_far))
             .join(before, ["conv", "part"], "left"))
    for own, part in (("a", "before_a"), ("b", "before_b")):
        steps = steps.withColumn(own, F.col(own).bitwiseXOR(F.coalesce(F.col(part), F.lit(0))))
    return steps.select("conv", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("from_a"),
                        F.col("b").bitwiseXOR(F.col("y")).alias("from_b"), "size",
                        (F.col("depth") == F.col("n")).alias("last"))


def added_up(rows: DataFrame, sums: list[str]) -> DataFrame:
    """Add every row's figures to all nodes of its path."""
    return (rows.select(F.explode("path").alias("node"), *sums).groupBy("node.a", "node.b")
            .agg(*(F.sum(s).alias(s) for s in sums)))


def subtree_totals(steps: DataFrame, own: DataFrame, sums: list[str]) -> DataFrame:
    """(a, b, sums): the totals of every node's subtree.

    ``steps`` (conv, depth, a, b) has a row per conversation and depth from 0 on, ``own``
    (conv, depth, sums) a row per node, with any one of the conversations that pass it.
    """
    band = F.floor(F.col("depth") / BAND)
    top = (F.col("depth") % BAND == 0) & (F.col("depth") > 0)  # also ends the band above it
    bands = F.explode(F.when(top, F.array(band - 1, band)).otherwise(F.array(band))).alias("band")
    step, figures = F.struct("depth", *NODE), F.struct("depth", *sums)
    rows = steps.select("conv", bands, step.alias("step")).unionByName(
        own.select("conv", bands, figures.alias("own")), allowMissingColumns=True)
    # a conversation has at most 17 steps in a band
    grouped = rows.groupBy("conv", "band").agg(F.array_sort(F.collect_list("step")).alias("path"),
                                               F.collect_list("own").alias("own"))
    at = (F.col("own.depth") - F.col("band") * BAND).cast("int")
    nodes = saved_table(
        grouped.select("conv", "band", "path", F.explode("own").alias("own")).select(
            "conv", "own.*", (at == BAND).alias("under"), F.get("path", at).alias("node"),
            F.slice("path", F.lit(1), F.least(at + 1, F.lit(BAND))).alias("path"))
        .select("*", "node.a", "node.b").drop("node"))
    banded = added_up(nodes.where("not under"), sums)
    under = nodes.where("under").select(*NODE, "path")
    if not under.limit(1).count():
        return banded
    banded = saved_table(banded)
    tops = nodes.where(~F.col("under") & (F.col("depth") % BAND == 0)).select(
        "conv", (F.col("depth") / BAND).cast("long").alias("depth"), *NODE)
    top_steps = steps.where(F.col("depth") % BAND == 0).withColumn(
        "depth", (F.col("depth") / BAND).cast("long"))
    totals = subtree_totals(top_steps, tops.join(banded, [*NODE]).drop(*NODE), sums)
    lifted = added_up(under.join(totals, [*NODE]), sums)
    return banded.unionByName(lifted).groupBy(*NODE).agg(*(F.sum(s).alias(s) for s in sums))


def id_list_digests(ends: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): the digest of each node's ids (conv), ascending and comma-joined.

    Sorted ranges turn their ids into text in chunks, so the task that digests a node which
    very many conversations end in reads few rows and keeps none of them.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (a, b), own in groupby(rows(batches), key=lambda row: row[:2]):
            ids: list = []
            for _, _, conv in own:
                ids.append(conv)
                if len(ids) == IDS_PER_CHUNK:
                    out.append((a, b, ids[0], ",".join(map(str, ids))))
                    ids = []
            if ids:
                out.append((a, b, ids[0], ",".join(map(str, ids))))
            if len(out) >= 256:
                yield batch_of(out, ["a", "b", "first", "ids"])
                out = []
        if out:
            yield batch_of(out, ["a", "b", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (a, b), own in groupby(rows(batches), key=lambda row: row[:2]):
            state, comma = hashlib.sha256(), ""
            for _, _, _, ids in own:
                state.update(f"{comma}{ids}".encode())
                comma = ","
            out.append((a, b, state.hexdigest()))
            if len(out) >= 10_000:
                yield batch_of(out, ["a", "b", "ends_sha256"])
                out = []
        if out:
            yield batch_of(out, ["a", "b", "ends_sha256"])

    def batch_of(found: list[tuple], names: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names)

    chunks = (ends.select(*NODE, "conv").repartitionByRange(*NODE, "conv").sortWithinPartitions(*NODE, "conv")
              .mapInArrow(chunk, "a long, b long, first long, ids string"))
    return (chunks.repartition(*NODE).sortWithinPartitions(*NODE, "first")
            .mapInArrow(digest, "a long, b long, ends_sha256 string"))


def with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent``, the conversation that names each node's parent (null for the root).

    Parents of more than a thousandth of all nodes are at most a thousand, and are broadcast;
    the others' children are joined by a shuffle, in which none of them weighs much.
    """
    total = nodes.count()
    parents = nodes.where("n_children > 0").select(
        F.col("a").alias("from_a"), F.col("b").alias("from_b"), F.col("conv").alias("parent"),
        (F.col("n_children") * 1000 > total).alias("many"))
    few = parents.where(~F.col("many")).drop("many")
    many = F.broadcast(parents.where("many").drop("many"))
    key = ["from_a", "from_b"]
    below = nodes.where("depth > 0")
    return (nodes.where("depth = 0").withColumn("parent", F.lit(None).cast("long"))
            .unionByName(below.join(many, key))
            .unionByName(below.join(many, key, "left_anti").join(few, key)))


def prefix_trie(turns: DataFrame, convs: DataFrame | None = None, conv: str = "conv_id",
                turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (depth 0) on.

    conv_id (the smallest conversation that begins so) and depth name a node; with them come
    parent_conv_id, n_convs, n_children, n_leaves (of its subtree), saved_tokens (over its
    subtree, the text bytes of each node's last turn times the conversations that share it
    beyond the first) and ends_sha256 (of the conversations that end there).

    Turns stand in the order of ``turn``, null first; turns of one number go by a hash of what
    they say.  Null roles and texts are empty.  ``convs`` names more conversations (whole
    numbers, like all ids; repeats count once), which may have no turns.  Rows without a
    conversation are left out; without any conversation the trie is empty.
    """
    steps = saved_table(turn_steps(turns.where(F.col(conv).isNotNull()), conv, turn, role, text))
    begun = steps.where("depth = 1").select("conv")
    turnless = begun.limit(0)
    if convs is not None:
        turnless = (convs.where(F.col(conv).isNotNull()).select(F.col(conv).cast("long").alias("conv")).distinct()
                    .join(begun, "conv", "left_anti"))
    zero = F.lit(0).cast("long")
    roots = begun.unionByName(turnless).select("conv", *(
        zero.alias(name) for name in ("depth", *NODE, "from_a", "from_b", "size")))
    ends = steps.where("last").select("conv", *NODE).unionByName(
        turnless.select("conv", *(zero.alias(name) for name in NODE)))
    steps = steps.drop("last").unionByName(roots)
    nodes = steps.groupBy(*NODE).agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"),
        *(F.min(name).alias(name) for name in ("depth", "from_a", "from_b", "size")))
    nodes = saved(nodes)
    children = nodes.where("depth > 0").groupBy("from_a", "from_b").agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children.toDF(*NODE, "n_children"), [*NODE], "left")
                  .fillna(0, ["n_children"]))
    own = nodes.select("conv", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    totals = subtree_totals(steps.select("conv", "depth", *NODE), own, ["n_leaves", "saved_tokens"])
    nothing = hashlib.sha256().hexdigest()
    return (with_parents(nodes).join(totals, [*NODE]).join(id_list_digests(ends), [*NODE], "left")
            .select(F.col("conv").alias(conv), "depth", F.col("parent").alias(f"parent_{conv}"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
