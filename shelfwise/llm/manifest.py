"""A manifest of a document table: hash trees with a witness for every row.

Rows are the leaves of one tree per group (such as a language), and the groups' roots
are the leaves of the tree above them.  Within a block of 256 places leaves are
appended one by one: whenever two open subtrees meet, each side's witnesses gain
the other's root.  Block roots are then appended in the same way to blocks of their
own, so any number of rows takes a few rounds, and a row's witness is put together from
its own block's and those of the blocks above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.runs import numbered
from shelfwise.llm.shared import saved_table

BLOCK_BITS = 8
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text; null is ``-``."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
    return F.sha2(F.concat(*map(framed, values)), 256)


def joined_digest(*digests: str) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def append_leaves(leaves: Sequence[str], height: int) -> tuple[str, list[list[str]]]:
    """The root, ``height`` levels up, of a tree of leaves, and every leaf's witness.

    A witness has one step per level: ``>`` and the digest that follows there, ``<`` and
    the one that comes before, or an empty text where a node has no sibling.
    """
    witnesses: list[list[str]] = [[] for _ in leaves]
    open_trees: list[tuple[int, int, str]] = []  # level, first leaf and root; larger ones first

    def extend(first: int, end: int, step: str) -> None:
        for witness in witnesses[first:end]:
            witness.append(step)

    def close(level: int, first: int, root: str, end: int) -> None:
        """Open a subtree, or join it with the one before it if that is its sibling."""
        while open_trees and open_trees[-1][0] == level:
            _, before, left = open_trees.pop()
            extend(before, first, ">" + root)
            extend(first, end, "<" + left)
            level, first, root = level + 1, before, joined_digest(left, root)
        open_trees.append((level, first, root))

    for place, leaf in enumerate(leaves):
        close(0, place, leaf, place + 1)
    while open_trees[-1][0] < height:
        level, first, root = open_trees.pop()
        extend(first, len(leaves), "")
        close(level + 1, first, joined_digest(root), len(leaves))
    return open_trees[0][2], witnesses


def block_witnesses(nodes: DataFrame) -> DataFrame:
    """Add ``root`` and ``witness`` within each block to nodes (tree, place, n, digest, more)."""
    bits = BLOCK_BITS

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(rows: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
            digests, sizes = rows.column("digest").to_pylist(), rows.column("n").to_numpy()
            roots: list[str] = []
            witnesses: list[list[str]] = []
            for start, end in zip(starts, [*starts[1:], rows.num_rows], strict=True):
                height = min(bits, (int(sizes[start]) - 1).bit_length())
                root, found = append_leaves(digests[start:end], height)
                roots += [root] * (end - start)
                witnesses += found
            yield from (rows.append_column("root", pa.array(roots, pa.string()))
                        .append_column("witness", pa.array(witnesses, pa.list_(pa.string())))
                        .combine_chunks().to_batches())

        rows = None
        for batch in batches:  # blocks are whole and in order, but batches may cut them
            new = pa.Table.from_batches([batch])
            rows = new if rows is None else pa.concat_tables([rows, new])
            starts = np.flatnonzero(rows.column("place").to_numpy() % (1 << bits) == 0)
            if len(starts) > 1:
                yield from finished(rows.slice(0, starts[-1]), starts[:-1])
                rows = rows.slice(starts[-1])
        if rows is not None and rows.num_rows:
            yield from finished(rows, np.array([0]))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return (nodes.repartition("tree", F.shiftright("place", bits))
            .sortWithinPartitions("tree", "place")
            .mapInArrow(append, f"{schema}, root string, witness array<string>"))


def grown_trees(nodes: DataFrame) -> list[DataFrame]:
    """The stored rounds over nodes (tree, place, n, digest): each appends the block roots of
    the one before, until every tree has one."""
    rounds = [saved_table(block_witnesses(nodes))]
    most = rounds[0].agg(F.max("n")).first()[0] or 0
    while most > 1 << BLOCK_BITS:
        rounds.append(saved_table(block_witnesses(block_roots(rounds[-1]))))
        most = (most - 1 >> BLOCK_BITS) + 1
    return rounds


def block_roots(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("place") % (1 << BLOCK_BITS) == 0).select(
        "tree", F.shiftright("place", BLOCK_BITS).alias("place"),
        (F.shiftright(F.col("n") - 1, BLOCK_BITS) + 1).alias("n"), F.col("root").alias("digest"))


def whole_witnesses(rounds: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first round's rows with the steps of all rounds and of ``tops`` (tree, witness and more)."""
    above = tops.withColumn("place", F.lit(0).cast("long"))
    for nodes in reversed(rounds):
        above = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"),
                             F.col("witness").alias("_steps"), *(
                                 c for c in above.columns if c in ("subroot", "manifest_root")))
        above = (nodes.drop("root").join(above, F.col("tree").eqNullSafe(F.col("_tree"))
                                         & (F.shiftright("place", BLOCK_BITS) == F.col("_place")))
                 .withColumn("witness", F.concat("witness", "_steps"))
                 .drop("_tree", "_place", "_steps"))
    return above


def build_manifest(docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS, key: str = "doc_id",
                   group: str = "lang", carried: Column | None = None) -> DataFrame:
    """One row per document: key, leaf, subroot (its group's), root, witness and ``carried``.

    Leaves are digests of ``fields`` and stand in the order of the key within their group;
    nulls come first, rows that repeat a key go by their digest.  The null group comes
    before the others.  ``carried`` is any column of ``docs`` to keep beside each row.  An
    empty table gives an empty manifest; columns not named here do not matter.
    """
    carried = F.lit(None).cast("string") if carried is None else carried
    leaves = saved_table(docs.select(F.col(group).alias("tree"), F.col(key).alias("key"),
                                     row_digest(*(F.col(f) for f in fields)).alias("digest"),
                                     carried.alias("carried")))
    rounds = grown_trees(numbered(leaves, "tree", ["key", "digest"]))
    subroots = rounds[-1].where("place = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"))
    top_rounds = grown_trees(numbered(subroots, "tree", ["key"]))
    root = top_rounds[-1].where("place = 0").select(
        "tree", F.array().cast("array<string>").alias("witness"),
        F.col("root").alias("manifest_root"))
    tops = whole_witnesses(top_rounds, root).select(
        F.col("key").alias("tree"), F.col("digest").alias("subroot"), "manifest_root", "witness")
    return whole_witnesses(rounds, tops).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot",
        F.col("manifest_root").alias("root"), "witness", "carried")


def proof_digest(witness: Column | str) -> Column:
    """SHA-256 of a witness's digests in their order."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.substring(step, 2, 64)), ""), 256)


def folded_root(leaf: Column | str, witness: Column | str) -> Column:
    """The root that a leaf leads to along a witness: the manifest's own if the row is unchanged."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf

    def up(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(F.startswith(step, F.lit("<")), F.concat(sibling, node))
                      .otherwise(F.concat(node, sibling)), 256)
    return F.aggregate(witness, leaf, up)
