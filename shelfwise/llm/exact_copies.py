"""Groups of equal texts, found by inserting whole texts into radix tries.

Every task first collects its own rows in a trie, so a text that a third of all rows
share leaves a task once.  When the trie outgrows its memory, its largest subtree is
handed on and freed.  The texts then meet by length and content hash, where a small trie
per pair tells equal texts from equal hashes: bytes decide, never hashes.  The rows'
keys stay behind and learn their group from the entry that stood for them.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import saved_table
from shelfwise.llm.text_arrays import small_slices

#: Bytes that a task's trie may hold, and what a node or a key takes besides its text.
TRIE_BYTES, NODE_BYTES, KEY_BYTES = 96 << 20, 300, 40
BATCH_BYTES = 8 << 20


class Node:
    """Text from the parent on, the nodes below by their first byte, and what ends here."""

    __slots__ = ("label", "below", "entries")

    def __init__(self, label: bytes):
        self.label, self.below, self.entries = label, {}, []


def shared_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` stand in ``text`` from ``at`` on, found by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Byte strings that share their beginnings, each with a list of entries."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.held: Counter[int] = Counter()  # bytes per subtree of the root; -1 is the empty text

    def add(self, text: bytes, entry: object) -> None:
        """Append ``entry`` to those of ``text``."""
        node, at, new = self.root, 0, KEY_BYTES
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                new += len(child.label) + NODE_BYTES
            elif not text.startswith(child.label, at):
                same = shared_length(child.label, text, at)
                fork = node.below[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                fork.below[child.label[0]] = child
                child, new = fork, new + NODE_BYTES
            node, at = child, at + len(child.label)
        node.entries.append(entry)
        self.held[text[0] if text else -1] += new

    def take_largest(self) -> Iterator[tuple[bytes, list]]:
        """Take the largest subtree off the trie: its texts and their entries."""
        first = max(self.held, key=self.held.__getitem__)
        del self.held[first]
        if first == -1:
            entries, self.root.entries = self.root.entries, []
            yield b"", entries
            return
        waiting = [(b"", self.root.below.pop(first))]
        while waiting:
            before, node = waiting.pop()
            text = before + node.label
            if node.entries:
                yield text, node.entries
            waiting += [(text, child) for child in node.below.values()]

    def take_all(self) -> Iterator[tuple[bytes, list]]:
        while self.held:
            yield from self.take_largest()


def first_of(keys: list, largest: bool) -> int:
    """The place of the smallest (or largest) key; null keys come last, ties go to the first."""
    given = [key for key in keys if key is not None]
    return keys.index((max if largest else min)(given)) if given else 0


def text_entries(docs: DataFrame, key: str, text: str, largest: bool,
                 memory: int = TRIE_BYTES) -> DataFrame:
    """One row per task and distinct text, or more where a task's trie was too large: a number,
    the text's bytes, the keys of its rows, and the place and value of the first of them."""
    kind = docs.schema[key].dataType.simpleString()

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, number, key_type = RadixTrie(), TaskContext.get().partitionId() << 33, None

        def rows(taken: Iterator[tuple[bytes, list]]) -> Iterator[pa.RecordBatch]:
            nonlocal number
            found: list[tuple] = []
            size = 0
            for body, keys in taken:
                place = first_of(keys, largest)
                found.append((number, body, keys, place, keys[place]))
                number, size = number + 1, size + len(body) + KEY_BYTES * len(keys)
                if size > BATCH_BYTES:
                    yield batch_of(found)
                    found, size = [], 0
            if found:
                yield batch_of(found)

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.binary(), pa.list_(key_type), pa.int32(), key_type]
            return pa.RecordBatch.from_arrays(
                [pa.array(column, t) for column, t in zip(zip(*found), types, strict=True)],
                ["entry", "body", "keys", "place", "owner"])

        for batch in batches:
            key_type = batch.column("id").type
            for part in small_slices(batch, "body"):
                bodies = part.column("body").cast(pa.binary()).to_pylist()
                for own, body in zip(part.column("id").to_pylist(), bodies, strict=True):
                    trie.add((body or b"").lower(), own)  # of bytes, lower() changes A to Z only
                while sum(trie.held.values()) > memory:
                    yield from rows(trie.take_largest())
        yield from rows(trie.take_all())

    return (docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("body"))
            .mapInArrow(collect, f"entry long, body binary, keys array<{kind}>, place int, owner {kind}"))


def text_owners(entries: DataFrame, largest: bool) -> DataFrame:
    """For every entry the group that its text belongs to: the owner's key and entry, the
    number of rows, and the text's SHA-256."""
    kind = entries.schema["owner"].dataType.simpleString()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(
                [dict(zip(out.names, row, strict=True)) for row in found], out)

        first = next(batches, None)
        if first is None:
            return
        out = pa.schema([("entry", pa.int64()), ("keep_id", first.schema.field("owner").type),
                         ("keep_entry", pa.int64()), ("group_size", pa.int64()),
                         ("text_sha256", pa.string())])
        batches = chain_first(first, batches)
        found: list[tuple] = []
        for _, alike in groupby(rows(), key=lambda row: row[:2]):
            trie = RadixTrie()
            for _, _, body, entry, owner, size in alike:
                trie.add(body, (entry, owner, size))
            for body, members in trie.take_all():
                entry, owner, _ = members[first_of([m[1] for m in members], largest)]
                digest, size = hashlib.sha256(body).hexdigest(), sum(m[2] for m in members)
                found += [(m[0], owner, entry, size, digest) for m in members]
            if len(found) >= 10_000:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    return (entries.select(F.octet_length("body").alias("n_bytes"), F.xxhash64("body").alias("hash"),
                           "body", "entry", "owner", F.size("keys").alias("size"))
            .repartition("n_bytes", "hash").sortWithinPartitions("n_bytes", "hash")
            .mapInArrow(merge, f"entry long, keep_id {kind}, keep_entry long, group_size long, "
                               "text_sha256 string"))


def chain_first(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text",
                 keep: str = "smallest") -> DataFrame:
    """One row per document: key, keep_id, group_size, kept and text_sha256.

    Texts are equal if their bytes are, after lower-casing A to Z; null texts count as
    empty.  Of a group the row with the smallest (or ``keep="largest"``) key stays.  A null
    key stays only if no row of its group has one; of rows that repeat key and text one
    stays.  An empty table gives an empty result; other columns are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    entries = saved_table(text_entries(docs, key, text, keep == "largest"))
    owners = text_owners(entries, keep == "largest")
    members = entries.select("entry", "place", "keys").join(owners, "entry")
    own = members.select("*", F.posexplode("keys").alias("at", "own_key"))
    return own.select(F.col("own_key").alias(key), "keep_id", "group_size",
                      ((F.col("entry") == F.col("keep_entry")) & (F.col("at") == F.col("place")))
                      .alias("kept"), "text_sha256")
