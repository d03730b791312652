"""Shards of near-equal bytes by a k-d tree over document metadata.

Equal texts are one point, so copies stay together and a hot text is a single
row.  A point's coordinates are numbers made from its metadata.  Every tree level
splits all its nodes at once: each at the weighted median (or the fraction that
suits its number of shards) along the dimension in which the node is widest.
Medians come from histograms that Spark sums and the driver reads: some hundred
counts per node and round, whatever the number of documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.shared import saved

#: A coordinate's value and the text's hash behind it, which parts equal values.
VALUE_BITS, HASH_BITS = 30, 32
BINS = 4096


def text_rank(column: Column) -> Column:
    """A number below 2**24 from a text's last three bytes, which vary most among names
    with a common beginning; null and empty texts are 0."""
    tail = F.hex(F.substring(column.cast("binary"), -3, 3))
    return F.coalesce(F.conv(tail, 16, 10).cast("long"), F.lit(0))


def tree_points(sized: DataFrame, dimensions: dict[str, Column]) -> DataFrame:
    """One row per distinct text: its hashes, weight in bytes and a 62-bit key per dimension."""
    spread = F.xxhash64("text_hash").bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    points = sized.groupBy("text_hash").agg(
        F.sum("size").alias("weight"), *(F.min(c).alias(k) for k, c in dimensions.items()))
    return points.select("text_hash", "weight", *(
        (F.shiftleft(F.coalesce(F.col(k).cast("long"), F.lit(0)), HASH_BITS) + spread).alias(k)
        for k in dimensions))


def split_nodes(points: DataFrame, dims: list[str], shards: int) -> DataFrame:
    """Add ``shard``: every split gives its sides shards in proportion to their bytes."""
    nodes = {0: (0, shards)}  # node id: first shard, number of shards
    placed = points.withColumn("node", F.lit(0))
    while any(n > 1 for _, n in nodes.values()):
        bounds = {row["node"]: row for row in placed.groupBy("node").agg(
            F.sum("weight").alias("weight"), *(F.min(d).alias(f"low_{d}") for d in dims),
            *(F.max(d).alias(f"high_{d}") for d in dims)).collect()}
        spans = {d: max(1, max((b[f"high_{d}"] for b in bounds.values()), default=0)
                        - min((b[f"low_{d}"] for b in bounds.values()), default=0)) for d in dims}
        open_nodes = {}
        for node, (first, n) in nodes.items():
            if n > 1 and node in bounds:
                b = bounds[node]
                widest = max(dims, key=lambda d, b=b: (b[f"high_{d}"] - b[f"low_{d}"]) / spans[d])
                open_nodes[node] = {"dim": widest, "low": b[f"low_{widest}"],
                                    "high": b[f"high_{widest}"] + 1, "before": 0,
                                    "target": b["weight"] * (n // 2) / n, "weight": b["weight"]}
        cuts = weighted_cuts(placed, open_nodes)
        following, rows = {}, []
        for node, (first, n) in nodes.items():
            if node in cuts:
                cut, left = cuts[node]
                n_left = min(n - 1, max(1, round(n * left / open_nodes[node]["weight"])))
                following[2 * node + 1], following[2 * node + 2] = (
                    (first, n_left), (first + n_left, n - n_left))
                rows.append((node, open_nodes[node]["dim"], cut))
            else:
                following[node] = (first, 1)
        side = reduce(lambda rest, row: F.when(
            F.col("node") == row[0],
            2 * row[0] + F.when(F.col(row[1]) < row[2], 1).otherwise(2)).otherwise(rest),
            rows, F.col("node"))
        placed, nodes = placed.withColumn("node", side), following
        placed = saved(placed)
    shard = reduce(lambda rest, item: F.when(F.col("node") == item[0], item[1][0]).otherwise(rest),
                   nodes.items(), F.lit(0))
    return placed.withColumn("shard", shard.cast("int"))


def weighted_cuts(placed: DataFrame, nodes: dict[int, dict]) -> dict[int, tuple[int, int]]:
    """For each node the key at which its weight parts nearest to the target, and the weight
    below it.  Each round looks into one of 4,096 bins, until the bin holds one
    point or hardly any weight."""
    done, going = {}, dict(nodes)
    while going:
        width = {k: max(1, -(-(x["high"] - x["low"]) // BINS)) for k, x in going.items()}
        key = reduce(lambda rest, k: F.when(F.col("node") == k, F.when(
            (F.col(going[k]["dim"]) >= going[k]["low"]) & (F.col(going[k]["dim"]) < going[k]["high"]),
            F.floor((F.col(going[k]["dim"]) - going[k]["low"]) / width[k]))).otherwise(rest),
            going, F.lit(None).cast("long"))
        counts: dict[int, list] = {k: [] for k in going}
        for row in (placed.select("node", "weight", key.alias("bin")).where("bin is not null")
                    .groupBy("node", "bin").agg(F.sum("weight").alias("w"), F.count("*").alias("n"))
                    .collect()):
            counts[row["node"]].append((row["bin"], row["w"], row["n"]))
        for k, found in counts.items():
            x, before = going[k], going[k]["before"]
            for place, weight, points in sorted(found):
                if before + weight >= x["target"]:
                    break
                before += weight
            low = x["low"] + place * width[k]
            high = min(x["high"], low + width[k])
            if width[k] == 1 or points == 1 or weight <= x["weight"] * 1e-4:
                up = x["target"] - before >= before + weight - x["target"]
                done[k] = (high, before + weight) if up else (low, before)
                going.pop(k)
            else:
                going[k] = x | {"low": low, "high": high, "before": before}
    return done


def shard_documents(docs: DataFrame, shards: int = 24, key: str = "doc_id", text: str = "text",
                    labels: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """One row per document: key, size (UTF-8 bytes plus 8), text_crc32, shard and slot.

    Null texts count as empty.  Equal texts share a shard; shards differ in bytes by no
    more than such a group needs.  ``labels`` are text columns that serve as dimensions
    beside the text's length; their nulls sort first.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    sized = docs.select(
        F.col(key).alias("_key"), (F.octet_length(body) + F.lit(8)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.concat_ws(":", F.xxhash64(body), F.crc32(body)).alias("text_hash"),
        *(text_rank(F.col(c)).alias(f"dim_{i}") for i, c in enumerate(labels)))
    sized = saved(sized)
    dims = {f"dim_{i}": F.col(f"dim_{i}") for i in range(len(labels))}
    dims["dim_size"] = F.least(F.col("size"), F.lit((1 << VALUE_BITS) - 1))
    placed = split_nodes(saved(tree_points(sized, dims)), list(dims), shards)
    rows = saved(sized.join(placed.select("text_hash", "shard"), "text_hash")
                 .select("_key", "size", "text_crc32", "shard",
                         F.monotonically_increasing_id().alias("row")))
    return number_slots(rows).withColumnRenamed("_key", key)


def number_slots(rows: DataFrame, block: int = 4096) -> DataFrame:
    """Gapless slots per shard: rows are ranked within blocks of at most ``block`` rows, and
    blocks follow one another, so no shard is sorted in one task."""
    rows = rows.withColumn("part", F.floor(F.col("row") / block))
    counted = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    skipped = counted.select("shard", "part",
                             F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (rows.withColumn("within", within).join(skipped, ["shard", "part"])
            .select("_key", "size", "text_crc32", "shard",
                    (F.col("earlier") + F.col("within") - 1).alias("slot")))
