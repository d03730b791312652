"""Dense surrogate keys that continue after the highest stored id.

Rows are range-partitioned and sorted on the ordering columns (the range
boundaries are sampled, so one hot store or day is spread over several
tasks), and that layout is checkpointed to the shared folder so every later
pass sees the same partitions.  A row's id is the count of rows in earlier
partitions plus its position in its own partition; the per-partition counts
are a table with one row per partition, the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir

_POS_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def fixed_layout(df: DataFrame, order_cols: Sequence[str],
                 num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by ``order_cols`` and checkpoint the result.

    Without ``num_partitions`` the count follows ``spark.sql.shuffle.partitions``
    and adaptive execution may merge neighbouring ranges, which keeps the order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cols = [F.col(c) for c in order_cols]
    ranged = (df.repartitionByRange(num_partitions, *cols) if num_partitions
              else df.repartitionByRange(*cols))
    return ranged.sortWithinPartitions(*cols).checkpoint(eager=True)


def _with_place(laid_out: DataFrame) -> DataFrame:
    """Add each row's partition and its place there."""
    return laid_out.select(
        "*", F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), _POS_BITS)).alias("_pos"))


def _with_earlier(placed: DataFrame, amount: Column) -> DataFrame:
    """Add ``_before``, the sum of ``amount`` over earlier partitions."""
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # one row per partition: small by construction
    offsets = (placed.groupBy("_pid").agg(F.sum(amount).alias("_n"))
               .select("_pid", (F.sum("_n").over(w) - F.col("_n")).alias("_before")))
    return placed.join(F.broadcast(offsets), "_pid")


def number_rows(laid_out: DataFrame, id_col: str, start_after: int = 0) -> DataFrame:
    """Add ``id_col`` = ``start_after`` + 1-based position in partition order.

    ``laid_out`` must keep the partitions and row order of a
    :func:`fixed_layout` result (projections, filters and explodes do).
    """
    out = _with_earlier(_with_place(laid_out), F.lit(1)).withColumn(
        id_col, (F.lit(int(start_after)) + F.col("_before") + F.col("_pos") + 1).cast("long"))
    return out.drop("_pid", "_pos", "_before")


def sum_before(laid_out: DataFrame, amount: str, total_col: str) -> DataFrame:
    """Add ``total_col``, the sum of ``amount`` over all rows before each in partition order.

    Numbers what rows stand for, such as a receipt's lines, without sorting that.  The
    result no longer has the layout, so number the rows themselves first.
    """
    earlier = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    placed = _with_earlier(_with_place(laid_out), F.col(amount))
    here = F.coalesce(F.sum(amount).over(earlier), F.lit(0))
    return placed.withColumn(total_col, (F.col("_before") + here).cast("long")).drop("_pid", "_pos", "_before")


def max_id(df: DataFrame, col: str) -> int:
    """Highest stored id, 0 for an empty table (one aggregate value)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0
