"""Places of rows within runs of one key, however many rows a run has."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.keys import fixed_layout

_ROW_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def numbered(rows: DataFrame, run: str, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0, by ``order``) within each value of ``run``, and ``n``, the run's size.

    Rows are sorted in ranges, so a run may cover many tasks; where it goes on is read from
    a table of one row per task and run.  Null is a value like any other and comes first.
    """
    laid = fixed_layout(rows, [run, *order]).select(
        "*", F.spark_partition_id().alias("_task"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1)).alias("_row"))
    whole = Window.partitionBy("_run")
    parts = laid.groupBy(F.col("_task").alias("_part"), F.col(run).alias("_run")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_rows")).select(
        "*", F.sum("_rows").over(whole).alias("n"),
        (F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows")).alias("_before"))
    return (laid.join(parts, (F.col("_task") == F.col("_part")) & F.col(run).eqNullSafe(F.col("_run")))
            .withColumn("place", F.col("_before") + F.col("_row") - F.col("_first"))
            .drop("_task", "_row", "_part", "_run", "_first", "_rows", "_before"))
