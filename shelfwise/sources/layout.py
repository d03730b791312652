"""Fact layout by month of sale, so date-bounded reports read only their months.

Lines have no date of their own, so they take their header's month: both
sides of the large header-line join can then be pruned by the same
partition filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.dealing import dealt


def sale_month(date_col: str = "sales_date") -> F.Column:
    return F.date_format(F.col(date_col), "yyyy-MM")


def write_by_month(sales_header: DataFrame, sales_detail: DataFrame, out_dir: str) -> None:
    """Write headers and lines partitioned by ``month``; rows kept as stored.

    Rows are rebalanced by month first: adaptive execution splits large months over
    several tasks and merges small ones, so files have about the advisory size and
    their number does not grow with tasks times months.
    """
    heads = sales_header.withColumn("month", sale_month())
    months, lines = dealt("sales_id", heads.select("sales_id", "month"), sales_detail)
    lines = lines.join(months.dropDuplicates(["sales_id"]), "sales_id", "left").select(*sales_detail.columns, "month")
    heads.hint("rebalance", F.col("month")).sortWithinPartitions("month", "sales_date").write.partitionBy("month") \
        .mode("errorifexists").parquet(f"{out_dir}/sales_header")
    lines.hint("rebalance", F.col("month")).sortWithinPartitions("month", "product_id").write.partitionBy("month") \
        .mode("errorifexists").parquet(f"{out_dir}/sales_detail")


def month_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows per month partition of the written headers and lines."""
    h = spark.read.parquet(f"{out_dir}/sales_header").groupBy("month").agg(
        F.count(F.lit(1)).alias("header_rows"))
    d = spark.read.parquet(f"{out_dir}/sales_detail").groupBy("month").agg(
        F.count(F.lit(1)).alias("detail_rows"))
    j = h.join(d, h["month"].eqNullSafe(d["month"]), "full_outer")
    return j.select(F.coalesce(h["month"], d["month"]).cast("string").alias("month"),
                    F.coalesce("header_rows", F.lit(0)).cast("long").alias("header_rows"),
                    F.coalesce("detail_rows", F.lit(0)).cast("long").alias("detail_rows"))


def read_month_range(spark: SparkSession, out_dir: str, table: str, first: str,
                     last: str) -> DataFrame:
    """Read a laid-out table for months ``first``..``last`` (yyyy-MM), pruned."""
    return spark.read.parquet(f"{out_dir}/{table}").filter(
        F.col("month").between(F.lit(first), F.lit(last)))
