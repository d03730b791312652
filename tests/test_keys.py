"""Dense ids equal a brute-force global numbering, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.keys import fixed_layout, max_id, number_rows, sum_before


def test_dense_ids_match_brute_force_with_a_hot_key(spark):
    n = 30000
    # a third of the rows share one store and day
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 97).alias("store"),
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id") % 13).alias("day"),
        (F.col("id") * 7919 % 1000003).alias("key"))
    brute = df.select("store", "day", "key", (F.row_number().over(
        Window.orderBy("day", "store", "key")) + 100).alias("want"))
    for parts in (1, 7, 32):
        got = number_rows(fixed_layout(df.repartition(parts), ["day", "store", "key"],
                                       num_partitions=parts), "got", 100)
        joined = got.join(brute, ["store", "day", "key"])
        assert joined.count() == n
        assert joined.filter(F.col("got") != F.col("want")).count() == 0


def test_max_id_of_empty_table_is_zero(spark):
    assert max_id(spark.range(0).withColumnRenamed("id", "x"), "x") == 0


def test_sums_before_each_row(spark):
    rows = [(i, i % 4) for i in range(500)]
    laid = fixed_layout(spark.createDataFrame(rows, "k long, n int").repartition(7), ["k"], 6)
    found = sum_before(number_rows(laid, "place", 10), "n", "before").orderBy("k").collect()
    assert [r.place for r in found] == [i + 11 for i in range(500)]
    assert [r.before for r in found] == [sum(n for _, n in rows[:i]) for i in range(500)]
