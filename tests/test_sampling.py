"""Repeatable draws: same rows under any partitioning, and the drawn distributions."""

from __future__ import annotations


from pyspark.sql import functions as F

from shelfwise.functions.randomness import redraw_count, uniform_int
from shelfwise.operators import assortment as A
from shelfwise.operators import sampling as G
from shelfwise.sources.tables import Tables


def _expected_count(lo: int, hi: int) -> float:
    """Exact mean of (first k with k > d_k) - 1 for d_k uniform on [lo, hi]."""
    width = hi - lo + 1
    survive, mean = 1.0, 0.0
    for k in range(1, hi + 2):
        p_stop = min(max(k - lo, 0), width) / width  # P(d_k < k)
        mean += survive * p_stop * (k - 1)
        survive *= 1 - p_stop
    return mean


def test_uniform_ints_cover_range_evenly(spark):
    n = 60000
    df = spark.range(n).select(uniform_int(7, "t", ["id"], 1, 6).alias("x"),
                               uniform_int(7, "u", ["id"], 1, 6).alias("y"))
    counts = {r.x: r["count"] for r in df.groupBy("x").count().collect()}
    assert set(counts) == set(range(1, 7))
    se = (n * (1 / 6) * (5 / 6)) ** 0.5
    assert all(abs(c - n / 6) < 5 * se for c in counts.values())
    corr = df.select(F.corr("x", "y")).first()[0]
    assert abs(corr) < 5 / n ** 0.5


def test_redraw_counts_match_their_law(spark):
    seeds = 10000
    df = spark.range(seeds).select(redraw_count(int(1), "count", ["id"], 8, 50).alias("n"))
    mean = df.agg(F.avg("n")).first()[0]
    exact = _expected_count(8, 50)
    assert abs(exact - 14.9) < 0.1
    assert abs(mean - exact) / exact < 0.01


def test_baskets_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    a = G.sample_baskets(t.product, t.category, t.product_range, t.product_price, 10000, 5)
    b = G.sample_baskets(t.product.repartition(5), t.category, t.product_range.repartition(3),
                         t.product_price, 10000, 5)
    assert sorted(a.collect()) == sorted(b.collect())
    listed = {r.product_id for r in A.listed_range(t.product_range, 10000).collect()}
    assert {r.product_id for r in a.collect()} <= listed
    assert all(r.unit >= 1 for r in a.collect())


def test_json_basket_leaves_out_gaps(spark, sf001):
    t = Tables(spark, sf001)
    day = t.scanned_gap.filter("stores_id = 10000").select("scanned_date").first()[0]
    for seed in range(5):
        text = G.sample_baskets_json(t.product, t.category, t.product_range, t.product_price,
                                     t.scanned_gap, day, 10000, seed).first().basket
        if text is None:
            continue
        got = spark.createDataFrame([(text,)], "b string").select(F.explode(F.from_json(
            "b", "array<struct<product_id:bigint>>")).alias("x")).select("x.product_id")
        gaps = t.scanned_gap.filter((F.col("stores_id") == 10000) & (F.col("scanned_date") == day))
        assert got.join(gaps, "product_id", "left_semi").count() == 0


def test_gaps_are_listed_and_near_expectation(spark, sf001):
    t = Tables(spark, sf001)
    gaps = G.sample_gaps(t.stores, t.product_range, "2021-01-01", "2021-03-31", 11)
    again = G.sample_gaps(t.stores.repartition(3), t.product_range.repartition(4),
                          "2021-01-01", "2021-03-31", 11)
    assert sorted(gaps.collect()) == sorted(again.collect())
    listed = A.listed_range(t.product_range)
    assert gaps.join(listed, ["stores_id", "product_id"], "left_anti").count() == 0
    sizes = {r.stores_id: r["count"] for r in listed.join(
        t.stores.select("stores_id"), "stores_id", "left_semi").groupBy("stores_id").count().collect()}
    per_day = {r.stores_id: r.avg for r in gaps.groupBy("stores_id", "scanned_date").count()
               .groupBy("stores_id").agg(F.avg("count").alias("avg")).collect()}
    for store, n in sizes.items():
        lo, hi = round(0.085 * n + 1e-9), round(0.15 * n + 1e-9)
        draws = _expected_count(lo, hi)
        distinct = n * (1 - (1 - 1 / n) ** draws)  # repeats collapse
        assert abs(per_day[store] - distinct) / distinct < 0.02


def test_customers_follow_class_ranges(spark, sf001):
    t = Tables(spark, sf001)
    req = G.customer_requests(t.stores, "2021-01-01", "2021-06-30", 3)
    per_day = req.groupBy("sales_date", "stores_id").count().join(
        t.stores.select("stores_id", F.upper(F.trim("format_type_2")).alias("cls")), "stores_id")
    for r in per_day.groupBy("cls").agg(F.min("count").alias("lo"), F.max("count").alias("hi"),
                                        F.avg("count").alias("avg")).collect():
        lo, hi = G.CUSTOMERS.get(r.cls, G.DEFAULT_CUSTOMERS)
        assert lo <= r.lo and r.hi <= hi
        assert abs(r.avg - (lo + hi) / 2) / ((lo + hi) / 2) < 0.03
