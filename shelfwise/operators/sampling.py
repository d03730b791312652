"""Repeatable random baskets, shelf gaps and simulated trading.

Every draw is a hash of the seed, a purpose tag and the keys of what is
drawn (see :mod:`shelfwise.functions.randomness`), so the same seed and
inputs give the same rows under any partitioning.  Loops of the original
procedures become ``explode(sequence(...))`` over whole tables: one row per
basket request, per draw, per store-day or per customer.

The number of draws follows the procedures' loop, whose bound is redrawn on
every pass: the count is the first ``k`` with ``k > d_k``, minus 1, so counts
cluster near the lower bound.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, day_sequence
from shelfwise.functions.randomness import redraw_count, uniform_int
from shelfwise.functions.text import class_is
from shelfwise.operators.assortment import listed_range, range_position
from shelfwise.operators.dimensions import category_hierarchy

BASKET_BOUNDS = (8, 50)
JSON_BASKET_BOUNDS = (12, 65)
GAP_SHARE = ("0.085", "0.15")
# Customers per store and day by size class; any other class draws as SM.
CUSTOMERS = {"SM": (45, 75), "MM": (75, 125), "HM": (150, 225)}
DEFAULT_CUSTOMERS = (45, 75)
DEFAULT_COUNTRY = 101


def upto(n: F.Column) -> F.Column:
    """``[1, 2, ..., n]``, empty for ``n < 1`` (``sequence(1, 0)`` would count down)."""
    return F.when(n >= 1, F.sequence(F.lit(1), n.cast("int")))


def product_id_bounds(product: DataFrame) -> tuple[int, int]:
    """Lowest and highest product id of the catalogue (two aggregate values)."""
    row = product.agg(F.min("product_id"), F.max("product_id")).first()
    return int(row[0]), int(row[1])


def unit_limits(product: DataFrame, category: DataFrame) -> DataFrame:
    """Largest unit count a basket line may draw, by category, first match wins."""
    hier = category_hierarchy(category).select("grp", "div", "dep")
    top = (F.when(F.col("div") == 3, 1)
           .when(F.col("dep").isin(21, 22), 5)
           .when(F.col("dep").between(23, 26), 2)
           .otherwise(1))
    return product.select("product_id", "grp").join(hier, "grp", "left").select(
        "product_id", top.alias("max_unit"))


def current_prices(product_price: DataFrame, country_id: int) -> DataFrame:
    """One price per product for a country: the lowest of repeated keys."""
    return (product_price.filter(F.col("country_id") == F.lit(int(country_id)))
            .groupBy("product_id").agg(F.min("price").alias("unit_price")))


def draw_products(requests: DataFrame, keys: Sequence[str], seed: int,
                  bounds: tuple[int, int], pid_bounds: tuple[int, int]) -> DataFrame:
    """Distinct drawn product ids per request (the request's keys kept)."""
    lo, hi = bounds
    counted = requests.select(*keys, redraw_count(seed, "count", keys, lo, hi).alias("_n"))
    draws = counted.select(*keys, F.explode(upto(F.col("_n"))).alias("draw"))
    pid = uniform_int(seed, "product", [*keys, "draw"], pid_bounds[0], pid_bounds[1])
    return draws.select(*keys, pid.alias("product_id")).distinct()


def basket_lines(requests: DataFrame, keys: Sequence[str], seed: int,
                 bounds: tuple[int, int], product: DataFrame, category: DataFrame,
                 product_range: DataFrame, product_price: DataFrame, country_id: int,
                 scanned_gap: DataFrame | None = None) -> DataFrame:
    """Lines of drawn baskets: listed products with drawn units (0 dropped) and prices.

    ``requests`` needs ``stores_id`` (and ``sales_date`` when ``scanned_gap``
    is given: a product with any scan row that store and day is left out).
    """
    drawn = draw_products(requests, keys, seed, bounds, product_id_bounds(product))
    drawn = drawn.join(listed_range(product_range), ["stores_id", "product_id"], "left_semi")
    if scanned_gap is not None:
        scans = scanned_gap.select(F.col("scanned_date").alias("sales_date"),
                                   "stores_id", "product_id")
        drawn = drawn.join(scans, ["sales_date", "stores_id", "product_id"], "left_anti")
    limits = unit_limits(product, category)
    lines = drawn.join(limits, "product_id", "left").withColumn(
        "unit", uniform_int(seed, "unit", [*keys, "product_id"], 0,
                            F.coalesce(F.col("max_unit"), F.lit(1))))
    lines = lines.filter(F.col("unit") != 0)
    prices = current_prices(product_price, country_id)
    return lines.join(prices, "product_id", "left").select(
        *keys, "product_id", F.col("unit").cast("smallint").alias("unit"),
        "unit_price", F.lit(0).alias("unit_price_discount"))


def sample_baskets(product: DataFrame, category: DataFrame, product_range: DataFrame,
                   product_price: DataFrame, stores_id: int, seed: int,
                   country_id: int = DEFAULT_COUNTRY) -> DataFrame:
    """A random basket for one store from its listed assortment."""
    request = product.sparkSession.range(1).select(F.lit(int(stores_id)).cast("long").alias("stores_id"))
    lines = basket_lines(request, ["stores_id"], seed, BASKET_BOUNDS, product, category,
                         product_range, product_price, country_id)
    return lines.select("product_id", "unit", "unit_price", "unit_price_discount")


def baskets_as_json(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One JSON array text per request, lines ordered by product id."""
    items = F.array_sort(F.collect_list(F.struct(
        "product_id", "unit", "unit_price", "unit_price_discount")))
    grouped = lines.groupBy(*keys).agg(items.alias("items")) if keys else lines.agg(items.alias("items"))
    return grouped.select(*keys, F.when(F.size("items") > 0, F.to_json("items")).alias("basket"))


def sample_baskets_json(product: DataFrame, category: DataFrame, product_range: DataFrame,
                        product_price: DataFrame, scanned_gap: DataFrame,
                        sales_date: str | dt.date, stores_id: int, seed: int,
                        country_id: int = DEFAULT_COUNTRY) -> DataFrame:
    """A random basket for one store and day, without that day's scanned gaps, as JSON."""
    request = product.sparkSession.range(1).select(
        F.lit(as_date(sales_date)).alias("sales_date"),
        F.lit(int(stores_id)).cast("long").alias("stores_id"))
    lines = basket_lines(request, ["sales_date", "stores_id"], seed, JSON_BASKET_BOUNDS,
                         product, category, product_range, product_price, country_id,
                         scanned_gap)
    return baskets_as_json(lines.drop("sales_date", "stores_id"), [])


def sample_gaps(stores: DataFrame, product_range: DataFrame, start: str | dt.date,
                end: str | dt.date, seed: int) -> DataFrame:
    """Random shelf gaps for every store and day, drawn from the listed range.

    Per store-day the draw count lies between 8.5% and 15% of the listed
    range (rounded half away from zero); positions are uniform over 1..n and
    repeats collapse.  A store-day's draws stay in one array until they are distinct,
    and the gaps, by far the larger side, are joined by a merge.
    """
    s, e = as_date(start), as_date(end)
    positions = range_position(product_range)
    sizes = (positions.groupBy("stores_id").agg(F.count(F.lit(1)).alias("n"))
             .join(stores.select("stores_id"), "stores_id", "left_semi"))
    lo_share = F.lit(GAP_SHARE[0]).cast("decimal(4,3)")
    hi_share = F.lit(GAP_SHARE[1]).cast("decimal(4,3)")
    days = sizes.select(
        "stores_id", "n", F.explode(day_sequence(F.lit(s), F.lit(e))).alias("scanned_date"))
    # few bytes that become very many rows, so the number of tasks is given
    tasks = int(stores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = days.repartition(tasks, "scanned_date", "stores_id").select(
        "*", F.round(F.col("n") * lo_share, 0).cast("long").alias("lo"),
        F.round(F.col("n") * hi_share, 0).cast("long").alias("hi"))
    keys = ["scanned_date", "stores_id"]
    counted = days.select(*keys, "n", redraw_count(seed, "gap_count", keys, F.col("lo"),
                                                   F.col("hi")).alias("_k"))
    drawn = F.transform(upto(F.col("_k")), lambda draw: uniform_int(
        seed, "gap_position", [*keys, draw], 1, F.col("n")))
    picked = counted.select(*keys, F.explode(F.array_distinct(drawn)).alias("rw_number"))
    return picked.hint("merge").join(positions, ["stores_id", "rw_number"]).select(
        "scanned_date", "stores_id", "product_id")


def customer_requests(stores: DataFrame, start: str | dt.date, end: str | dt.date,
                      seed: int) -> DataFrame:
    """One row per simulated customer: (sales_date, stores_id, receipt_no)."""
    s, e = as_date(start), as_date(end)
    lo = F.lit(DEFAULT_CUSTOMERS[0])
    hi = F.lit(DEFAULT_CUSTOMERS[1])
    for cls, (a, b) in reversed(list(CUSTOMERS.items())):
        lo = F.when(class_is("format_type_2", cls), F.lit(a)).otherwise(lo)
        hi = F.when(class_is("format_type_2", cls), F.lit(b)).otherwise(hi)
    days = stores.select("stores_id", lo.alias("lo"), hi.alias("hi"),
                         F.explode(day_sequence(F.lit(s), F.lit(e))).alias("sales_date"))
    customers = uniform_int(seed, "customers", ["sales_date", "stores_id"], F.col("lo"), F.col("hi"))
    counted = days.select("sales_date", "stores_id", customers.alias("_c"))
    return counted.select("sales_date", "stores_id", F.explode(upto(F.col("_c"))).alias("receipt_no"))
