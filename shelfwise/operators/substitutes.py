"""What customers buy instead of a product that is missing from the shelf.

Two products of one group are compared over the scanned days of every store that lists
both.  No table of pairs, stores and days is formed: days without a gap follow from each
product's totals in the store, so pairs are only made per store, and per day between the
products that were missing and those that were missing or sold.  Both are bounded by the
size of a product group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date
from shelfwise.operators.assortment import listed_known_pairs
from shelfwise.operators.dealing import tasks_for
from shelfwise.operators.review import PAIR, sales_and_gaps
from shelfwise.session import ensure_checkpoint_dir

SHELF = ["stores_id", "grp"]


def group_days(product_range: DataFrame, product: DataFrame, stores: DataFrame,
               scanned_gap: DataFrame, sales_header: DataFrame, sales_detail: DataFrame,
               start: str | dt.date, end: str | dt.date) -> tuple[DataFrame, DataFrame]:
    """The listed products with their group and number of scanned days, and their gaps and
    sales (``missing``, ``units``) on scanned days; a day with neither has no row."""
    in_window = F.col("scanned_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    scanned = scanned_gap.where(in_window).select("stores_id", F.col("scanned_date").alias("sales_date")).distinct()
    listed = (listed_known_pairs(product_range, product, stores)
              .join(product.select("product_id", "grp").where("grp IS NOT NULL").distinct(), "product_id")
              .join(scanned.groupBy("stores_id").agg(F.count("*").alias("scanned")), "stores_id"))
    days = (sales_and_gaps(sales_header, sales_detail, scanned_gap, start, end)
            .join(scanned, ["stores_id", "sales_date"], "left_semi")
            .repartition(tasks_for(sales_detail), *PAIR)
            .join(listed.select(*PAIR, "grp"), PAIR)
            .select(*PAIR, "grp", "sales_date", F.col("gap").isNotNull().alias("missing"),
                    F.coalesce("units", F.lit(0)).alias("units")))
    return listed, days


def gap_substitutes(product_range: DataFrame, product: DataFrame, stores: DataFrame,
                    scanned_gap: DataFrame, sales_header: DataFrame, sales_detail: DataFrame,
                    start: str | dt.date, end: str | dt.date) -> DataFrame:
    """How much more ``substitute_id`` sells on days when ``product_id`` is missing.

    Days on which the substitute itself was missing do not count.  ``uplift`` is the ratio
    of its average sales on missing and on present days; null if it never sold on the latter.
    """
    ensure_checkpoint_dir(product.sparkSession)
    listed, days = group_days(product_range, product, stores, scanned_gap, sales_header,
                              sales_detail, start, end)
    days = days.checkpoint(eager=True)
    totals = days.groupBy(*PAIR).agg(
        F.count_if("missing").alias("gaps"), F.sum(F.when(~F.col("missing"), F.col("units"))).alias("units"))
    shelves = listed.join(totals, PAIR, "left").groupBy(*SHELF).agg(F.collect_list(F.struct(
        "product_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "scanned",
        F.coalesce("units", F.lit(0)).alias("units"))).alias("all"))

    def pairs(groups: DataFrame) -> DataFrame:
        both = groups.select(F.explode("all").alias("a"), "all")
        return both.select("a", F.explode("all").alias("b")).where("a.product_id <> b.product_id")

    # per store: as if the two had never been missing together; per day: where they were
    per_store = pairs(shelves).selectExpr(
        "a.product_id", "b.product_id AS substitute_id", "a.gaps AS days_missing",
        "b.scanned - b.gaps AS days", "0L AS units_missing", "b.units")
    on_day = (days.groupBy(*SHELF, "sales_date")
              .agg(F.collect_list(F.struct("product_id", "missing", "units")).alias("all"))
              .where(F.exists("all", lambda p: p["missing"])))
    per_day = pairs(on_day).where("a.missing").selectExpr(
        "a.product_id", "b.product_id AS substitute_id", "if(b.missing, -1L, 0L) AS days_missing",
        "0L AS days", "if(b.missing, 0L, b.units) AS units_missing", "0L AS units")
    return (per_store.unionByName(per_day).groupBy("product_id", "substitute_id")
            .agg(*(F.sum(c).alias(c) for c in ("days_missing", "days", "units_missing", "units")))
            .withColumn("days_present", F.col("days") - F.col("days_missing"))
            .withColumn("units_present", F.col("units") - F.col("units_missing"))
            .where("days_missing > 0 AND days_present > 0")
            .select("product_id", "substitute_id", "days_missing", "days_present",
                    "units_missing", "units_present",
                    F.when(F.col("units_present") != 0, (F.col("units_missing") / F.col("days_missing"))
                           / (F.col("units_present") / F.col("days_present"))).alias("uplift")))
