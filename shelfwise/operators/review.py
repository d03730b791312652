"""What every listed product sold, how long it was off the shelf and what that cost.

Sales become one row per store, product and day before they meet the scans, which are
unique per day as well; both are then summed per pair, mostly before the shuffle, so a
product on every receipt is no single task's work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date
from shelfwise.functions.money import line_value
from shelfwise.operators.assortment import listed_known_pairs
from shelfwise.operators.availability import decided_scans
from shelfwise.operators.dealing import tasks_for
from shelfwise.operators.sales import header_lines

PAIR = ["stores_id", "product_id"]
DAY = (*PAIR, "sales_date")


def window_days(start: str | dt.date, end: str | dt.date) -> int:
    return (as_date(end) - as_date(start)).days + 1


def daily_sales(sales_header: DataFrame, sales_detail: DataFrame, start: str | dt.date,
                end: str | dt.date) -> DataFrame:
    """Units and exact value per store, product and day of the window, and whether any line
    sold (unit above 0)."""
    heads = sales_header.where(F.col("sales_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    lines = header_lines(heads, sales_detail, ["stores_id", "sales_date"],
                         ["product_id", "unit", "unit_price", "unit_price_discount"], DAY)
    return lines.groupBy(*DAY).agg(
        F.sum("unit").alias("units"), F.sum(line_value()).alias("value"),
        F.max(F.col("unit") > 0).alias("sold"))


def window_gaps(scanned_gap: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The days of the window on which a scan found a product missing."""
    scans = scanned_gap.where(F.col("scanned_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return decided_scans(scans).where("gap").select(*PAIR, F.col("scanned_date").alias("sales_date"), "gap")


def sales_and_gaps(sales_header: DataFrame, sales_detail: DataFrame, scanned_gap: DataFrame,
                   start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Daily sales beside the days on which a scan found the product missing (``gap``, else null).

    Both are dealt alike, to as many tasks as the receipt lines are worth.
    """
    gaps = window_gaps(scanned_gap, start, end).repartition(tasks_for(sales_detail), *DAY)
    return daily_sales(sales_header, sales_detail, start, end).join(gaps, [*DAY], "full_outer")


def range_review(product_range: DataFrame, product: DataFrame, stores: DataFrame,
                 scanned_gap: DataFrame, sales_header: DataFrame, sales_detail: DataFrame,
                 start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per listed pair: units, value, last_sale, gap_days, lost_units and lost_value.

    What gaps cost is the average of the days without one, times the days with one.  Sales
    on gap days (the product came back, or was scanned too late) count as sales but not in
    that average.  Without a day to judge by, the cost is unknown (null).
    """
    days = sales_and_gaps(sales_header, sales_detail, scanned_gap, start, end)
    on_shelf = F.col("gap").isNull()
    facts = days.groupBy(*PAIR).agg(
        F.sum("units").alias("units"), F.sum("value").alias("value"),
        F.max(F.when(F.col("sold"), F.col("sales_date"))).alias("last_sale"),
        F.count("gap").alias("gap_days"),
        F.sum(F.when(on_shelf, F.col("units"))).alias("shelf_units"),
        F.sum(F.when(on_shelf, F.col("value"))).alias("shelf_value"))
    pairs = listed_known_pairs(product_range, product, stores)
    gap_days, total = F.coalesce("gap_days", F.lit(0)), window_days(start, end)

    def lost(shelf: str):
        average_of = F.coalesce(F.col(shelf).cast("double"), F.lit(0.0))
        return F.when(gap_days < total, gap_days * average_of / (total - gap_days))

    return pairs.join(facts, PAIR, "left").select(
        *PAIR, F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("value", F.lit(0)).cast("decimal(38,8)").alias("value"), "last_sale",
        gap_days.cast("long").alias("gap_days"), lost("shelf_units").alias("lost_units"),
        lost("shelf_value").alias("lost_value"))
