"""The wide period reports: one row per label, one column per period.

The long form is aggregated first; only the short list of period labels is
brought to the driver to fix the pivot's columns, so the pivot itself needs
no extra pass over the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, calendar, check_grain, period_label
from shelfwise.functions.text import hungarian
from shelfwise.operators.availability import availability_long
from shelfwise.operators.sales import sales_by_period_long
from shelfwise.sources.tables import Tables

MEASURES = ("unit", "value")


def _pivot(long_df: DataFrame, measure: str, periods: list[str]) -> DataFrame:
    wide = long_df.groupBy("ObjectName").pivot("period", periods).agg(F.first(measure))
    return wide.orderBy(hungarian("ObjectName"), F.col("ObjectName"))


def check_measure(measure: str) -> str:
    m = (measure or "unit").strip().lower()
    if m not in MEASURES:
        raise ValueError(f"unknown measure {measure!r}; use one of {MEASURES}")
    return m


def sales_by_period(t: Tables, start: str | dt.date, end: str | dt.date,
                    grain: str = "d", dimension: str = "dep2",
                    measure: str = "unit") -> DataFrame:
    """Units or value per label, one column per period that has a receipt header.

    The columns come from the headers of the window alone (a small, pruned
    scan); a period whose receipts count no line is an empty column.  With no
    receipts in the window the result has the ``ObjectName`` column only.
    """
    m = check_measure(measure)
    g = check_grain(grain)
    long_df = sales_by_period_long(t.sales_header, t.sales_detail, t.product, t.category,
                                   t.stores, t.city, start, end, g, dimension)
    heads = t.sales_header.filter(F.col("sales_date").between(
        F.lit(as_date(start)), F.lit(as_date(end))))
    periods = sorted(r[0] for r in heads.select(period_label("sales_date", g)).distinct().collect())
    col = "units" if m == "unit" else "value"
    if not periods:
        return long_df.select("ObjectName").limit(0)
    return _pivot(long_df, col, periods)


def window_periods(spark: SparkSession, start: str | dt.date, end: str | dt.date,
                   grain: str) -> list[str]:
    """Every period label of the window, in time order."""
    g = check_grain(grain)
    cal = calendar(spark, as_date(start), as_date(end))
    rows = (cal.groupBy(period_label("Date", g).alias("p"))
            .agg(F.min("Date").alias("first")).orderBy("first").collect())
    return [r[0] for r in rows]


def availability_by_period(t: Tables, start: str | dt.date, end: str | dt.date,
                           grain: str = "d", dimension: str = "dep2") -> DataFrame:
    """Availability (%) per label, one column for every period of the window."""
    long_df = availability_long(t.product_range, t.scanned_gap, t.product, t.category,
                                t.stores, t.city, start, end, grain, dimension)
    return _pivot(long_df, "availability", window_periods(t.spark, start, end, grain))


def weekly_units_dep3(t: Tables, start: str | dt.date = "2021-01-01",
                      end: str | dt.date = "2021-06-30") -> DataFrame:
    """Weekly units by division, department and section: the chain's standard report."""
    return sales_by_period(t, start, end, grain="w", dimension="dep3", measure="unit")
