"""Calendar and period-label expressions of the reports.

Weeks are not ISO weeks: they start on Sunday and 1 January is always in
week 1, so a year has 53 or 54 weeks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAINS = ("d", "w", "m", "q", "y")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sunday_week(date: Column | str) -> Column:
    """Week of the year, weeks starting on Sunday, 1 January in week 1 (1-54)."""
    d = _col(date)
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))  # Sunday = 1 .. Saturday = 7
    return ((F.dayofyear(d) + jan1_weekday - 2) / 7).cast("int") + 1


def period_label(date: Column | str, grain: str) -> Column:
    """Report period of a date: 2021-01-03, 2021-W-02, 2021-M-01, 2021-Q-1, Y-2021."""
    d = _col(date)
    grain = check_grain(grain)
    year = F.year(d).cast("string")
    if grain == "d":
        return F.date_format(d, "yyyy-MM-dd")
    if grain == "w":
        return F.concat(year, F.lit("-W-"), F.lpad(sunday_week(d).cast("string"), 2, "0"))
    if grain == "m":
        return F.concat(year, F.lit("-M-"), F.lpad(F.month(d).cast("string"), 2, "0"))
    if grain == "q":
        return F.concat(year, F.lit("-Q-"), F.quarter(d).cast("string"))
    return F.concat(F.lit("Y-"), year)


def check_grain(grain: str) -> str:
    g = (grain or "d").strip().lower()
    if g not in GRAINS:
        raise ValueError(f"unknown period grain {grain!r}; use one of {GRAINS}")
    return g


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).replace(".", "-"))


def day_sequence(start: Column, end: Column) -> Column:
    """Days from ``start`` to ``end`` inclusive; only ``start`` when reversed."""
    return F.sequence(start, F.greatest(start, end), F.expr("INTERVAL 1 DAY"))


def calendar(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day between two dates, both ends included (column ``Date``).

    With the end before the start the calendar holds the start date alone.
    """
    s, e = as_date(start), as_date(end)
    one = spark.range(1).select(
        F.lit(s).alias("s"), F.lit(e).alias("e"))
    return one.select(F.explode(day_sequence(F.col("s"), F.col("e"))).alias("Date"))
