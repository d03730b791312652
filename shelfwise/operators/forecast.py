"""Expected units per store, department and day, as a basis for ordering.

A store's customers follow the week in much the same way in every department, while a
department's level is its own.  So every series gets its level from its own recent weeks,
later ones counting more, and its weekly shape from the whole store.  Sums and weights are
whole numbers until the last division, so partitioning cannot change a forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date
from shelfwise.operators.dimensions import category_hierarchy
from shelfwise.operators.sales import header_lines
from shelfwise.session import ensure_checkpoint_dir

SERIES = ["stores_id", "dep"]


def department_days(sales_header: DataFrame, sales_detail: DataFrame, product: DataFrame,
                    category: DataFrame, stores: DataFrame, last: str | dt.date) -> DataFrame:
    """Units per store, department and day up to ``last``; days without lines have no row."""
    departments = (product.join(category_hierarchy(category), "grp").where("dep IS NOT NULL")
                   .select("product_id", "dep"))
    heads = (sales_header.where(F.col("sales_date") <= F.lit(as_date(last)))
             .join(stores.select("stores_id"), "stores_id", "left_semi"))
    lines = header_lines(heads, sales_detail, ["stores_id", "sales_date"], ["product_id", "unit"])
    return (lines.join(departments, "product_id").groupBy(*SERIES, "sales_date")
            .agg(F.sum("unit").alias("units")))


def demand_forecast(sales_header: DataFrame, sales_detail: DataFrame, product: DataFrame,
                    category: DataFrame, stores: DataFrame, cutoff: str | dt.date,
                    horizon: int = 28, weeks: int = 16) -> DataFrame:
    """One row per day of the horizon for each store and department with a line up to ``cutoff``.

    The last ``weeks`` weeks are looked at, or as many as the store has been open.
    """
    cutoff = as_date(cutoff)
    ensure_checkpoint_dir(sales_header.sparkSession)
    days = department_days(sales_header, sales_detail, product, category, stores, cutoff)
    days = days.checkpoint(eager=True)  # small: one row per series and day
    open_weeks = F.floor((F.datediff(F.lit(cutoff), F.min("sales_date")) + 1) / 7)
    history = days.groupBy("stores_id").agg(F.greatest(F.lit(1), F.least(F.lit(weeks), open_weeks)).alias("weeks"))
    recent = (days.withColumn("ago", F.floor(F.datediff(F.lit(cutoff), "sales_date") / 7))
              .join(history, "stores_id"))
    counted = F.when(F.col("ago") < F.col("weeks"), F.col("units")).otherwise(0)

    level = recent.groupBy(*SERIES).agg(
        F.sum(counted * (F.col("weeks") - F.col("ago"))).alias("weighted"), F.first("weeks").alias("weeks"))
    weekday = F.dayofweek("sales_date").alias("weekday")
    shape = recent.groupBy("stores_id", weekday).agg(F.sum(counted).alias("on_day"))
    shape = shape.join(shape.groupBy("stores_id").agg(F.sum("on_day").alias("in_week")), "stores_id")

    ahead = F.explode(F.sequence(F.lit(cutoff + dt.timedelta(1)), F.lit(cutoff + dt.timedelta(horizon))))
    rows = level.select("*", ahead.alias("sales_date")).withColumn("weekday", F.dayofweek("sales_date"))
    per_week = F.col("weighted") * 2 / (F.col("weeks") * (F.col("weeks") + 1))
    share = F.when(F.col("in_week") > 0, F.col("on_day") / F.col("in_week"))
    return rows.join(shape, ["stores_id", "weekday"], "left").select(
        *SERIES, "sales_date", F.greatest(F.lit(0.0), F.coalesce(per_week * share, F.lit(0.0))).alias("forecast"))
