"""On-shelf availability: the share of listed store-product-days without a gap.

The assortment has no dates and a scan is unique per day, store and product
once copies are decided, so the denominator needs no days x pairs grid: it is
``listed pairs x days of the period``.  Only the scans (the facts) are joined
to the listed pairs; labels and periods stay small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, check_grain, day_sequence, period_label
from shelfwise.functions.money import pct_hundredths
from shelfwise.operators.assortment import listed_known_pairs
from shelfwise.operators.labels import label_map, label_side, show_smallest_spelling


_EPOCH = dt.datetime(1970, 1, 1)
_NO_TIME = -(2 ** 62)


def decided_scans(scanned_gap: DataFrame) -> DataFrame:
    """One scan per (scanned_date, stores_id, product_id).

    Of repeated rows the latest ``modified_date`` decides (an empty time is
    the oldest, and a gap wins a tie); an empty flag means a gap.
    """
    # One long orders the copies: the time in microseconds (an empty time
    # lowest), doubled, plus 1 for a gap; a plain max then runs in a hash
    # aggregate with map-side partial results, and the last bit is the flag.
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"),
                              F.col("modified_date"))
    gap = F.coalesce(F.col("gap"), F.lit(True)).cast("long")
    order = F.coalesce(micros * 2, F.lit(_NO_TIME)) + gap
    return (scanned_gap.groupBy("scanned_date", "stores_id", "product_id")
            .agg(F.max(order).alias("o"))
            .select("scanned_date", "stores_id", "product_id",
                    (F.col("o").bitwiseAND(F.lit(1)) == 1).alias("gap")))


def availability_long(product_range: DataFrame, scanned_gap: DataFrame,
                      product: DataFrame, category: DataFrame, stores: DataFrame,
                      city: DataFrame, start: str | dt.date, end: str | dt.date,
                      grain: str = "d", dimension: str = "dep2",
                      fill_no_gap: bool = False) -> DataFrame:
    """Pair-days, gap days and availability per label and period of the window.

    ``gap_days`` (and so ``availability``) is empty when no scan of a listed
    pair fell in that label's period; a scan that found the product makes it 0.
    ``fill_no_gap`` reads a period without scans as fully available instead.
    """
    g = check_grain(grain)
    s, e = as_date(start), as_date(end)
    side = label_side(dimension)
    pairs = listed_known_pairs(product_range, product, stores)
    labels = label_map(dimension, product, category, stores, city).select(side, "label", "label_key")

    # Pairs and gap counts are aggregated per product (or store) first; only
    # those small aggregates meet the labels.
    per_object = pairs.groupBy(side).agg(F.count(F.lit(1)).alias("pairs"))
    per_label = (per_object.join(labels, side)
                 .groupBy("label_key")
                 .agg(F.sum("pairs").alias("pairs"), F.min("label").alias("label")))
    denominators = (per_label
                    .select("label_key", "label", "pairs",
                            F.explode(day_sequence(F.lit(s), F.lit(e))).alias("day"))
                    .groupBy("label_key", "label", "pairs",
                             period_label("day", g).alias("period"))
                    .agg(F.count(F.lit(1)).alias("days"))
                    .select("label_key", "label", "period",
                            (F.col("pairs") * F.col("days")).alias("pair_days")))

    scans = (decided_scans(scanned_gap.filter(
                F.col("scanned_date").between(F.lit(s), F.lit(e))))
             .join(pairs, ["stores_id", "product_id"], "left_semi"))
    gaps_per_object = (scans.groupBy(side, period_label("scanned_date", g).alias("period"))
                       .agg(F.sum(F.col("gap").cast("long")).alias("g")))
    gaps = (gaps_per_object.join(labels.select(side, "label_key"), side)
            .groupBy("label_key", "period").agg(F.sum("g").alias("g")))

    gaps = gaps.withColumnRenamed("label_key", "_gk").withColumnRenamed("period", "_gp")
    out = denominators.join(  # an empty label is a row of its own, so match nulls too
        gaps, denominators["label_key"].eqNullSafe(gaps["_gk"])
        & (denominators["period"] == gaps["_gp"]), "left")
    out = show_smallest_spelling(out)
    if fill_no_gap:
        out = out.withColumn("g", F.coalesce("g", F.lit(0)))
    return out.select(
        "ObjectName", "period", F.col("pair_days").cast("long").alias("pair_days"),
        F.col("g").cast("long").alias("gap_days"),
        pct_hundredths(F.col("pair_days") - F.col("g"), F.col("pair_days")).alias("availability"))


def store_day_availability(product_range: DataFrame, scanned_gap: DataFrame,
                           product: DataFrame, stores: DataFrame,
                           start: str | dt.date, end: str | dt.date,
                           fill_no_gap: bool = False) -> DataFrame:
    """Listed products, gaps found and percentage on shelf per store and day.

    ``fill_no_gap`` reads a day without scans as fully available.
    """
    s, e = as_date(start), as_date(end)
    pairs = listed_known_pairs(product_range, product, stores)
    listed = pairs.groupBy("stores_id").agg(F.count(F.lit(1)).alias("listed"))
    grid = listed.select("stores_id", "listed",
                         F.explode(day_sequence(F.lit(s), F.lit(e))).alias("scanned_date"))
    scans = (decided_scans(scanned_gap.filter(
                F.col("scanned_date").between(F.lit(s), F.lit(e))))
             .join(pairs, ["stores_id", "product_id"], "left_semi")
             .groupBy("stores_id", "scanned_date")
             .agg(F.sum(F.col("gap").cast("long")).alias("gaps")))
    out = grid.join(scans, ["stores_id", "scanned_date"], "left")
    if fill_no_gap:
        out = out.withColumn("gaps", F.coalesce("gaps", F.lit(0)))
    return out.select(
        "stores_id", "scanned_date", F.col("listed").cast("long").alias("listed"),
        F.col("gaps").cast("long").alias("gaps"),
        pct_hundredths(F.col("listed") - F.col("gaps"), F.col("listed")).alias("availability"))
