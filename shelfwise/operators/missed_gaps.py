"""Likely empty shelves that no scan recorded: a listed product stops selling for too long.

A store's open days are numbered, so a pair's sales become a short list of day numbers,
and the stretches without a sale are the steps between them.  These lists are bounded by
the days of the window, whatever the sales.
"""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date
from shelfwise.operators.assortment import listed_known_pairs
from shelfwise.operators.dealing import tasks_for
from shelfwise.operators.review import PAIR, sales_and_gaps, window_days


def least_days(open_days: int, idle_days: int, alpha: Fraction) -> int:
    """The shortest stretch whose chance, (idle_days / open_days) to its length, is at most alpha."""
    def likely(days: int) -> bool:
        return idle_days ** days * alpha.denominator > alpha.numerator * open_days ** days

    if idle_days == 0 or alpha >= 1:
        return 1
    days = max(1, round(math.log(alpha) / math.log(idle_days / open_days)) - 1)
    while likely(days):  # whole numbers decide; the logarithm only says where to begin
        days += 1
    return days


def missed_gaps(sales_header: DataFrame, sales_detail: DataFrame, product_range: DataFrame,
                scanned_gap: DataFrame, product: DataFrame, stores: DataFrame, start: str | dt.date,
                end: str | dt.date, alpha: Fraction = Fraction(1, 1000)) -> DataFrame:
    """Stretches of open days in which a listed product did not sell, less likely than alpha.

    ``chance`` is the share of open days without a sale of the pair, to the power of the
    stretch's days; ``gap_scans`` counts the days on which a scan did find the gap.
    """
    opened = (sales_header.where(F.col("sales_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
              .groupBy("stores_id").agg(F.array_sort(F.collect_set("sales_date")).alias("open")))
    numbered = opened.select("stores_id", F.posexplode("open").alias("at", "sales_date"))
    days = sales_and_gaps(sales_header, sales_detail, scanned_gap, start, end).where("sold OR gap")
    per_pair = (days.join(numbered, ["stores_id", "sales_date"])
                .repartition(tasks_for(sales_detail), *PAIR).groupBy(*PAIR)
                .agg(F.array_sort(F.collect_list(F.when(F.col("sold"), F.col("at")))).alias("sales"),
                     F.collect_list(F.when(F.col("gap"), F.col("at"))).alias("gaps"))
                .where(F.size("sales") > 0)
                .join(listed_known_pairs(product_range, product, stores), PAIR, "left_semi")
                .join(opened, "stores_id")
                .withColumns({"n": F.size("open"), "idle": F.size("open") - F.size("sales")}))
    days = window_days(start, end)
    limits = product.sparkSession.createDataFrame(
        [(n, idle, least) for n in range(1, days + 1) for idle in range(1, n)
         if idle ** n * alpha.denominator <= alpha.numerator * n ** n
         and (least := least_days(n, idle, alpha)) <= idle], "n int, idle int, least int")
    edges = F.concat(F.array(F.lit(-1)), "sales", F.array("n"))
    steps = F.zip_with(edges, F.slice(edges, 2, F.size("sales") + 1),
                       lambda low, high: F.struct(low.alias("low"), high.alias("high")))
    return (per_pair.join(limits, ["n", "idle"])
            .select("*", F.explode(F.filter(steps, lambda s: s["high"] - s["low"] > F.col("least"))).alias("step"))
            .select(*PAIR, F.get("open", F.col("step.low") + 1).alias("from_date"),
                    F.get("open", F.col("step.high") - 1).alias("to_date"),
                    (F.col("step.high") - F.col("step.low") - 1).cast("long").alias("days"),
                    F.size(F.filter("gaps", lambda g: (g > F.col("step.low")) & (g < F.col("step.high"))))
                    .cast("long").alias("gap_scans"), "n", "idle")
            .select(*PAIR, "from_date", "to_date", "days",
                    F.pow(F.col("idle") / F.col("n"), F.col("days")).alias("chance"), "gap_scans"))
