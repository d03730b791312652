"""Products that a store does not list, with what they would sell there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.assortment import listed_known_pairs
from shelfwise.operators.review import PAIR, daily_sales
from shelfwise.session import ensure_checkpoint_dir

#: Parts that the catalogue is dealt into when every store is compared with it.
BLOCKS = 64


def range_candidates(product_range: DataFrame, product: DataFrame, stores: DataFrame,
                     sales_header: DataFrame, sales_detail: DataFrame, start: str | dt.date,
                     end: str | dt.date) -> DataFrame:
    """One row per store and product that it does not list but another store does.

    ``expected_units`` is the product's share of all units sold in the stores that list it,
    applied to all units of this store; null if those stores sold nothing.
    """
    ensure_checkpoint_dir(product.sparkSession)
    sold = (daily_sales(sales_header, sales_detail, start, end).groupBy(*PAIR)
            .agg(F.sum("units").alias("units")).checkpoint(eager=True))
    totals = (stores.select("stores_id").distinct()
              .join(sold.groupBy("stores_id").agg(F.sum("units").alias("total")), "stores_id", "left")
              .select("stores_id", F.coalesce("total", F.lit(0)).alias("total")))
    listed = listed_known_pairs(product_range, product, stores).checkpoint(eager=True)
    elsewhere = (listed.join(sold, PAIR, "left").join(totals, "stores_id").groupBy("product_id")
                 .agg(F.count("*").alias("stores_listing"),
                      (F.coalesce(F.sum("units"), F.lit(0)) / F.nullif(F.sum("total"), F.lit(0))).alias("share"))
                 .withColumn("block", F.pmod("product_id", F.lit(BLOCKS)).cast("int")))
    # the result has a row for nearly every store and product, dealt over tasks by block
    blocks = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    return (totals.select("*", blocks).join(elsewhere, "block").join(listed, PAIR, "left_anti")
            .select(*PAIR, "stores_listing", (F.col("share") * F.col("total")).alias("expected_units")))
