"""Text matching and ordering under the catalogue's collation.

Equality ignores case and trailing blanks but not accents; order is
Hungarian alphabetical order (ICU ``hu`` tailoring: cs, dz, dzs, gy, ly, ny,
sz, ty and zs are letters of their own), case ignored, accents secondary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import hungarian, text_key


def collated_match(product: DataFrame) -> DataFrame:
    """Products whose name equals another product's name under the collation."""
    keyed = product.select("product_id", "product_name", text_key("product_name").alias("k"))
    groups = (keyed.groupBy("k")
              .agg(F.min("product_name").alias("shown_name"),
                   F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") > 1))
    return keyed.join(groups, "k").select(
        "product_id", "product_name", "shown_name",
        F.col("group_size").cast("long").alias("group_size"))


def sort_collated(stores: DataFrame) -> DataFrame:
    """Store labels with their rank in Hungarian order; equal labels share a rank.

    The labels are a dimension (one per distinct store name), so ranking them
    in one ordered window is bounded by the number of stores.
    """
    labels = (stores.select(F.trim("stores_name").alias("label"))
              .groupBy(text_key("label").alias("k"))
              .agg(F.min("label").alias("label")))
    w = Window.orderBy(hungarian("label"))
    return labels.select("label", F.rank().over(w).cast("long").alias("position"))
