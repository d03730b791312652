"""Products that customers buy together.

A pair can only be frequent if both its products are, so rare products leave every
receipt before pairs are formed: a long receipt then holds no more pairs than frequent
products allow, of which there are few at any number of receipts.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir


def bought_together(sales_detail: DataFrame, min_support: Fraction = Fraction(1, 1000)) -> DataFrame:
    """Pairs of products that share at least ``min_support`` of all receipts.

    A product is on a receipt if a line there has a unit above 0.  ``lift`` tells how many
    times more often the two meet than if customers chose them independently.
    """
    ensure_checkpoint_dir(sales_detail.sparkSession)
    items = (sales_detail.where("unit > 0").select("sales_id", "product_id")
             .repartition("sales_id").distinct().checkpoint(eager=True))
    receipts = items.groupBy("sales_id").agg(F.count("*")).count()

    def often(n: str) -> Column:
        enough = -(-min_support.numerator * receipts // min_support.denominator)
        return F.col(n) >= enough

    # their receipts add up to all lines, so there are at most lines per receipt / min_support of them
    products = items.groupBy("product_id").agg(F.count("*").alias("receipts")).where(often("receipts"))
    products = products.checkpoint(eager=True)
    frequent = (items.join(products, "product_id", "left_semi").groupBy("sales_id")
                .agg(F.sort_array(F.collect_list("product_id")).alias("products")))
    pairs = (frequent.select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(F.expr("slice(products, at + 2, size(products))")).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("receipts_both"))
             .where(often("receipts_both")))
    for side in ("a", "b"):
        pairs = pairs.join(products.toDF(f"product_{side}", f"receipts_{side}"), f"product_{side}")
    single = F.col("receipts_a").cast("double") * F.col("receipts_b")
    return pairs.select("product_a", "product_b", "receipts_a", "receipts_b", "receipts_both",
                        (F.col("receipts_both").cast("double") * receipts / single).alias("lift"))
