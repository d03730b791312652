"""Named tables and views that analysts can query with SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import dimensions as D
from shelfwise.schemas import BUSINESS_TABLES


def register_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register the business tables and the four dimension views by name.

    Returns one row per registered name with its kind and row count.
    """
    for t in BUSINESS_TABLES:
        tables[t].createOrReplaceTempView(t)
    views = {
        "category_hierarchy": D.category_hierarchy(spark.table("category")),
        "product_info": D.product_info(spark.table("product"), spark.table("category"),
                                       spark.table("product_brand"),
                                       spark.table("product_supplier")),
        "store_info": D.store_info(spark.table("stores"), spark.table("city")),
        "supplier_info": D.supplier_info(spark.table("product_supplier"),
                                         spark.table("product_brand"), spark.table("product")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    parts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("name"), F.lit(kind).alias("kind"),
                     F.col("rows").cast("long").alias("rows"))
             for kind, names in (("table", BUSINESS_TABLES), ("view", list(views)))
             for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
