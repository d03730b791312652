"""A store's assortment (its range) and assortment depth by store format.

A (store, product) pair is listed when any of its range rows has flag ``R``
or no flag (the default is ``R``), ignoring case and trailing blanks.  Pairs
whose only rows say ``D`` are delisted; other flags count as neither.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import class_is, flag_is, listed_flag
from shelfwise.operators.dimensions import category_hierarchy
from shelfwise.schemas import SIZE_CLASSES


def listed_range(product_range: DataFrame, stores_id: int | None = None) -> DataFrame:
    """Listed (store, product) pairs, optionally of one store; one row per pair."""
    rows = product_range.filter(listed_flag("range"))
    if stores_id is not None:
        rows = rows.filter(F.col("stores_id") == F.lit(int(stores_id)))
    return rows.select("stores_id", "product_id").distinct()


def listed_known_pairs(product_range: DataFrame, product: DataFrame,
                       stores: DataFrame) -> DataFrame:
    """Listed pairs whose product and store both exist."""
    return (listed_range(product_range)
            .join(product.select("product_id"), "product_id", "left_semi")
            .join(stores.select("stores_id"), "stores_id", "left_semi"))


def range_position(product_range: DataFrame) -> DataFrame:
    """Numbers each store's listed products 1..n by ascending product id.

    The window is partitioned by store, so a task holds at most one store's
    listed range, which is bounded by the catalogue and not by the facts.
    """
    w = Window.partitionBy("stores_id").orderBy("product_id")
    return listed_range(product_range).select(
        "stores_id", "product_id", F.row_number().over(w).cast("long").alias("rw_number"))


def pair_flags(product_range: DataFrame, product: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per known pair: listed, else delisted; pairs that are neither dropped."""
    pairs = (product_range
             .groupBy("stores_id", "product_id")
             .agg(F.max(listed_flag("range").cast("int")).alias("is_listed"),
                  F.max(flag_is("range", "D").cast("int")).alias("is_delisted")))
    pairs = (pairs.join(product.select("product_id"), "product_id", "left_semi")
             .join(stores.select("stores_id"), "stores_id", "left_semi"))
    return pairs.select(
        "stores_id", "product_id",
        (F.col("is_listed") == 1).alias("listed"),
        ((F.col("is_listed") == 0) & (F.col("is_delisted") == 1)).alias("delisted"),
    ).filter(F.col("listed") | F.col("delisted"))


def assortment_by_store(product_range: DataFrame, product: DataFrame,
                        stores: DataFrame) -> DataFrame:
    """Listed and delisted product counts per store and product group."""
    flags = pair_flags(product_range, product, stores)
    return (flags.join(product.select("product_id", "grp"), "product_id")
            .groupBy("stores_id", "grp")
            .agg(F.sum(F.col("listed").cast("long")).alias("listed"),
                 F.sum(F.col("delisted").cast("long")).alias("delisted")))


def assortment_by_format(product: DataFrame, category: DataFrame,
                         product_range: DataFrame, stores: DataFrame) -> DataFrame:
    """Per product group: catalogue size and average listed count per size class.

    For each class the average is over stores of that class that list at
    least one product of the group, truncated to an integer; it is empty
    when no such store exists.
    """
    hier = category_hierarchy(category)
    groups = (product.join(hier.select("grp"), "grp", "left_semi")
              .groupBy("grp").agg(F.count(F.lit(1)).alias("number_of_product")))
    per_store = (listed_known_pairs(product_range, product, stores)
                 .join(product.select("product_id", "grp"), "product_id")
                 .groupBy("stores_id", "grp").agg(F.count(F.lit(1)).alias("n")))
    classes = stores.select(
        "stores_id",
        F.coalesce(*[F.when(class_is("format_type_2", c), F.lit(c)) for c in SIZE_CLASSES]
                   ).alias("size_class"))
    per_class = (per_store.join(classes.filter(F.col("size_class").isNotNull()), "stores_id")
                 .groupBy("grp")
                 .pivot("size_class", SIZE_CLASSES)
                 .agg(F.expr("sum(n) div count(n)")))
    out = (groups.join(hier, "grp", "left").join(per_class, "grp", "left")
           .orderBy("div", "dep", "sec", "grp"))
    return out.select(
        "DIV_name", "DEP_name", "SEC_name", "GRP_name",
        F.col("number_of_product").cast("long").alias("number_of_product"),
        *[F.col(c).cast("long").alias(f"number_of_{c}") for c in SIZE_CLASSES])
