"""Flattened dimensions: category hierarchy, product, store and supplier views,
and the row labels the reports group by."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import flag_is

PRODUCT_DIMENSIONS = ("name", "dep1", "dep2", "dep3", "dep4")
STORE_DIMENSIONS = ("stores_name", "format_type_1", "format_type_2", "city_name")
DIMENSIONS = PRODUCT_DIMENSIONS + STORE_DIMENSIONS


def check_dimension(dimension: str) -> str:
    d = (dimension or "dep2").strip().lower()
    if d not in DIMENSIONS:
        raise ValueError(f"unknown report dimension {dimension!r}; use one of {DIMENSIONS}")
    return d


def _level(category: DataFrame, level: str) -> DataFrame:
    return category.filter(flag_is("level", level))


def category_hierarchy(category: DataFrame) -> DataFrame:
    """One row per product group with its section, department and division.

    A missing parent leaves its name, and everything above it, empty; a code
    known from the child row is still shown.
    """
    grp = _level(category, "GRP").select(
        F.col("code").alias("grp"), F.col("parent_code").alias("sec"),
        F.col("name").alias("GRP_name"))
    sec = _level(category, "SEC").select(
        F.col("code").alias("sec"), F.col("parent_code").alias("dep"),
        F.col("name").alias("SEC_name"))
    dep = _level(category, "DEP").select(
        F.col("code").alias("dep"), F.col("parent_code").alias("div"),
        F.col("name").alias("DEP_name"))
    div = _level(category, "DIV").select(
        F.col("code").alias("div"), F.col("name").alias("DIV_name"))
    return (grp.join(sec, "sec", "left")
            .join(dep, "dep", "left")
            .join(div, "div", "left")
            .select("div", "dep", "sec", "grp", "DIV_name", "DEP_name",
                    "SEC_name", "GRP_name"))


def product_info(product: DataFrame, category: DataFrame, brand: DataFrame,
                 supplier: DataFrame) -> DataFrame:
    """Each product with its four category names, its brand and its own supplier."""
    hier = category_hierarchy(category).select(
        "grp", "DIV_name", "DEP_name", "SEC_name", "GRP_name")
    return (product
            .join(hier, "grp", "left")
            .join(brand.select("brand_id", "brand_name"), "brand_id", "left")
            .join(supplier.select("supplier_id", "supplier_name"), "supplier_id", "left")
            .select("product_id", "product_name", "DIV_name", "DEP_name",
                    "SEC_name", "GRP_name", "brand_name", "supplier_name"))


def store_info(stores: DataFrame, city: DataFrame) -> DataFrame:
    """Each store with its format and the city and country it lies in."""
    place = city.select("city_id", "city_name_ascii", "country_name",
                        "country_code_iso2", "country_code_iso3")
    return (stores.join(place, "city_id", "left")
            .select("stores_id", "stores_name", "format_type_1", "format_type_2",
                    "city_name_ascii", "country_name", "country_code_iso2",
                    "country_code_iso3"))


def supplier_info(supplier: DataFrame, brand: DataFrame, product: DataFrame,
                  exact_count: bool = False) -> DataFrame:
    """Per supplier: its brand names as one text and its number of products.

    Brands are aggregated before the join.  A supplier without products is
    counted as 1, as a count of rows after an outer join would give, unless
    ``exact_count`` asks for 0.
    """
    brands = (brand.filter(F.col("supplier_id").isNotNull())
              .groupBy("supplier_id")
              .agg(F.array_join(F.array_sort(F.collect_list(F.trim("brand_name"))),
                                " -- ").alias("brands")))
    counts = (product.filter(F.col("supplier_id").isNotNull())
              .groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n")))
    return (supplier.join(brands, "supplier_id", "left")
            .join(counts, "supplier_id", "left")
            .select("supplier_id", "supplier_name", "brands",
                    F.coalesce("n", F.lit(0 if exact_count else 1)).cast("long")
                    .alias("number_of_product")))


def product_labels(product: DataFrame, category: DataFrame, dimension: str) -> DataFrame:
    """``(product_id, label)`` for a product dimension; parts are trimmed."""
    d = check_dimension(dimension)
    if d == "name":
        return product.select("product_id", F.trim("product_name").alias("label"))
    hier = category_hierarchy(category).select(
        "grp", "DIV_name", "DEP_name", "SEC_name", "GRP_name")
    names = ["DIV_name", "DEP_name", "SEC_name", "GRP_name"]
    with_names = product.select("product_id", "grp").join(hier, "grp", "left")
    if d == "dep1":
        label = F.trim("DIV_name")
    else:
        depth = int(d[-1])
        label = F.concat_ws("_", *[F.trim(n) for n in names[:depth]])
    return with_names.select("product_id", label.alias("label"))


def store_labels(stores: DataFrame, city: DataFrame, dimension: str) -> DataFrame:
    """``(stores_id, label)`` for a store dimension; parts are trimmed."""
    d = check_dimension(dimension)
    if d == "city_name":
        return (stores.select("stores_id", "city_id")
                .join(city.select("city_id", "city_name_ascii"), "city_id", "left")
                .select("stores_id", F.trim("city_name_ascii").alias("label")))
    return stores.select("stores_id", F.trim(d).alias("label"))


def dimension_labels(product: DataFrame, category: DataFrame, stores: DataFrame,
                     city: DataFrame) -> DataFrame:
    """Every product and store label under each of the nine dimensions."""
    parts = []
    for d in PRODUCT_DIMENSIONS:
        parts.append(product_labels(product, category, d).select(
            F.lit(d).alias("dimension"), F.col("product_id").alias("object_id"), "label"))
    for d in STORE_DIMENSIONS:
        parts.append(store_labels(stores, city, d).select(
            F.lit(d).alias("dimension"), F.col("stores_id").alias("object_id"), "label"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
