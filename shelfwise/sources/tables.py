"""Typed access to the chain's tables stored as Parquet, one folder per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (nothing is inferred)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazily opened tables of one data folder, e.g. ``Tables(spark, d).product``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def city(self) -> DataFrame:
        return self["city"]

    @cached_property
    def category(self) -> DataFrame:
        return self["category"]

    @cached_property
    def product_supplier(self) -> DataFrame:
        return self["product_supplier"]

    @cached_property
    def product_brand(self) -> DataFrame:
        return self["product_brand"]

    @cached_property
    def product(self) -> DataFrame:
        return self["product"]

    @cached_property
    def product_price(self) -> DataFrame:
        return self["product_price"]

    @cached_property
    def stores(self) -> DataFrame:
        return self["stores"]

    @cached_property
    def product_range(self) -> DataFrame:
        return self["product_range"]

    @cached_property
    def scanned_gap(self) -> DataFrame:
        return self["scanned_gap"]

    @cached_property
    def sales_header(self) -> DataFrame:
        return self["sales_header"]

    @cached_property
    def sales_detail(self) -> DataFrame:
        return self["sales_detail"]

    @cached_property
    def baskets(self) -> DataFrame:
        return self["baskets"]
