"""One sales table from both sources of receipts: loaded files and till baskets.

All lines are judged and written in one pass, dealt into two tables, ``sales`` and
``quarantine``, that one marker makes visible together.  A rerun publishes a new version
in their place, so it adds no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.money import line_value, round4
from shelfwise.operators.dealing import dealt
from shelfwise.operators.dimensions import category_hierarchy
from shelfwise.operators.receipts import accepted_lines
from shelfwise.sources.batches import BatchStore
from shelfwise.sources.tables import Tables

SALES_COLS = ["source", "receipt_id", "line_id", "stores_id", "sales_date", "product_id",
              "div", "dep", "sec", "grp", "unit", "value"]
_LONG = T.LongType()
MART = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("receipt_id", _LONG),
    T.StructField("line_id", _LONG), T.StructField("stores_id", _LONG),
    T.StructField("sales_date", T.DateType()), T.StructField("product_id", _LONG),
    *(T.StructField(level, _LONG) for level in ("div", "dep", "sec", "grp")),
    T.StructField("unit", T.ShortType()), T.StructField("value", T.DecimalType(28, 4)),
    T.StructField("reason", T.StringType()), T.StructField("part", T.StringType())])


def file_lines(sales_header: DataFrame, sales_detail: DataFrame) -> DataFrame:
    """Every distinct line of the loaded files, with its receipt's store and date if known."""
    heads = sales_header.select("sales_id", "stores_id", "sales_date", F.lit(True).alias("headed"))
    lines = sales_detail.select("sales_id", "detail_id", "product_id", "unit", "unit_price", "unit_price_discount")
    heads, lines = dealt("sales_id", heads, lines)
    return (lines.join(heads, "sales_id", "left").dropDuplicates(["sales_id", "detail_id"])
            .withColumnsRenamed({"sales_id": "receipt_id", "detail_id": "line_id"})
            .withColumn("source", F.lit("file")))


def mart_lines(t: Tables) -> DataFrame:
    """Lines of both sources with category codes and value; ``reason`` tells why a line of
    the files is set aside (unknown_header, unknown_store or unknown_product)."""
    till = accepted_lines(t.baskets, t.product, t.stores).select(
        F.col("basket_id").alias("receipt_id"), F.col("line_no").cast("long").alias("line_id"),
        "product_id", "unit", "unit_price", "unit_price_discount", "stores_id", "sales_date",
        F.lit(True).alias("headed"), F.lit("till").alias("source"))
    codes = category_hierarchy(t.category).select("div", "dep", "sec", "grp")
    products = (t.product.select("product_id", F.col("grp").alias("own")).dropDuplicates(["product_id"])
                .join(codes, F.col("own") == F.col("grp"), "left").drop("own")
                .withColumn("sold", F.lit(True)))
    stores = t.stores.select("stores_id", F.lit(True).alias("placed")).distinct()
    reason = (F.when(F.col("headed").isNull(), "unknown_header").when(F.col("placed").isNull(), "unknown_store")
              .when(F.col("sold").isNull(), "unknown_product"))
    rows = (file_lines(t.sales_header, t.sales_detail).unionByName(till)
            .join(products, "product_id", "left").join(stores, "stores_id", "left")
            .withColumns({"value": round4(line_value()), "reason": reason}))
    part = F.when(F.col("reason").isNull(), "sales").otherwise("quarantine")
    return rows.withColumn("part", part).select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in MART))


class SalesMart:
    """The published tables ``sales`` and ``quarantine`` under a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = BatchStore(spark, root)

    def publish(self, t: Tables) -> None:
        """Build both tables anew and replace what was published before."""
        batch = self.store.start()
        mart_lines(t).write.partitionBy("part").parquet(self.store.path(batch, "lines"))
        self.store.commit(batch, {"replaces": ["lines"]})

    def _part(self, name: str) -> DataFrame:
        lines = self.store.latest("lines", MART)
        if lines is None:
            lines = self.store.spark.createDataFrame([], MART)
        return lines.where(F.col("part") == name)

    def sales(self) -> DataFrame:
        return self._part("sales").select(*SALES_COLS)

    def quarantine(self) -> DataFrame:
        """File lines that refer to no known header, store or product, with the reason."""
        return self._part("quarantine").select(*SALES_COLS, "reason")
