"""Baskets ingested continuously as tills send them.

The basket files are read as a stream; repeats of a ``basket_id`` are removed
by the stream's own state (no watermark: a late basket is still ingested
under its own sales date, and a repeat is recognised however late it comes).
Each micro-batch is ingested with the batch rules and written as one batch of
the receipt store, keyed by the micro-batch id, so a batch replayed after a
restart is recognised as already committed and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.money import line_value
from shelfwise.operators.receipts import accepted_lines
from shelfwise.plans.ingest import ReceiptStore, ingest_batch
from shelfwise.schemas import TABLES
from shelfwise.sources.batches import BatchStore

TOTALS_PART = T.StructType([
    T.StructField("stores_id", T.LongType()), T.StructField("sales_date", T.DateType()),
    T.StructField("receipts", T.LongType()), T.StructField("lines", T.LongType()),
    T.StructField("units", T.LongType()), T.StructField("value", T.DecimalType(38, 8))])


def basket_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Basket files as a stream, oldest file first, repeats of a message removed."""
    return (file_stream(spark, TABLES["baskets"], source_dir, files_per_batch)
            .dropDuplicates(["basket_id"]))


def file_stream(spark: SparkSession, schema: T.StructType, source_dir: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files as a stream; all new files at once unless a number is given."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def each_batch_once(store: BatchStore, source: str, store_batch: Callable[[DataFrame, str], None]
                    ) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that stores every batch of a stream once.

    A stop between the store's marker and the stream's own commit makes the stream
    repeat the batch.  Its rows are then only computed, since the stream's state must
    advance with every batch, and not stored.
    """
    def handle(rows: DataFrame, batch_id: int) -> None:
        name = f"{source}#{batch_id}"
        if store.markers().where(F.col("source") == name).count():
            rows.write.format("noop").mode("overwrite").save()
            return
        rows = rows.persist()
        try:
            store_batch(rows, name)
        finally:
            rows.unpersist()

    return handle


def start_receipt_stream(spark: SparkSession, source_dir: str, store: ReceiptStore,
                         product: DataFrame, stores: DataFrame, sales_header: DataFrame,
                         sales_detail: DataFrame, checkpoint_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start ingesting the basket stream into ``store``; progress lives in the checkpoint."""

    def store_batch(rows: DataFrame, name: str) -> None:
        ingest_batch(store, rows, product, stores, sales_header, sales_detail,
                     source=name, exclude_seen=False)

    writer = (basket_stream(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(each_batch_once(store, checkpoint_dir, store_batch)).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_sales_totals_stream(spark: SparkSession, source_dir: str, totals: BatchStore,
                              product: DataFrame, stores: DataFrame, checkpoint_dir: str,
                              files_per_batch: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Keep receipt, line, unit and value totals per store and day from the stream.

    Each micro-batch appends its partial totals as one committed batch; the
    running totals are the sum of the committed partials, so a replayed
    batch is never counted twice.
    """

    def store_batch(rows: DataFrame, name: str) -> None:
        batch = totals.start(source=name)
        lines = accepted_lines(rows, product, stores)
        part = (lines.groupBy("stores_id", "sales_date")
                .agg(F.countDistinct("basket_id").alias("receipts"),
                     F.count(F.lit(1)).alias("lines"),
                     F.sum(F.col("unit").cast("long")).alias("units"),
                     F.sum(line_value()).cast("decimal(38,8)").alias("value")))
        totals.write(batch, "totals_part", part)
        totals.commit(batch)

    writer = (basket_stream(spark, source_dir, files_per_batch).writeStream
              .foreachBatch(each_batch_once(totals, checkpoint_dir, store_batch))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def running_totals(totals: BatchStore) -> DataFrame:
    """Current totals per store and sales date: the sum of committed partials."""
    parts = totals.read("totals_part", TOTALS_PART)
    return (parts.groupBy("stores_id", "sales_date")
            .agg(F.sum("receipts").cast("long").alias("receipts"),
                 F.sum("lines").cast("long").alias("lines"),
                 F.sum("units").cast("long").alias("units"),
                 F.sum("value").cast("decimal(38,8)").alias("value")))


def sales_totals(baskets: DataFrame, product: DataFrame, stores: DataFrame) -> DataFrame:
    """The same totals computed in one batch over a whole basket table."""
    lines = accepted_lines(baskets, product, stores)
    return (lines.groupBy("stores_id", "sales_date")
            .agg(F.countDistinct("basket_id").cast("long").alias("receipts"),
                 F.count(F.lit(1)).cast("long").alias("lines"),
                 F.sum(F.col("unit").cast("long")).cast("long").alias("units"),
                 F.sum(line_value()).cast("decimal(38,8)").alias("value")))
