"""Simulated trading and shelf scans written as stored facts.

Customers per store and day are drawn by size class, each draws a basket as
the JSON basket sampler does (no products scanned missing that day), and the
baskets pass the ingestion rules: a basket without lines is skipped and one
with a line lacking a price, or a price outside the line money type, is
rejected whole.  Accepted receipts get dense ids after the stored maxima.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.money import line_value, round4
from shelfwise.operators.keys import fixed_layout, max_id, number_rows
from shelfwise.operators.sampling import (
    DEFAULT_COUNTRY, JSON_BASKET_BOUNDS, basket_lines, customer_requests, sample_gaps)
from shelfwise.schemas import SMALLMONEY_MAX
from shelfwise.sources.batches import BatchStore

KEYS = ["sales_date", "stores_id", "receipt_no"]


def sample_receipt_lines(stores: DataFrame, product: DataFrame, category: DataFrame,
                         product_range: DataFrame, product_price: DataFrame,
                         scanned_gap: DataFrame, start: str | dt.date, end: str | dt.date,
                         seed: int, country_id: int = DEFAULT_COUNTRY) -> DataFrame:
    """Stored lines of the simulated receipts, one row per receipt and product."""
    requests = customer_requests(stores, start, end, seed)
    lines = basket_lines(requests, KEYS, seed, JSON_BASKET_BOUNDS, product, category,
                         product_range, product_price, country_id, scanned_gap)
    bad = (F.col("unit_price").isNull()
           | (F.col("unit_price") > F.lit(SMALLMONEY_MAX).cast("decimal(19,4)")))
    kept = lines.withColumn("_bad", F.max(bad).over(Window.partitionBy(*KEYS))).where("not _bad")
    return kept.select(*KEYS, "product_id", F.col("unit").cast("smallint").alias("unit"),
                       F.col("unit_price").cast("decimal(10,4)").alias("unit_price"),
                       F.col("unit_price_discount").cast("decimal(10,4)").alias("unit_price_discount"))


def write_sample_receipts(store: BatchStore, lines: DataFrame, sales_header: DataFrame,
                          sales_detail: DataFrame, loaded_at: dt.datetime | None = None,
                          batch: int | None = None) -> int:
    """Write simulated receipts as header and line rows with new ids; returns the batch.

    Ids continue after the given tables and after the store's earlier batches.
    """
    started = store.start(batch)
    if started is None:
        return int(batch)
    batch, high = started, store.last_meta() or {}
    top_sales = max(max_id(sales_header, "sales_id"), high.get("max_sales_id", 0))
    top_detail = max(max_id(sales_detail, "detail_id"), high.get("max_detail_id", 0))
    ts = F.lit(loaded_at or dt.datetime.now()).cast("timestamp_ntz")
    heads = (lines.groupBy(*KEYS)
             .agg(round4(F.sum(line_value())).cast("decimal(19,4)").alias("sub_total")))
    heads = number_rows(fixed_layout(heads, KEYS), "sales_id", top_sales)
    detail = number_rows(fixed_layout(lines, [*KEYS, "product_id"]), "detail_id",
                         top_detail)
    detail = detail.join(heads.select(*KEYS, "sales_id"), KEYS)
    store.write(batch, "sales_header", heads.select(
        "sales_id", "stores_id", "sales_date", "sub_total", ts.alias("modified_date")))
    store.write(batch, "sales_detail", detail.select(
        "detail_id", "sales_id", "product_id", "unit", "unit_price", "unit_price_discount",
        ts.alias("modified_date")))
    store.commit(batch, {"max_sales_id": max(top_sales, max_id(heads, "sales_id")),
                         "max_detail_id": max(top_detail, max_id(detail, "detail_id"))})
    return batch


def write_sample_gaps(store: BatchStore, stores: DataFrame, product_range: DataFrame,
                      start: str | dt.date, end: str | dt.date, seed: int,
                      loaded_at: dt.datetime | None = None, batch: int | None = None) -> DataFrame:
    """Append drawn gaps as scanned_gap rows with gap true; returns the drawn rows."""
    started = store.start(batch)
    batch = int(batch) if started is None else started
    gaps = sample_gaps(stores, product_range, start, end, seed)
    if started is not None:
        ts = F.lit(loaded_at or dt.datetime.now()).cast("timestamp_ntz")
        store.write(batch, "scanned_gap", gaps.select(
            "scanned_date", "stores_id", "product_id", F.lit(True).alias("gap"),
            ts.alias("modified_date")))
        store.commit(batch)
    return store.spark.read.parquet(store.committed_path(batch, "scanned_gap")).select(
        "scanned_date", "stores_id", "product_id")
