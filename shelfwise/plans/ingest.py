"""Receipt ingestion: accepted baskets become one header and its lines.

The job excludes baskets already recorded in the store's ledger (so running
it again over the same baskets adds nothing), validates the rest, gives
accepted baskets dense ``sales_id`` values ordered by date, store and
basket, gives their lines dense ``detail_id`` values in the same order, and
writes headers, lines, rejects and the ledger as one batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.dealing import dealt
from shelfwise.operators.keys import fixed_layout, max_id, number_rows, sum_before
from shelfwise.operators.receipts import (
    STORED_LINE_COLS, accepted_lines, basket_outcomes, checked_lines, distinct_baskets)
from shelfwise.schemas import TABLES
from shelfwise.sources.batches import BatchStore

LEDGER = T.StructType([
    T.StructField("basket_id", T.LongType()), T.StructField("sales_id", T.LongType()),
    T.StructField("outcome", T.StringType()), T.StructField("reason", T.StringType())])
RECEIPT_LINES = T.StructType([
    T.StructField("basket_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("sales_id", T.LongType()), T.StructField("stores_id", T.LongType()),
    T.StructField("sales_date", T.DateType()), T.StructField("product_id", T.LongType()),
    T.StructField("unit", T.ShortType()), T.StructField("unit_price", T.DecimalType(10, 4)),
    T.StructField("unit_price_discount", T.DecimalType(10, 4)),
    T.StructField("sub_total", T.DecimalType(19, 4)), T.StructField("detail_id", T.LongType())])
REJECTS = T.StructType([
    T.StructField("basket_id", T.LongType()), T.StructField("outcome", T.StringType()),
    T.StructField("reason", T.StringType())])


def assign_receipt_ids(lines: DataFrame, first_sales_after: int,
                       first_detail_after: int) -> DataFrame:
    """Dense ids for accepted lines: receipts by (date, store, basket), lines by line_no.

    Only receipts are sorted; a line's id is the number of lines of all receipts before
    its own, plus its place there.
    """
    order = ["sales_date", "stores_id", "basket_id"]
    heads = fixed_layout(lines.groupBy(*order).agg(F.count("*").alias("n")), order)
    heads = sum_before(number_rows(heads, "sales_id", first_sales_after), "n", "lines_before")
    heads = heads.select("basket_id", "sales_id", "lines_before").hint("merge")
    return lines.join(heads, "basket_id").withColumn(
        "detail_id", first_detail_after + F.col("lines_before") + F.col("line_no")).drop("lines_before")


def surrogate_keys(baskets: DataFrame, product: DataFrame, stores: DataFrame,
                   sales_header: DataFrame) -> DataFrame:
    """``(basket_id, sales_id)`` for accepted baskets, continuing after the stored maximum."""
    accepted = (basket_outcomes(baskets, product, stores)
                .filter(F.col("outcome") == "accepted")
                .select("basket_id", "sales_date", "stores_id"))
    laid = fixed_layout(accepted, ["sales_date", "stores_id", "basket_id"])
    return number_rows(laid, "sales_id", max_id(sales_header, "sales_id")).select(
        "basket_id", "sales_id")


def receipt_lines(baskets: DataFrame, product: DataFrame, stores: DataFrame,
                  sales_header: DataFrame, sales_detail: DataFrame) -> DataFrame:
    """Accepted lines with new ids, one row per (basket_id, line_no)."""
    lines = accepted_lines(baskets, product, stores)
    out = assign_receipt_ids(lines, max_id(sales_header, "sales_id"),
                             max_id(sales_detail, "detail_id"))
    return out.select(*STORED_LINE_COLS, "detail_id")


class ReceiptStore(BatchStore):
    """Headers, lines, rejects and the basket ledger written by ingestion."""

    def headers(self) -> DataFrame:
        return self.read("sales_header", TABLES["sales_header"])

    def lines(self) -> DataFrame:
        return self.read("sales_detail", TABLES["sales_detail"])

    def rejects(self) -> DataFrame:
        return self.read("rejects", REJECTS)

    def ledger(self) -> DataFrame:
        return self.read("ledger", LEDGER)

    def receipt_lines(self) -> DataFrame:
        """Stored lines with the basket they came from."""
        return self.read("receipt_lines", RECEIPT_LINES)


def ingest_batch(store: ReceiptStore, baskets: DataFrame, product: DataFrame,
                 stores: DataFrame, sales_header: DataFrame, sales_detail: DataFrame,
                 source: str | None = None, loaded_at: dt.datetime | None = None,
                 exclude_seen: bool = True) -> DataFrame:
    """Ingest the baskets not yet in the ledger as one batch; returns its stored lines.

    ``sales_header`` and ``sales_detail`` are the receipts stored before the
    store's own batches; new ids continue after both.  ``exclude_seen``
    drops baskets already in the ledger; a stream that removes repeats with
    its own state can skip that join.  Work already committed under the same
    ``source`` is not stored again.
    """
    batch = store.start(source=source)
    if batch is None:
        return store.lines().limit(0)
    loaded_at = loaded_at or dt.datetime.now()
    fresh = baskets
    if exclude_seen:
        fresh = baskets.join(store.ledger().select("basket_id").hint("merge"), "basket_id", "left_anti")

    # Parse and check every line once; outcomes and stored lines both read it.
    checked = checked_lines(distinct_baskets(fresh), product).checkpoint(eager=True)
    outcomes = basket_outcomes(fresh, product, stores, checked).checkpoint(eager=True)
    # The highest ids so far travel with the commit markers, so a batch never
    # rescans the stored receipts; only the first batch reads the base tables.
    high = store.last_meta()
    if high:
        top_sales, top_detail = int(high["max_sales_id"]), int(high["max_detail_id"])
    else:
        top_sales = max(max_id(sales_header, "sales_id"), max_id(store.headers(), "sales_id"))
        top_detail = max(max_id(sales_detail, "detail_id"), max_id(store.lines(), "detail_id"))
    lines = accepted_lines(fresh, product, stores, *dealt("basket_id", outcomes, checked))
    stored = assign_receipt_ids(lines, top_sales, top_detail)
    store.write(batch, "receipt_lines", stored.select(*STORED_LINE_COLS, "detail_id"))
    stored = store.spark.read.schema(RECEIPT_LINES).parquet(store.path(batch, "receipt_lines"))

    ts = F.lit(loaded_at).cast("timestamp_ntz")
    header_rows = (stored.filter(F.col("line_no") == 1)
                   .select("sales_id", "stores_id", "sales_date", "sub_total",
                           ts.alias("modified_date")))
    detail_rows = stored.select("detail_id", "sales_id", "product_id", "unit", "unit_price",
                                "unit_price_discount", ts.alias("modified_date"))
    ids = stored.filter(F.col("line_no") == 1).select("basket_id", "sales_id")
    ledger = (outcomes.select("basket_id", "outcome", "reason")
              .join(ids.hint("merge"), "basket_id", "left")
              .select("basket_id", "sales_id", "outcome", "reason"))
    rejects = outcomes.filter(F.col("outcome") != "accepted").select("basket_id", "outcome", "reason")

    store.write(batch, "sales_header", header_rows)
    store.write(batch, "sales_detail", detail_rows)
    store.write(batch, "rejects", rejects)
    store.write(batch, "ledger", ledger)
    tops = stored.agg(F.max("sales_id"), F.max("detail_id")).first()
    store.commit(batch, {"max_sales_id": tops[0] or top_sales,
                         "max_detail_id": tops[1] or top_detail})
    return store.spark.read.schema(RECEIPT_LINES).parquet(store.path(batch, "receipt_lines"))
