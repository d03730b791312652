"""Receipt lines, receipt totals and the sales report in long form.

Copies of header or line rows (a block of receipts was loaded twice) count
once.  Lines are joined to their headers on ``sales_id`` first and the copies
are removed afterwards on ``(sales_id, detail_id)``: that grouping is already
satisfied by the join's hash partitioning on ``sales_id``, so the largest
table is shuffled once.  The number of tasks follows the lines, so what one task
holds does not grow with the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import as_date, check_grain, period_label
from shelfwise.functions.money import line_value, round4, zero4
from shelfwise.operators.dealing import dealt, tasks_for
from shelfwise.operators.labels import label_map, label_side, show_smallest_spelling


def distinct_headers(sales_header: DataFrame) -> DataFrame:
    return sales_header.dropDuplicates(["sales_id"])


def distinct_lines(sales_detail: DataFrame) -> DataFrame:
    return sales_detail.dropDuplicates(["detail_id"])


def line_values(sales_detail: DataFrame) -> DataFrame:
    """Exact value of every distinct line: price less the fractional discount, times units."""
    return distinct_lines(sales_detail).select(
        "detail_id", "sales_id", line_value().alias("sales_value"))


def header_lines(sales_header: DataFrame, sales_detail: DataFrame,
                  header_cols: list[str], line_cols: list[str], by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct lines with columns of their distinct header (inner join).

    With ``by`` they are dealt by those columns, to the number of tasks that the lines are worth.
    """
    h = sales_header.select("sales_id", *header_cols)
    d = sales_detail.select("sales_id", "detail_id", *line_cols)
    parts = tasks_for(d)
    joined = (h.repartition(parts, "sales_id").join(d.repartition(parts, "sales_id"), "sales_id")
              .dropDuplicates(["sales_id", "detail_id"]))
    return joined.repartition(parts, *by) if by else joined


def receipt_totals(sales_header: DataFrame, sales_detail: DataFrame) -> DataFrame:
    """Per distinct receipt: its number of lines and the rounded sum of their values."""
    values = sales_detail.select("sales_id", "detail_id", line_value().alias("v"))
    heads, values = dealt("sales_id", sales_header.select("sales_id"), values)
    lines = (values  # one shuffle serves copies, sums and the join
             .dropDuplicates(["sales_id", "detail_id"])
             .groupBy("sales_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("v").alias("v")))
    return (heads.distinct().join(lines, "sales_id", "left")
            .select("sales_id",
                    F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce(round4(F.col("v")).cast("decimal(19,4)"), zero4()).alias("total")))


def receipt_reconciliation(sales_header: DataFrame, sales_detail: DataFrame) -> DataFrame:
    """The till's recorded amount against the total of the receipt's lines."""
    totals = receipt_totals(sales_header, sales_detail)
    heads = distinct_headers(sales_header).select("sales_id", "stores_id", "sales_date", "sub_total")
    return (heads.join(totals, "sales_id")
            .select("sales_id", "stores_id", "sales_date",
                    F.col("sub_total").alias("recorded"),
                    F.col("total").alias("computed"),
                    (F.col("sub_total") - F.col("total")).cast("decimal(20,4)").alias("difference")))


def sales_by_period_long(sales_header: DataFrame, sales_detail: DataFrame,
                         product: DataFrame, category: DataFrame, stores: DataFrame,
                         city: DataFrame, start: str | dt.date, end: str | dt.date,
                         grain: str = "d", dimension: str = "dep2") -> DataFrame:
    """Units and value per label and period for lines of headers in the window.

    Only lines whose product and store exist count.  Each line's value is
    rounded to 4 places before summing.
    """
    g = check_grain(grain)
    s, e = as_date(start), as_date(end)
    heads = (sales_header
             .filter(F.col("sales_date").between(F.lit(s), F.lit(e)))
             .join(stores.select("stores_id"), "stores_id", "left_semi"))
    lines = sales_detail.join(product.select("product_id"), "product_id", "left_semi")
    joined = header_lines(heads, lines, ["stores_id", "sales_date"],
                           ["product_id", "unit", "unit_price", "unit_price_discount"])
    side = label_side(dimension)
    # Aggregate per product (or store) and period before the label join, so
    # the join and the text aggregate see one row per object and period.
    per_object = (joined
                  .groupBy(side, period_label("sales_date", g).alias("period"))
                  .agg(F.sum("unit").alias("units"),
                       F.sum(round4(line_value())).alias("value")))
    labels = label_map(dimension, product, category, stores, city).select(side, "label", "label_key")
    agg = (per_object.join(labels, side, "left")
           .groupBy("label_key", "period")
           .agg(F.min("label").alias("label"),
                F.sum("units").cast("long").alias("units"),
                F.sum("value").cast("decimal(29,4)").alias("value")))
    return show_smallest_spelling(agg).select("ObjectName", "period", "units", "value")


def sales_on_gap_days(sales_header: DataFrame, sales_detail: DataFrame,
                      scans: DataFrame) -> DataFrame:
    """Products sold (unit above 0) in a store on a day its scan said missing.

    ``scans`` holds one decided scan per (scanned_date, stores_id, product_id).
    """
    day = ("sales_date", "stores_id", "product_id")
    gaps = scans.filter(F.col("gap")).select(
        F.col("scanned_date").alias("sales_date"), "stores_id", "product_id")
    sold = header_lines(sales_header, sales_detail.filter(F.col("unit") > 0),
                         ["stores_id", "sales_date"], ["product_id", "unit"], day)
    return (sold.join(gaps.repartition(tasks_for(sales_detail), *day), [*day], "left_semi")
            .groupBy(*day)
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("unit").cast("long").alias("units")))
