"""Report export as delimited text for spreadsheets.

The first line holds the column names; every field is wrapped in double
quotes with inner quotes doubled, except empty cells, which are written as
a chosen text without quotes.  Numbers are written as plain decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _field(c: Column, null_text: str) -> Column:
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit(null_text)).otherwise(quoted)


def export_lines(report: DataFrame, order: Column, null_text: str = "") -> DataFrame:
    """``(line_no, line)``: header first, then the rows in report order.

    A report has one row per label, so numbering it in one ordered window is
    bounded by the dimension, not by the facts.
    """
    spark = report.sparkSession
    header = ",".join('"' + c.replace('"', '""') + '"' for c in report.columns)
    body = report.select(
        F.row_number().over(Window.orderBy(order)).cast("long").alias("n"),
        F.concat_ws(",", *[_field(F.col(f"`{c}`"), null_text) for c in report.columns]).alias("line"))
    first = spark.range(1).select(F.lit(1).cast("long").alias("line_no"),
                                  F.lit(header).alias("line"))
    return first.unionByName(body.select((F.col("n") + 1).alias("line_no"), "line"))


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the text, one line per row, in line order, as a single file."""
    lines.orderBy("line_no").select("line").coalesce(1).write.mode("errorifexists").text(path)
