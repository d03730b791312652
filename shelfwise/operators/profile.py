"""Table profiles: row counts, key bounds and date ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schemas import BUSINESS_TABLES, TABLES

_INTEGER = (T.LongType, T.IntegerType, T.ShortType, T.ByteType)


def profile_column(table: str) -> str:
    """The first column when it is an integer, else the second."""
    fields = TABLES[table].fields
    return fields[0].name if isinstance(fields[0].dataType, _INTEGER) else fields[1].name


def date_column(table: str) -> str | None:
    names = [f.name for f in TABLES[table].fields]
    for c in ("sales_date", "scanned_date"):
        if c in names:
            return c
    return None


def global_bounds(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per business table as stored: rows, ids, key bounds and date range."""
    parts = []
    for table in BUSINESS_TABLES:
        key = profile_column(table)
        dcol = date_column(table)
        date_min = F.min(dcol) if dcol else F.lit(None).cast("date")
        date_max = F.max(dcol) if dcol else F.lit(None).cast("date")
        parts.append(tables[table].agg(
            F.count(F.lit(1)).alias("rows"), F.count(key).alias("ids"),
            F.min(key).cast("long").alias("min_id"), F.max(key).cast("long").alias("max_id"),
            date_min.alias("min_date"), date_max.alias("max_date"),
        ).select(F.lit(table).alias("table_name"), "rows", "ids", "min_id", "max_id",
                 "min_date", "max_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
