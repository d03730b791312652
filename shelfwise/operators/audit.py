"""Change classification and the audit trail of catalogue and price changes.

Before and after images of a table are compared on its key with a full outer
join: a key only after is an INSERT, only before a DELETE, and in both with
any column different (empty values equal) an UPDATE.  Each change becomes an
audit row with JSON images of the old and new row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.json_text import row_image
from shelfwise.operators.keys import fixed_layout, number_rows
from shelfwise.schemas import AUDIT_LOG

AUDITED = {
    "product_price": {"keys": ["product_id", "country_id"],
                      "cols": ["product_id", "country_id", "price"],
                      "table_name": "production.product_price"},
    "product": {"keys": ["product_id"],
                "cols": ["product_id", "product_name", "grp", "brand_id", "supplier_id"],
                "table_name": "production.product"},
}


def changes(before: DataFrame, after: DataFrame, keys: Sequence[str],
            cols: Sequence[str]) -> DataFrame:
    """Changed keys with ``change_type`` and both images as structs ``old``/``new``."""
    b = before.select(*[F.col(c) for c in cols]).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.struct(*cols).alias("old"))
    a = after.select(*[F.col(c) for c in cols]).select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], F.struct(*cols).alias("new"))
    j = b.join(a, [f"_k_{k}" for k in keys], "full_outer")
    value_cols = [c for c in cols if c not in keys]
    same = F.lit(True)
    for c in value_cols:
        same = same & F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    kind = (F.when(F.col("old").isNull(), "INSERT")
            .when(F.col("new").isNull(), "DELETE")
            .when(~same, "UPDATE"))
    return (j.withColumn("change_type", kind).filter(F.col("change_type").isNotNull())
            .select(*[F.col(f"_k_{k}").alias(k) for k in keys], "change_type", "old", "new"))


def classify_changes(before_price: DataFrame, after_price: DataFrame,
                     before_product: DataFrame, after_product: DataFrame) -> DataFrame:
    """``(table_name, product_id, country_id, change_type)`` for both audited tables."""
    p = AUDITED["product_price"]
    price = changes(before_price, after_price, p["keys"], p["cols"]).select(
        F.lit("product_price").alias("table_name"), "product_id", "country_id", "change_type")
    q = AUDITED["product"]
    prod = changes(before_product, after_product, q["keys"], q["cols"]).select(
        F.lit("product").alias("table_name"), "product_id",
        F.lit(None).cast("long").alias("country_id"), "change_type")
    return price.unionByName(prod)


def _image(struct_col: str, cols: Sequence[str]) -> Column:
    return F.when(F.col(struct_col).isNotNull(), F.to_json(F.col(struct_col)))


def audit_rows(before_price: DataFrame, after_price: DataFrame,
               before_product: DataFrame, after_product: DataFrame,
               user: str, local_time: dt.datetime, utc_time: dt.datetime,
               start_after: int = 0) -> DataFrame:
    """Audit records for every changed row, numbered after ``start_after``."""
    parts = []
    for name, before, after in (("product_price", before_price, after_price),
                                ("product", before_product, after_product)):
        spec = AUDITED[name]
        ch = changes(before, after, spec["keys"], spec["cols"])
        sort_keys = [F.col(k).cast("long") for k in spec["keys"]]
        while len(sort_keys) < 2:
            sort_keys.append(F.lit(None).cast("long"))
        parts.append(ch.select(
            F.lit(spec["table_name"]).alias("TableName"),
            _image("old", spec["cols"]).alias("OldRowData"),
            _image("new", spec["cols"]).alias("NewRowData"),
            F.col("change_type").alias("DmlType"),
            sort_keys[0].alias("_k1"), sort_keys[1].alias("_k2")))
    rows = parts[0].unionByName(parts[1])
    rows = rows.select(
        "TableName", "OldRowData", "NewRowData", "DmlType",
        F.lit(local_time).cast("timestamp_ntz").alias("DmlTimestamp"),
        F.lit(user).alias("DmlCreatedBy"),
        F.lit(utc_time).cast("timestamp_ntz").alias("TrxTimestamp"), "_k1", "_k2")
    laid = fixed_layout(rows, ["TableName", "_k1", "_k2", "DmlType"])
    return number_rows(laid, "Auditlog_id", start_after).select(
        *[f.name for f in AUDIT_LOG.fields])


def price_images(product_price: DataFrame) -> DataFrame:
    """Each price row with the JSON image the audit trail stores for it."""
    return product_price.select(
        "product_id", "country_id", "price",
        row_image("product_id", "country_id", "price").alias("row_json"))


def audit_context(spark) -> tuple[str, dt.datetime, dt.datetime]:
    """The acting user and the local and UTC times of one run, from the session."""
    row = spark.sql(
        "SELECT current_user() AS u, CAST(localtimestamp() AS TIMESTAMP_NTZ) AS l, "
        "CAST(to_utc_timestamp(current_timestamp(), current_timezone()) AS TIMESTAMP_NTZ) AS t"
    ).first()
    return row.u, row.l, row.t
