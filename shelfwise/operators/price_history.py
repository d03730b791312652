"""Validity of every price, rebuilt backwards from the change trail.

Prices carry no dates.  The price table says what holds now, and the old image of each
audited change says what held until then, so a key's stretches follow from its changes
in order of time, with the current price at their end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.audit import AUDITED

KEY = AUDITED["product_price"]["keys"]
_IMAGE = "product_id bigint, country_id bigint, price decimal(9,2)"


def price_history(product_price: DataFrame, audit_log: DataFrame) -> DataFrame:
    """One row per key and unbroken stretch of one price: valid_from (null: before the trail)
    to valid_to (exclusive; null: still valid).

    The lowest price of a repeated key counts.  Of several changes at one time the last one
    (by Auditlog_id) holds; the stored order of the trail does not matter.
    """
    image = F.from_json(F.coalesce("OldRowData", "NewRowData"), _IMAGE).alias("row")
    changes = (audit_log.where(F.col("TableName") == AUDITED["product_price"]["table_name"])
               .select("Auditlog_id", "DmlTimestamp", F.col("OldRowData").isNotNull().alias("was"), image)
               .select(*(F.col(f"row.{k}").alias(k) for k in KEY), F.when(F.col("was"), F.col("row.price"))
                       .alias("price"), F.col("DmlTimestamp").alias("valid_to"), "Auditlog_id"))
    now = product_price.groupBy(*KEY).agg(F.min("price").alias("price"))
    held = changes.unionByName(now, allowMissingColumns=True)

    order = Window.partitionBy(*KEY).orderBy(F.asc_nulls_last("valid_to"), "Auditlog_id")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stretches = (held.withColumn("valid_from", F.lag("valid_to").over(order))
                 .where("valid_from IS NULL OR valid_to IS NULL OR valid_from < valid_to"))
    begins = F.lag("price").over(order).eqNullSafe(F.col("price")) & F.lag(F.lit(1)).over(order).isNotNull()
    merged = (stretches.withColumn("goes_on", begins).withColumn("end", F.last("valid_to").over(whole))
              .where("NOT goes_on"))
    next_from = F.lead("valid_from").over(order)
    return (merged.select(*KEY, "price", "valid_from", F.coalesce(next_from, "end").alias("valid_to"))
            .where("price IS NOT NULL"))
