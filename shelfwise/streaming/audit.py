"""Catalogue and price changes audited as they arrive.

Change files carry the after image of each changed row, or its key flagged as deleted,
for either audited table.  ``sequence`` orders the changes of one key within a
micro-batch.  Every change is compared with the one before it, or with the row as the last
batch left it.  Those rows are stored with each batch and become current by the same
marker as its audit records, so a stop never parts the two, and a batch replayed after a
restart adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.audit import AUDITED, audit_context
from shelfwise.operators.keys import fixed_layout, number_rows
from shelfwise.plans.prices import append_audit
from shelfwise.schemas import AUDIT_LOG
from shelfwise.sources.batches import BatchStore
from shelfwise.streaming.receipts import each_batch_once, file_stream

KEY_COLS = ["table_name", "product_id", "country_id"]
VALUE_COLS = ["price", "product_name", "grp", "brand_id", "supplier_id"]
ROW = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("product_id", T.LongType()),
    T.StructField("country_id", T.LongType()), T.StructField("price", T.DecimalType(9, 2)),
    T.StructField("product_name", T.StringType()), T.StructField("grp", T.LongType()),
    T.StructField("brand_id", T.LongType()), T.StructField("supplier_id", T.LongType())])
CHANGE_FILE = T.StructType([
    *ROW.fields, T.StructField("deleted", T.BooleanType()), T.StructField("sequence", T.LongType())])


def table_rows(price: DataFrame, product: DataFrame) -> DataFrame:
    """The rows of both audited tables in one shape."""
    def shape(df: DataFrame, table: str) -> DataFrame:
        given = {c: F.col(c) for c in df.columns} | {"table_name": F.lit(table)}
        return df.select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ROW.fields))
    return shape(price, "product_price").unionByName(shape(product, "product"))


def with_old_images(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows and their changes in order: ``image`` (null: deleted), ``old`` before it, ``changed``
    for changes, and ``current`` for the last of each key.

    Changes of one sequence number, or without one, are taken in the order of their values.
    """
    image = F.struct(*VALUE_COLS)
    known = rows.select(*KEY_COLS, image.alias("image"), F.lit(False).alias("changed"),
                        F.lit(None).cast("long").alias("sequence"))
    new = F.when(~F.coalesce("deleted", F.lit(False)), image)
    steps = known.unionByName(changes.select(*KEY_COLS, new.alias("image"), F.lit(True).alias("changed"), "sequence"))
    order = Window.partitionBy(*KEY_COLS).orderBy("changed", "sequence", "image")
    return steps.select("*", F.lag("image").over(order).alias("old"),
                        F.lead("changed").over(order).isNull().alias("current"))


def audit_records(steps: DataFrame, user: str, local_time: dt.datetime, utc_time: dt.datetime,
                  start_after: int) -> DataFrame:
    """Audit rows of all changes that changed something, each key's in their order."""
    def json_image(table: str, side: str) -> Column:
        return F.when(F.col(side).isNotNull(), F.to_json(F.struct(*(
            F.col(c if c in KEY_COLS else f"{side}.{c}").alias(c) for c in AUDITED[table]["cols"]))))

    def of_table(made: Callable[[str], Column]) -> Column:
        return F.coalesce(*(F.when(F.col("table_name") == table, made(table)) for table in AUDITED))

    kind = (F.when(F.col("old").isNull(), "INSERT").when(F.col("image").isNull(), "DELETE").otherwise("UPDATE"))
    rows = steps.where(F.col("changed") & ~F.col("old").eqNullSafe(F.col("image"))).select(
        of_table(lambda table: F.lit(AUDITED[table]["table_name"])).alias("TableName"),
        of_table(lambda table: json_image(table, "old")).alias("OldRowData"),
        of_table(lambda table: json_image(table, "image")).alias("NewRowData"),
        kind.alias("DmlType"), F.lit(local_time).cast("timestamp_ntz").alias("DmlTimestamp"),
        F.lit(user).alias("DmlCreatedBy"), F.lit(utc_time).cast("timestamp_ntz").alias("TrxTimestamp"),
        *KEY_COLS, "sequence", "image")
    laid = fixed_layout(rows, [*KEY_COLS, "sequence", "image"])
    return number_rows(laid, "Auditlog_id", start_after).select(*AUDIT_LOG.fieldNames())


def start_audit_stream(spark: SparkSession, source_dir: str, audit: BatchStore,
                       before_price: DataFrame, before_product: DataFrame, user: str,
                       checkpoint_dir: str, clock: Callable[[], tuple[dt.datetime, dt.datetime]]
                       | None = None, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start auditing the change stream into ``audit``.

    The tables before the changes are read by the first batch only; from then on the
    store knows the rows.  They are written anew with every batch that has changes.
    """
    def now() -> tuple[dt.datetime, dt.datetime]:
        _, local_time, utc_time = audit_context(spark)
        return local_time, utc_time

    def store_batch(changes: DataFrame, name: str) -> None:
        known = audit.latest("audited_rows", ROW)
        if known is None:
            known = table_rows(before_price, before_product)
        steps = with_old_images(known, changes).checkpoint(eager=True)
        local_time, utc_time = (clock or now)()
        rows = steps.where("current AND image IS NOT NULL").select(*KEY_COLS, "image.*")
        append_audit(audit, lambda start: audit_records(steps, user, local_time, utc_time, start),
                     source=name, replacing={"audited_rows": rows})

    writer = file_stream(spark, CHANGE_FILE, source_dir, files_per_batch).writeStream.foreachBatch(
        each_batch_once(audit, checkpoint_dir, store_batch)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
