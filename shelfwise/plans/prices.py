"""Price changes applied as an upsert, with the audit trail written alongside.

The merge compares the current price table with the requested one and writes the new
table and the changed keys' audit records (numbered after the trail's highest id) as one
batch.  One marker makes both visible, so the trail tells what happened to the table
wherever a run stops, and running a merge again finds nothing left to change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.audit import audit_rows, changes
from shelfwise.operators.keys import max_id
from shelfwise.schemas import AUDIT_LOG, TABLES
from shelfwise.sources.batches import BatchStore

PRICES = TABLES["product_price"]


def merged_prices(current: DataFrame, upserts: DataFrame, deletes: DataFrame) -> DataFrame:
    """Keys not touched keep their price, upserted keys take the new one, deleted go."""
    keys = ["product_id", "country_id"]
    kept = current.join(upserts.select(*keys), keys, "left_anti").join(
        deletes.select(*keys), keys, "left_anti")
    return kept.unionByName(upserts.select(*keys, "price"))


def append_audit(store: BatchStore, rows_fn: Callable[[int], DataFrame], source: str | None = None,
                 replacing: dict[str, DataFrame] | None = None) -> DataFrame:
    """Append audit rows built by ``rows_fn(start_after)`` as one committed batch.

    Tables in ``replacing`` take their new contents at the same moment.  What is
    committed under the same ``source`` is not appended again.
    """
    batch = store.start(source=source)
    if batch is None:
        return store.read("audit_log", AUDIT_LOG).limit(0)
    high = store.last_meta()
    start = int(high["max_audit_id"]) if high else max_id(store.read("audit_log", AUDIT_LOG), "Auditlog_id")
    store.write(batch, "audit_log", rows_fn(start))
    for table, rows in (replacing or {}).items():
        store.write(batch, table, rows)
    written = store.spark.read.schema(AUDIT_LOG).parquet(store.path(batch, "audit_log"))
    top = written.agg(F.max("Auditlog_id")).first()[0]
    store.commit(batch, {"max_audit_id": top or start, "replaces": sorted(replacing or {})})
    return written


def current_prices(store: BatchStore) -> DataFrame:
    prices = store.latest("product_price", PRICES)
    return store.spark.createDataFrame([], PRICES) if prices is None else prices


def start_prices(store: BatchStore, prices: DataFrame) -> None:
    """Store the price table that later merges start from; this is no change to audit."""
    none = store.spark.createDataFrame([], AUDIT_LOG)
    append_audit(store, lambda start: none, replacing={"product_price": prices.select(*PRICES.names)})


def merge_price_changes(store: BatchStore, upserts: DataFrame, deletes: DataFrame, product: DataFrame,
                        user: str, local_time: dt.datetime, utc_time: dt.datetime) -> DataFrame:
    """Apply the changes to the store's ``product_price`` and audit them; returns the table."""
    current = current_prices(store)
    new = merged_prices(current, upserts, deletes).checkpoint(eager=True)
    if changes(current, new, ["product_id", "country_id"], PRICES.names).limit(1).count() == 0:
        return current
    append_audit(store, lambda start: audit_rows(
        current, new, product, product, user, local_time, utc_time, start),
        replacing={"product_price": new})
    return current_prices(store)
