"""Streams equal batch results, also across a stop and restart and a replay."""

from __future__ import annotations

import datetime as dt
import uuid

from shelfwise.operators.receipts import STORED_LINE_COLS
from shelfwise.plans import ingest as I
from shelfwise.schemas import TABLES
from shelfwise.session import shared_dir
from shelfwise.streaming import receipts as SR
from tests.small_tables import SmallTables

RAW_CHANGE = ("table_name string, product_id long, country_id long, price int, "
              "product_name string, grp long, brand_id long, supplier_id long, deleted boolean, sequence long")
LINE = '{{"product_id":{p},"unit":{u},"unit_price":100,"unit_price_discount":0}}'


def _baskets(spark, ids):
    # made-up till messages, one file per call
    rows = [(b, 1 + b % 3, dt.date(2021, 1, 1 + b % 5), dt.datetime(2021, 1, 6, 8, b % 60),
             "[" + LINE.format(p=1 + b % 3, u=1 + b % 2) + "]") for b in ids]
    return spark.createDataFrame(rows, TABLES["baskets"])


def test_receipt_stream_equals_batch_after_restart(spark):
    t = SmallTables(spark)
    root = f"{shared_dir(spark)}/tests/stream-{uuid.uuid4().hex}"
    store = I.ReceiptStore(spark, f"{root}/store")
    first, second = _baskets(spark, range(1, 21)), _baskets(spark, range(15, 41))

    def run():
        SR.start_receipt_stream(spark, f"{root}/src", store, t.product, t.stores, t.sales_header,
                                t.sales_detail, f"{root}/cp").awaitTermination()

    first.write.parquet(f"{root}/src", mode="append")
    run()
    second.write.parquet(f"{root}/src", mode="append")
    run()
    run()  # nothing new: a restart adds nothing
    got = store.receipt_lines()
    batch = I.receipt_lines(first.unionByName(second), t.product, t.stores, t.sales_header,
                            t.sales_detail)
    cols = [c for c in STORED_LINE_COLS if c != "sales_id"]
    assert sorted(got.select(*cols).collect()) == sorted(batch.select(*cols).collect())
    ids = [r.sales_id for r in store.headers().collect()]
    assert len(ids) == len(set(ids)) == 40
