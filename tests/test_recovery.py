"""Jobs stopped half way are repeated without loss or duplicates."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import StreamingQueryException

from shelfwise.functions.json_text import json_is_valid
from shelfwise.functions.text import text_key
from shelfwise.plans import ingest as I
from shelfwise.plans.simulation import write_sample_receipts
from shelfwise.session import shared_dir
from shelfwise.streaming import receipts as SR
from tests.small_tables import SmallTables
from tests.test_streams import _baskets


def folder(spark):
    return f"{shared_dir(spark)}/tests/recovery-{uuid.uuid4().hex}"


def test_stop_between_marker_and_stream_commit(spark):
    t, root = SmallTables(spark), folder(spark)
    store = I.ReceiptStore(spark, f"{root}/store")
    tables = (t.product, t.stores, t.sales_header, t.sales_detail)
    I.ingest_batch(store, _baskets(spark, range(100, 106)), *tables)  # a batch job wrote before
    _baskets(spark, range(1, 11)).write.parquet(f"{root}/src")
    commit = store.commit

    def stopped(*args):
        commit(*args)
        raise RuntimeError("stopped for the test")

    store.commit = stopped
    with pytest.raises(StreamingQueryException):
        SR.start_receipt_stream(spark, f"{root}/src", store, *tables, f"{root}/cp").awaitTermination()
    store.commit = commit
    _baskets(spark, range(8, 16)).write.parquet(f"{root}/src", mode="append")
    SR.start_receipt_stream(spark, f"{root}/src", store, *tables, f"{root}/cp").awaitTermination()
    found = [r.basket_id for r in store.receipt_lines().collect()]
    assert sorted(found) == [*range(1, 16), *range(100, 106)]
    assert store.headers().select("sales_id").distinct().count() == 21


def test_trailing_text_and_folding(spark):
    texts = ['{"a":1},0]', '[{"a":1}],0] junk', '[{"a":1}]', ' {"a":1} ', "[1] 2", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(json_is_valid("t")).collect()] == [
        False, False, True, True, False, None]
    names = spark.createDataFrame([("straße",), ("STRASSE ",), ("STRAẞE",)], "n string")
    assert names.select(text_key("n")).distinct().count() == 1
