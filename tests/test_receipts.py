"""Basket validation, outcomes, ids and ingestion on made-up baskets."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.json_text import json_is_valid
from shelfwise.operators import receipts as R
from shelfwise.plans import ingest as I
from shelfwise.schemas import TABLES
from shelfwise.session import shared_dir
from tests.small_tables import SmallTables

LINE = '{"product_id":1,"unit":2,"unit_price":100,"unit_price_discount":0}'

# Made-up till messages: (basket_id, stores_id, text)
BASKETS = [
    (1, 1, f"[{LINE}]"),
    (2, 1, LINE),
    (3, 1, '[{"product_id":"1","unit":"2","unit_price":"100","unit_price_discount":"0"}]'),
    (4, 1, f"[{LINE},{LINE}]"),
    (5, 1, LINE.replace('"unit_price_discount":0', '"unit_price_discount":5')),
    (6, 1, LINE.replace('"unit_price_discount":0', '"unit_price_discount":101')),
    (7, 1, LINE.replace('"unit_price_discount":0', '"unit_price_discount":-1')),
    (8, 1, LINE.replace(',"unit_price_discount":0', '')),
    (9, 1, f'[{LINE},{LINE.replace(":1,", ":99,", 1)}]'),
    (10, 99, f"[{LINE}]"),
    (11, 1, LINE.replace('"unit":2', '"unit":40000')),
    (12, 1, LINE.replace('"unit_price":100', '"unit_price":300000')),
    (13, 1, None),
    (14, 1, "[]"),
    (15, 1, "12"),
    (16, 1, "[{"),
    (17, 1, "[{'product_id':1}]"),
    (18, 1, LINE.replace('"unit":2', '"unit":"two"')),
    (19, 1, '\n [ {"unit_price_discount":0,"unit_price":100,"x":[1],"unit":2,"product_id":1} ] \n'),
]

EXPECTED = {
    1: ("accepted", None, D("200.0000")), 2: ("accepted", None, D("200.0000")),
    3: ("accepted", None, D("200.0000")), 4: ("accepted", None, D("400.0000")),
    5: ("accepted", None, D("-800.0000")), 6: ("rejected", "bad_discount", None),
    7: ("rejected", "bad_discount", None), 8: ("rejected", "missing_field", None),
    9: ("rejected", "unknown_product", None), 10: ("rejected", "unknown_store", None),
    11: ("rejected", "bad_value", None), 12: ("rejected", "bad_value", None),
    13: ("skipped", "null_text", None), 14: ("skipped", "empty", None),
    15: ("skipped", "invalid_json", None), 16: ("skipped", "invalid_json", None),
    17: ("skipped", "invalid_json", None), 18: ("rejected", "bad_value", None),
    19: ("accepted", None, D("200.0000")),
}


@pytest.fixture(scope="module")
def t(spark):
    return SmallTables(spark)


@pytest.fixture(scope="module")
def baskets(spark):
    rows = [(b, s, dt.date(2021, 1, 4), dt.datetime(2021, 1, 4, 9, 0, b), text)
            for b, s, text in BASKETS]
    rows.append(rows[0])  # a message sent twice
    return spark.createDataFrame(rows, TABLES["baskets"])


def test_outcomes(t, baskets):
    got = {r.basket_id: (r.outcome, r.reason, r.sub_total)
           for r in R.basket_outcomes(baskets, t.product, t.stores).collect()}
    assert got == EXPECTED


def test_every_basket_is_accepted_or_listed_once(t, baskets):
    rejected = {r.basket_id for r in R.reject_receipts(baskets, t.product, t.stores).collect()}
    accepted = {r.basket_id for r in R.accepted_lines(baskets, t.product, t.stores).collect()}
    assert not rejected & accepted
    assert rejected | accepted == {b for b, _, _ in BASKETS}


def test_validity(spark):
    texts = ['{"a":1}', "[1, 2]", ' {"a":{"b":[]}} ', '{"a":1,"a":2}', "12", '"s"', "true",
             "null", "[1]]", '{"a":1} x', "[{'a':1}]", "[{", "{}", "[1,2]]", '{"a":1},{"b":2}']
    want = [True, True, True, True, False, False, False, False, False, False, False, False,
            True, False, False]
    df = spark.createDataFrame([(x,) for x in texts] + [(None,)], "s string")
    got = [r.v for r in df.select(json_is_valid("s").alias("v")).collect()]
    assert got == want + [None]


def test_typed_lines_keep_bad_values_empty(spark):
    rows = [(1, 1, dt.date(2021, 1, 4), dt.datetime(2021, 1, 4),
             '[{"product_id":1.5,"unit":"3","unit_price":1.23456,"unit_price_discount":null},'
             '7, {"unit":true,"unit_price":"-0.00005"}]')]
    df = spark.createDataFrame(rows, TABLES["baskets"])
    got = [tuple(r) for r in R.json_to_rows(df).orderBy("line_no").collect()]
    assert got == [(1, 1, None, 3, D("1.2346"), None), (1, 2, None, None, None, None),
                   (1, 3, None, None, D("-0.0001"), None)]


def test_receipt_json_round_trip(t, spark):
    encoded = R.receipt_baskets(t.sales_header, t.sales_detail)
    first = encoded.filter("sales_id = 1").first().basket
    assert first == ('[{"product_id":1,"unit":2,"unit_price":100.0000,"unit_price_discount":0.0000},'
                     '{"product_id":2,"unit":1,"unit_price":250.0000,"unit_price_discount":0.1000}]')
    as_baskets = encoded.select(F.col("sales_id").alias("basket_id"), "stores_id", "sales_date",
                                F.lit(None).cast("timestamp_ntz").alias("received_at"),
                                "basket")
    back = R.json_to_rows(as_baskets).select("basket_id", "product_id", "unit", "unit_price")
    lines = t.sales_detail.select(F.col("sales_id").alias("basket_id"), "product_id",
                                  F.col("unit").cast("long"),
                                  F.col("unit_price").cast("decimal(19,4)"))
    assert sorted(back.collect()) == sorted(lines.collect())


def test_ids_are_dense_and_independent_of_partitioning(t, baskets, spark):
    a = I.surrogate_keys(baskets, t.product, t.stores, t.sales_header)
    b = I.surrogate_keys(baskets.repartition(7), t.product, t.stores, t.sales_header)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb
    ids = sorted(s for _, s in ra)
    assert ids == list(range(4, 4 + len(ids)))  # stored maximum is 3


def test_ingestion_writes_once(t, baskets, spark):
    root = f"{shared_dir(spark)}/tests/ingest-{uuid.uuid4().hex}"
    store = I.ReceiptStore(spark, root)
    I.ingest_batch(store, baskets, t.product, t.stores, t.sales_header, t.sales_detail)
    I.ingest_batch(store, baskets, t.product, t.stores, t.sales_header, t.sales_detail)
    heads, lines = store.headers(), store.lines()
    accepted = [b for b, v in EXPECTED.items() if v[0] == "accepted"]
    assert heads.count() == len(accepted)
    assert lines.count() == 7
    assert sorted(r.detail_id for r in lines.collect()) == list(range(5, 12))
    totals = lines.groupBy("sales_id").agg(F.sum(
        F.col("unit_price") * (1 - F.col("unit_price_discount")) * F.col("unit")).alias("v"))
    joined = heads.join(totals, "sales_id").collect()
    assert all(r.sub_total == r.v for r in joined)
    assert store.rejects().count() == len(EXPECTED) - len(accepted)
