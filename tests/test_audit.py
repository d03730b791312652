"""Change classification, audit images and the self-auditing price merge."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal as D

import pytest

from shelfwise.operators import audit as AU
from shelfwise.plans import prices as PR
from shelfwise.schemas import TABLES
from tests.small_tables import SmallTables

LOCAL = dt.datetime(2021, 7, 1, 8, 0)
UTC = dt.datetime(2021, 7, 1, 6, 0)


def _prices(spark, rows):
    return spark.createDataFrame(rows, TABLES["product_price"])


def test_classify_and_images(spark):
    t = SmallTables(spark)
    after = _prices(spark, [(1, 90, D("110.00")), (2, 90, D("250.00")), (4, 90, D("5.00"))])
    got = {(r.table_name, r.product_id, r.country_id, r.change_type)
           for r in AU.classify_changes(t.product_price, after, t.product, t.product).collect()}
    assert got == {("product_price", 1, 90, "UPDATE"), ("product_price", 3, 90, "DELETE"),
                   ("product_price", 4, 90, "INSERT")}
    rows = AU.audit_rows(t.product_price, after, t.product, t.product, "editor", LOCAL, UTC,
                         10).collect()
    update = [r for r in rows if r.DmlType == "UPDATE"][0]
    assert update.OldRowData == '{"product_id":1,"country_id":90,"price":100.00}'
    assert update.NewRowData == '{"product_id":1,"country_id":90,"price":110.00}'
    assert update.TableName == "production.product_price"
    assert sorted(r.Auditlog_id for r in rows) == [11, 12, 13]
    delete = [r for r in rows if r.DmlType == "DELETE"][0]
    assert delete.NewRowData is None


def test_product_image_keeps_accents_and_drops_nulls(spark):
    before = spark.createDataFrame([(1, "Győr kenyér", 2111, None, 1)], TABLES["product"])
    after = spark.createDataFrame([(1, "Győr kenyér", 2111, 2, 1)], TABLES["product"])
    empty = _prices(spark, [])
    row = AU.audit_rows(empty, empty, before, after, "editor", LOCAL, UTC).first()
    assert row.OldRowData == '{"product_id":1,"product_name":"Győr kenyér","grp":2111,"supplier_id":1}'


def _merge(store, upserts, deleted=()):
    spark = store.spark
    deletes = spark.createDataFrame(list(deleted), "product_id long, country_id long")
    return PR.merge_price_changes(store, _prices(spark, upserts), deletes, SmallTables(spark).product,
                                  "editor", LOCAL, UTC)
