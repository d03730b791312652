"""What one task holds must not grow with the tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import dealing
from shelfwise.operators.receipts import accepted_lines, receipt_baskets
from shelfwise.operators.review import daily_sales, sales_and_gaps
from shelfwise.operators.sales import header_lines, receipt_totals, sales_on_gap_days
from shelfwise.operators.sampling import sample_gaps
from shelfwise.plans.ingest import assign_receipt_ids
from shelfwise.schemas import TABLES

HEADERS = "sales_id long, stores_id long, sales_date date"
LINES = ("detail_id long, sales_id long, product_id long, unit smallint, unit_price decimal(10,4), "
         "unit_price_discount decimal(10,4)")


@pytest.fixture
def facts(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 20)
    heads = spark.range(100).selectExpr("id AS sales_id", "1L AS stores_id", "DATE'2021-03-01' AS sales_date")
    lines = spark.range(400).selectExpr(
        "id AS detail_id", "id % 100 AS sales_id", "id % 7 AS product_id", "1S AS unit",
        "2.5BD AS unit_price", "0BD AS unit_price_discount")
    return (spark.createDataFrame(heads.collect(), HEADERS),
            lines.selectExpr(*(f"CAST({c} AS {kind}) {c}" for c, kind in (x.split() for x in LINES.split(", ")))))


def tasks(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_lines_go_to_more_tasks_as_they_grow(facts):
    heads, lines = facts
    joined = header_lines(heads, lines.union(lines), ["stores_id"], ["unit"])
    assert joined.count() == 400 and tasks(joined) > 15
    assert tasks(receipt_totals(heads, lines)) > 10
    assert tasks(receipt_baskets(heads, lines)) > 10


def test_daily_sales_and_gaps_go_to_more_tasks_as_lines_grow(spark, facts):
    heads, lines = facts
    lines = lines.withColumn("product_id", F.col("detail_id"))
    gaps = spark.range(0, 600, 2).selectExpr(
        "DATE'2021-03-01' AS scanned_date", "1L AS stores_id", "id AS product_id", "true AS gap",
        "TIMESTAMP_NTZ'2021-03-01 08:00:00' AS modified_date")
    gaps = spark.createDataFrame(gaps.collect(), gaps.schema)
    window = "2021-03-01", "2021-03-31"
    sold = daily_sales(heads, lines, *window)
    assert sold.count() == 400 and tasks(sold) > 15
    days = sales_and_gaps(heads, lines, gaps, *window)
    assert days.count() == 500 and days.where("gap").count() == 300 and tasks(days) > 15
    missing = sales_on_gap_days(heads, lines, gaps)
    assert missing.count() == 200 and tasks(missing) > 15


def test_drawn_gaps_are_not_broadcast(spark, capsys):
    stores = spark.createDataFrame([(1,), (2,)], "stores_id long")
    listed = spark.range(200).selectExpr("id % 2 + 1 AS stores_id", "id AS product_id", "'R' AS range")
    gaps = sample_gaps(stores, listed, dt.date(2021, 1, 1), dt.date(2021, 1, 9), 42)
    assert gaps.count() == gaps.distinct().count() > 100
    gaps.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [stores_id" in plan and "rw_number" in plan


def test_baskets_meet_their_lines_without_a_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 200)
    # made-up till messages
    line = '{"product_id":1,"unit":2,"unit_price":100,"unit_price_discount":0}'
    day = dt.date(2021, 1, 4)
    baskets = spark.createDataFrame(
        [(b, 1, day, dt.datetime(2021, 1, 4, 9), f"[{line},{line}]") for b in range(100)], TABLES["baskets"])
    product = spark.createDataFrame([(1,)], "product_id long")
    stores = spark.createDataFrame([(1,)], "stores_id long")
    numbered = assign_receipt_ids(accepted_lines(baskets, product, stores), 0, 0)
    assert numbered.count() == 200 and tasks(numbered) > 5
    capsys.readouterr()
    numbered.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [basket_id" in plan and "BroadcastHashJoin [basket_id" not in plan
