"""Hand-checked results on the small data set."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.dates import period_label, sunday_week
from shelfwise.operators import assortment as A
from shelfwise.operators import availability as V
from shelfwise.operators import dimensions as DIM
from shelfwise.operators import sales as S
from shelfwise.plans import reports as RP
from tests.small_tables import SmallTables


@pytest.fixture(scope="module")
def t(spark):
    return SmallTables(spark)


def test_sunday_weeks(spark):
    days = [("2021-01-02", 1), ("2021-01-03", 2), ("2021-06-30", 27), ("2021-12-31", 53),
            ("2000-12-31", 54), ("2001-01-01", 1)]
    df = spark.createDataFrame([(dt.date.fromisoformat(a), w) for a, w in days], "d date, w int")
    got = df.select(sunday_week("d").alias("got"), "w").collect()
    assert all(r.got == r.w for r in got)


def test_period_labels(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),)], "d date")
    got = df.select(*[period_label("d", g).alias(g) for g in "dwmqy"]).first()
    assert tuple(got) == ("2021-01-03", "2021-W-02", "2021-M-01", "2021-Q-1", "Y-2021")


def test_sales_by_week_value(t):
    long_df = S.sales_by_period_long(t.sales_header, t.sales_detail, t.product, t.category,
                                     t.stores, t.city, "2021-01-01", "2021-01-31", "w", "dep2")
    got = {(r.ObjectName, r.period): r.value for r in long_df.collect()}
    assert got == {("Food_Bakery", "2021-W-01"): D("425.0000"),
                   ("Food_Bakery", "2021-W-02"): D("100.0000"),
                   ("NonFood_Home", "2021-W-04"): D("999.9900")}
    wide = RP._pivot(long_df, "value", sorted({p for _, p in got}))
    assert wide.columns == ["ObjectName", "2021-W-01", "2021-W-02", "2021-W-04"]


def test_sales_stores_with_one_name_merge(t):
    long_df = S.sales_by_period_long(t.sales_header, t.sales_detail, t.product, t.category,
                                     t.stores, t.city, "2021-01-01", "2021-01-31", "y",
                                     "stores_name")
    assert {(r.ObjectName, r.units) for r in long_df.collect()} == {("North", 4), ("South", 1)}


def test_availability_days_and_weeks(t):
    def run(grain):
        df = V.availability_long(t.product_range, t.scanned_gap, t.product, t.category,
                                 t.stores, t.city, "2021-01-01", "2021-01-03", grain, "dep1")
        return {(r.ObjectName, r.period): r.availability for r in df.collect()}

    assert run("d") == {("Food", "2021-01-01"): D("100.00"), ("Food", "2021-01-02"): D("75.00"),
                        ("Food", "2021-01-03"): None, ("NonFood", "2021-01-01"): None,
                        ("NonFood", "2021-01-02"): None, ("NonFood", "2021-01-03"): D("0.00")}
    assert run("w") == {("Food", "2021-W-01"): D("87.50"), ("Food", "2021-W-02"): None,
                        ("NonFood", "2021-W-01"): None, ("NonFood", "2021-W-02"): D("0.00")}


def test_assortment_by_format(t):
    rows = A.assortment_by_format(t.product, t.category, t.product_range, t.stores).collect()
    got = [(r.GRP_name, r.number_of_product, r.number_of_SM, r.number_of_MM, r.number_of_HM)
           for r in rows]
    assert got == [("Loaves", 2, 1, None, 1), ("Powder", 1, None, None, 1)]


def test_supplier_info(t):
    rows = DIM.supplier_info(t.product_supplier, t.product_brand, t.product).collect()
    assert sorted(tuple(r) for r in rows) == [(1, "Alfa", "Ace -- Zed", 2), (2, "Beta", "Mid", 1),
                                              (3, "Gamma", None, 1)]


def test_store_day_availability(t):
    df = V.store_day_availability(t.product_range, t.scanned_gap, t.product, t.stores,
                                  "2021-01-01", "2021-01-02")
    got = {(r.stores_id, r.scanned_date.day): (r.listed, r.gaps, r.availability)
           for r in df.collect()}
    assert got[(1, 1)] == (2, 0, D("100.00"))
    assert got[(1, 2)] == (2, 1, D("50.00"))
    assert got[(3, 1)] == (2, None, None)


def test_reversed_calendar_holds_start(spark):
    from shelfwise.functions.dates import calendar
    assert [r.Date for r in calendar(spark, "2021-01-05", "2021-01-01").collect()] == [
        dt.date(2021, 1, 5)]
    assert calendar(spark, "2021-01-01", "2021-01-31").count() == 31


def test_bad_options_raise(t):
    with pytest.raises(ValueError):
        S.sales_by_period_long(t.sales_header, t.sales_detail, t.product, t.category, t.stores,
                               t.city, "2021-01-01", "2021-01-31", "x", "dep2")
    with pytest.raises(ValueError):
        S.sales_by_period_long(t.sales_header, t.sales_detail, t.product, t.category, t.stores,
                               t.city, "2021-01-01", "2021-01-31", "w", "brand")


def test_grand_totals_agree_across_grains_and_dimensions(spark, sf001):
    from shelfwise import jobs
    totals = set()
    for grain in "dwmqy":
        for dim in ("name", "dep1", "dep4", "stores_name", "city_name"):
            df = jobs.sales_by_period_long(spark, sf001, grain=grain, dimension=dim)
            row = df.agg(F.sum("units"), F.sum("value")).first()
            totals.add((row[0], row[1]))
    assert len(totals) == 1


def test_empty_label_is_its_own_row(spark, t):
    from tests.small_tables import ROWS
    from shelfwise.schemas import TABLES
    product = spark.createDataFrame(ROWS["product"] + [(4, "Orphan", 9999, None, None)],
                                    TABLES["product"])
    rng = spark.createDataFrame(ROWS["product_range"] + [(1, 4, "R")], TABLES["product_range"])
    gaps = spark.createDataFrame(ROWS["scanned_gap"] + [(dt.date(2021, 1, 1), 1, 4, True, None)],
                                 TABLES["scanned_gap"])
    df = V.availability_long(rng, gaps, product, t.category, t.stores, t.city,
                             "2021-01-01", "2021-01-02", "d", "dep1")
    got = {(r.ObjectName, r.period): (r.pair_days, r.gap_days) for r in df.collect()}
    assert got[(None, "2021-01-01")] == (1, 1)
    assert got[(None, "2021-01-02")] == (1, None)


def test_month_layout_reads_back_the_input(spark, sf001, capsys):
    import uuid
    from shelfwise.session import shared_dir
    from shelfwise.sources import layout
    from shelfwise.sources.tables import Tables
    t = Tables(spark, sf001)
    out = f"{shared_dir(spark)}/tests/layout-{uuid.uuid4().hex}"
    layout.write_by_month(t.sales_header, t.sales_detail, out)
    back = spark.read.parquet(f"{out}/sales_detail").drop("month")
    assert back.select(*t.sales_detail.columns).exceptAll(t.sales_detail).count() == 0
    assert back.count() == t.sales_detail.count()
    files = spark.read.parquet(f"{out}/sales_detail").select("month", F.input_file_name()).distinct()
    assert files.groupBy("month").count().agg(F.max("count")).first()[0] <= 2
    counts = layout.month_counts(spark, out)
    assert counts.agg(F.sum("header_rows")).first()[0] == t.sales_header.count()
    pruned = layout.read_month_range(spark, out, "sales_header", "2021-02", "2021-03")
    pruned.explain()
    assert "PartitionFilters: [isnotnull(month" in capsys.readouterr().out


def test_report_over_month_layout_equals_report_over_tables(spark, sf001):
    import uuid
    from shelfwise import jobs
    from shelfwise.session import shared_dir
    out = f"{shared_dir(spark)}/tests/layout-{uuid.uuid4().hex}"
    jobs.partitioned_write(spark, sf001, out_dir=out)
    a = jobs.sales_by_period_long_from_layout(spark, sf001, out, "2021-02-01", "2021-03-31")
    b = jobs.sales_by_period_long(spark, sf001, "2021-02-01", "2021-03-31")
    assert sorted(a.collect()) == sorted(b.collect())
