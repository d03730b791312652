"""Hungarian ordering, spreadsheet export, registered names and the wide reports."""

from __future__ import annotations

from decimal import Decimal as D

from pyspark.sql import functions as F

from shelfwise.operators import collation as C
from shelfwise.plans import reports as RP
from shelfwise.schemas import BUSINESS_TABLES, TABLES
from shelfwise.sources import catalog, export
from shelfwise.functions.text import hungarian
from tests.small_tables import SmallTables


def _stores(spark, names):
    rows = [(i, n, 1, "1K", "SM", 1) for i, n in enumerate(names, start=1)]
    return spark.createDataFrame(rows, TABLES["stores"])


def test_hungarian_order_and_shared_ranks(spark):
    # made-up store names
    names = ["csak", "Cukor", "cukor ", "zebra", "Zsolt", "ábel", "Abel", "nyúl", "nap", "győr",
             "gomba"]
    got = sorted((r.position, r.label) for r in C.sort_collated(_stores(spark, names)).collect())
    order = [label for _, label in got]
    assert order.index("Cukor") < order.index("csak")
    assert order.index("nap") < order.index("nyúl")
    assert order.index("gomba") < order.index("győr")
    assert order.index("zebra") < order.index("Zsolt")
    labels = {label for _, label in got}
    assert "cukor" not in labels and "Cukor" in labels  # one label, smallest spelling
    ranks = dict((label, pos) for pos, label in got)
    assert ranks["Abel"] == 1 and ranks["ábel"] == 2
    assert sorted(ranks.values()) == list(range(1, len(ranks) + 1))


def test_export_quotes_fields_and_writes_nulls_as_text(spark):
    report = spark.createDataFrame([("b \"x\"", 2, None), ("a", 1, D("1.50"))],
                                   "ObjectName string, `2021-W-01` long, `2021-W-02` decimal(5,2)")
    lines = export.export_lines(report, hungarian("ObjectName"), "NA").orderBy("line_no").collect()
    assert [r.line for r in lines] == ['"ObjectName","2021-W-01","2021-W-02"',
                                       '"a","1","1.50"', '"b ""x""","2",NA']
    assert [r.line_no for r in lines] == [1, 2, 3]


def test_registered_views_are_stable(spark):
    t = SmallTables(spark)
    got = {r.name: (r.kind, r.rows) for r in
           catalog.register_tables(spark, {n: t[n] for n in BUSINESS_TABLES}).collect()}
    assert got["product"] == ("table", 3)
    assert got["category_hierarchy"] == ("view", 3)
    first = sorted(spark.table("supplier_info").collect())
    assert first == sorted(spark.sql("SELECT * FROM supplier_info").collect())


def test_wide_availability_has_every_period(spark):
    t = SmallTables(spark)
    wide = RP.availability_by_period(t, "2021-01-01", "2021-01-17", "w", "dep1")
    assert wide.columns == ["ObjectName", "2021-W-01", "2021-W-02", "2021-W-03", "2021-W-04"]
    food = wide.filter(F.col("ObjectName") == "Food").first()
    assert food["2021-W-01"] == D("87.50") and food["2021-W-03"] is None
