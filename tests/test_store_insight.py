"""Missed gaps, shopping missions and the sales mart against plain versions and laws."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import pytest

from shelfwise import jobs
from shelfwise.operators import missions
from shelfwise.operators.missed_gaps import least_days
from shelfwise.operators.review import daily_sales, window_gaps
from shelfwise.plans.sales_mart import SalesMart
from shelfwise.sources.tables import Tables
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck

WINDOW = ("2021-01-01", "2021-06-30")


def test_least_days_is_exact():
    assert least_days(10, 1, Fraction(1, 1000)) == 3  # a tenth to the third is just enough
    for n in range(2, 40):
        for idle in range(1, n):
            days = least_days(n, idle, Fraction(1, 1000))
            assert Fraction(idle, n) ** days <= Fraction(1, 1000) < Fraction(idle, n) ** (days - 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missed_gaps_equal_a_plain_search(spark, folder):
    data_dir = str(data_root() / folder)
    t, opened, sold = Tables(spark, data_dir), defaultdict(set), defaultdict(set)
    for r in t.sales_header.where(f"sales_date between '{WINDOW[0]}' and '{WINDOW[1]}'").distinct().collect():
        opened[r.stores_id].add(r.sales_date)
    for r in daily_sales(t.sales_header, t.sales_detail, *WINDOW).where("sold").collect():
        sold[r.stores_id, r.product_id].add(r.sales_date)
    gaps = {(r.stores_id, r.product_id, r.sales_date) for r in window_gaps(t.scanned_gap, *WINDOW).collect()}
    expected = {}
    for r in jobs.range_review(spark, data_dir).select("stores_id", "product_id").collect():
        pair, days = tuple(r), sorted(opened[r.stores_id])
        idle, run = Fraction(len(days) - len(sold[pair]), max(1, len(days))), []
        for day in [*days, None] if sold[pair] else []:
            if day is not None and day not in sold[pair]:
                run.append(day)
                continue
            if run and idle ** len(run) <= Fraction(1, 1000):
                expected[*pair, run[0]] = (run[-1], len(run), sum((*pair, d) in gaps for d in run), float(idle ** len(run)))
            run = []
    found = {(r.stores_id, r.product_id, r.from_date): r for r in jobs.missed_gaps(spark, data_dir).collect()}
    assert found.keys() == expected.keys()
    for key, (last, days, scans, chance) in expected.items():
        row = found[key]
        assert (row.to_date, row.days, row.gap_scans) == (last, days, scans)
        assert math.isclose(row.chance, chance, rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_missions_are_tight_and_stable(spark, folder):
    t = Tables(spark, str(data_root() / folder))
    rows, names = missions.profiles(t.sales_detail, t.product, t.category)
    profile = {r.sales_id: tuple(r[n] for n in names) for r in rows.collect()}
    args = (t.product, t.category)
    found = {r.sales_id: r.mission for r in missions.shopping_missions(t.sales_detail, *args).collect()}
    assert found.keys() == profile.keys()
    sizes = Counter(found.values())
    assert sorted(sizes) == list(range(1, 9)) and all(sizes[i] >= sizes[i + 1] for i in range(1, 8))
    assert len(set(zip(profile.values(), (found[k] for k in profile)))) == len(set(profile.values()))

    def mean(keys):
        return [sum(column) / len(keys) for column in zip(*(profile[k] for k in keys))]

    def far(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    centres = {m: mean([k for k in found if found[k] == m]) for m in sizes}
    own = {k: far(profile[k], centres[found[k]]) for k in found}
    moving = sum(min(far(profile[k], c) for c in centres.values()) < own[k] - 1e-12 for k in found)
    overall = mean(list(found))
    assert moving <= 0.01 * len(found)
    assert sum(own.values()) <= 0.55 * sum(far(p, overall) for p in profile.values())
    again = t.sales_detail.union(t.sales_detail.limit(500)).repartition(7)
    assert {r.sales_id: r.mission for r in missions.shopping_missions(again, *args).collect()} == found


def test_few_or_no_profiles(spark):
    # Made-up catalogue of two departments.
    category = spark.createDataFrame([(21, "DEP", 2, "a"), (22, "DEP", 2, "b"), (2110, "SEC", 21, "c"), (2210, "SEC", 22, "d"),
                                      (2111, "GRP", 2110, "e"), (2211, "GRP", 2210, "f")],
                                     "code long, level string, parent_code long, name string")
    product = spark.createDataFrame([(1, 2111), (2, 2211)], "product_id long, grp long")
    lines = spark.createDataFrame([(1, 1, 1, 2), (2, 2, 2, 1), (3, 3, 1, 1), (4, 4, 9, 1), (5, 5, 1, 0)],
                                  "detail_id long, sales_id long, product_id long, unit int")
    found = missions.shopping_missions(lines, product, category).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 2), (3, 1)]
    assert missions.shopping_missions(lines.limit(0), product, category).count() == 0


FILE_LINES = """
WITH codes AS (SELECT g.code AS grp, g.parent_code AS sec, s.parent_code AS dep, d.parent_code AS div
               FROM category g LEFT JOIN category s ON s.level = 'SEC' AND s.code = g.parent_code
               LEFT JOIN category d ON d.level = 'DEP' AND d.code = s.parent_code WHERE g.level = 'GRP'),
heads AS (SELECT DISTINCT ON (sales_id) * FROM sales_header),
lines AS (SELECT DISTINCT ON (detail_id) * FROM sales_detail),
both_sources AS (
  SELECT 'file' AS source, sales_id AS receipt_id, detail_id AS line_id, stores_id, sales_date, product_id,
         unit, unit_price, unit_price_discount
  FROM lines JOIN heads USING (sales_id) WHERE stores_id IN (SELECT stores_id FROM stores)
  UNION ALL
  SELECT 'till', basket_id, line_no, stores_id, sales_date, product_id, unit, unit_price, unit_price_discount
  FROM ({till}))
SELECT source, receipt_id, line_id, stores_id, sales_date, product_id, div, dep, sec, c.grp, unit,
       round(coalesce(unit_price::DECIMAL(10,4) * (1 - coalesce(unit_price_discount, 0)::DECIMAL(10,4))
                      * unit::DECIMAL(5,0), 0)::DECIMAL(28,8), 4) AS value
FROM both_sources JOIN (SELECT DISTINCT ON (product_id) product_id, grp FROM product) p USING (product_id)
LEFT JOIN codes c ON c.grp = p.grp
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_mart(spark, tmp_path, folder):
    data_dir = str(data_root() / folder)
    till = (Path(jobs.__file__).parent / "operators" / "ingest_receipts.sql").read_text().strip().rstrip(";")
    expected = duck(data_dir, FILE_LINES.format(till=till))
    t, built = Tables(spark, data_dir), SalesMart(spark, str(tmp_path / "mart"))
    assert built.sales().count() == built.quarantine().count() == 0
    for _ in range(2):  # a rerun leaves the same tables
        built.publish(t)
        assert_same_rows(built.sales(), expected)
        aside = built.quarantine()
        assert (aside.count() + built.sales().where("source = 'file'").count()
                == t.sales_detail.select("sales_id", "detail_id").distinct().count())
        assert {r[0] for r in aside.select("reason").distinct().collect()} <= {
            "unknown_header", "unknown_store", "unknown_product"}
