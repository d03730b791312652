"""Price histories, forecasts and pairs of products.

The small price trails and receipts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators.affinity import bought_together
from shelfwise.operators.forecast import demand_forecast, department_days
from shelfwise.operators.price_history import price_history
from shelfwise.schemas import AUDIT_LOG, TABLES
from shelfwise.sources.tables import Tables

T0 = dt.datetime(2021, 1, 1)


def image(key, price):
    return None if price is None else json.dumps({"product_id": key, "country_id": 1, "price": price}, separators=(",", ":"))


def test_price_history_equals_the_table_of_every_moment(spark):
    draw = random.Random(2)
    table = {key: draw.choice([None, 1.5, 2.0]) for key in range(40)}
    moments, trail = [(T0, dict(table))], []
    for day in range(1, 12):
        at = T0 + dt.timedelta(days=day)
        for key in draw.sample(range(40), 15):
            for _ in range(draw.choice([1, 1, 2])):  # sometimes twice at one time
                new = draw.choice([None, 1.5, 2.0, 2.5])
                if new is None and table[key] is None:
                    continue
                kind = "INSERT" if table[key] is None else "DELETE" if new is None else "UPDATE"
                trail.append((len(trail) + 1, "production.product_price", image(key, table[key]), image(key, new),
                              kind, at, "u", at))
                table[key] = new
        moments.append((at, dict(table)))
    trail.append((999, "production.product", '{"product_id":1}', '{"product_id":1}', "UPDATE", T0, "u", T0))
    draw.shuffle(trail)
    now = [(key, 1, Decimal(str(price))) for key, price in table.items() if price is not None]
    found = price_history(spark.createDataFrame(now + now[:3], TABLES["product_price"]),
                          spark.createDataFrame(trail, AUDIT_LOG).repartition(5)).collect()
    for at, prices in moments:
        valid = [(r.product_id, float(r.price)) for r in found
                 if (r.valid_from is None or r.valid_from <= at) and (r.valid_to is None or at < r.valid_to)]
        assert sorted(valid) == sorted((k, p) for k, p in prices.items() if p is not None)
    by_key = defaultdict(list)
    for r in found:
        by_key[r.product_id].append((r.valid_from or dt.datetime.min, r.valid_to, r.price))
    for own in by_key.values():
        own.sort(key=lambda s: s[0])
        assert all(a[1] < b[0] or a[1] == b[0] and a[2] != b[2] for a, b in zip(own, own[1:]))
    assert price_history(spark.createDataFrame([], TABLES["product_price"]),
                         spark.createDataFrame([], AUDIT_LOG)).count() == 0


def test_forecast_beats_last_week_and_ignores_the_future(spark, sf001):
    t, cutoff = Tables(spark, sf001), dt.date(2021, 6, 2)
    rest = (t.product, t.category, t.stores)
    found = {(r.stores_id, r.dep, r.sales_date): r.forecast
             for r in jobs.demand_forecast(spark, sf001, str(cutoff)).collect()}
    real = {(r.stores_id, r.dep, r.sales_date): r.units for r in department_days(
        t.sales_header, t.sales_detail, *rest, "2021-06-30").collect()}
    series = {key[:2] for key in real if key[2] <= cutoff}
    days = [cutoff + dt.timedelta(i) for i in range(1, 29)]
    assert set(found) == {(*s, day) for s in series for day in days}
    assert all(value >= 0 for value in found.values())
    error = sum((found[key] - real.get(key, 0)) ** 2 for key in found)
    last_week = sum((real.get((*key[:2], key[2] - dt.timedelta(7 * -(-(key[2] - cutoff).days // 7))), 0)
                     - real.get(key, 0)) ** 2 for key in found)
    assert error <= 0.9 * last_week, (error, last_week)
    past = t.sales_header.where(F.col("sales_date") <= F.lit(cutoff)).repartition(3)
    again = demand_forecast(past, t.sales_detail.repartition(5), *rest, cutoff).collect()
    assert {(r.stores_id, r.dep, r.sales_date): r.forecast for r in again} == found


def test_long_receipts_and_rare_products(spark):
    lines = [(n, n // 200, n % 200, 1) for n in range(400)] + [(1000 + n, 10 + n, 1, 1) for n in range(2500)]
    lines += [(5000, 0, 1, 1), (5001, 99_999, 1, 0)]
    schema = "detail_id long, sales_id long, product_id long, unit int"
    found = bought_together(spark.createDataFrame(lines, schema)).collect()
    assert found == []  # two of 2,502 receipts are less than a thousandth
    found = bought_together(spark.createDataFrame(lines[:400], schema)).collect()
    assert len(found) == 200 * 199 // 2 and {(r.receipts_both, r.lift) for r in found} == {(2, 1.0)}
    assert bought_together(spark.createDataFrame([], schema)).count() == 0
