"""Plan checks: no Python in the hot path, no cross products, pushed filters, pruned scans."""

from __future__ import annotations

import re

import pytest

from shelfwise import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = ["sales_by_period_long", "availability_long", "store_day_availability",
        "assortment_by_format", "reject_receipts", "json_to_rows", "receipt_reconciliation",
        "sales_on_gap_days", "check_foreign_key", "sample_gaps"]


def _plan(df, capsys) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # print scan details whole
    try:
        df.explain()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)
    return capsys.readouterr().out


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cross_products(spark, sf001, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, sf001), capsys)
    assert not any(n in plan for n in PYTHON_NODES), name
    assert not any(n in plan for n in CROSS_NODES), name


def test_window_filters_reach_the_scans(spark, sf001, capsys):
    plan = _plan(jobs.sales_by_period_long(spark, sf001, "2021-02-01", "2021-02-28"), capsys)
    header_scan = [line for line in plan.splitlines()
                   if "FileScan parquet" in line and "sales_header" in line][0]
    assert "GreaterThanOrEqual(sales_date,2021-02-01)" in header_scan
    detail_scan = [line for line in plan.splitlines()
                   if "FileScan parquet" in line and "sales_detail" in line][0]
    schema = re.search(r"ReadSchema: struct<([^>]*)>", detail_scan).group(1)
    assert "modified_date" not in schema  # columns the report does not need are not read

    plan = _plan(jobs.availability_long(spark, sf001, "2021-02-01", "2021-02-28"), capsys)
    scan = [line for line in plan.splitlines()
            if "FileScan parquet" in line and "scanned_gap" in line][0]
    assert "LessThanOrEqual(scanned_date,2021-02-28)" in scan


def test_no_unpartitioned_window_over_facts(spark, sf001, capsys):
    for name in ("sales_by_period_long", "availability_long", "store_day_availability",
                 "receipt_total"):
        plan = _plan(getattr(jobs, name)(spark, sf001), capsys)
        for line in plan.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line and "specifiedwindowframe" in line
                spec = line.split("windowspecdefinition(", 1)[1]
                assert not spec.startswith("specifiedwindowframe"), (name, line)
