"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import duckdb

from shelfwise.schemas import TABLES


def _norm(v):
    if isinstance(v, Decimal):
        return ("num", format(v.normalize(), "f"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", format(Decimal(v).normalize(), "f"))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("time", v.isoformat())
    if v is None:
        return ("null", "")
    return ("text", str(v))


def canon(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, expected_rows) -> None:
    got = canon(spark_df.collect())
    want = canon(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"first differences: {diff[:3]}"
