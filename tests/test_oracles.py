"""Each query with a SQL statement of what it returns is compared with DuckDB."""

from __future__ import annotations

from pathlib import Path

import pytest

from shelfwise import jobs
from tests.helpers import assert_same_rows, duck

SQL = sorted((Path(jobs.__file__).parent).rglob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL, ids=[p.stem for p in SQL])
def test_query_matches_sql(spark, folder, sql_file):
    from tests.conftest import data_root
    data_dir = str(data_root() / folder)
    job = getattr(jobs, sql_file.stem)
    assert_same_rows(job(spark, data_dir), duck(data_dir, sql_file.read_text()))
