"""Rows dealt to tasks by a key, so that no task holds more as a table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: About so many rows of the table counted go to one task.
ROWS_PER_TASK = 250_000


def tasks_for(df: DataFrame, weight: int = 1) -> int:
    """The number of tasks that ``df`` is worth: it grows with the rows, each counted ``weight`` times."""
    return max(1, -(-df.count() * weight // ROWS_PER_TASK))


def dealt(key: str, *tables: DataFrame) -> list[DataFrame]:
    """Each table dealt by ``key`` alike, to the number of tasks that the last one is worth.

    Adaptive execution merges partitions by their compressed bytes.  Runs of ids compress
    so well that millions of rows would meet in one task; a number that is given stays.
    """
    parts = tasks_for(tables[-1])
    return [table.repartition(parts, key) for table in tables]
