"""Tables written between steps, and hash folds for held-out rows."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir, shared_dir


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries built inside give up their shuffle files when they end.

    Otherwise the files of all steps add up on disk until the driver collects garbage.
    """
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once: a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    with shuffles_freed(df.sparkSession):
        return df.select("*").checkpoint(eager=True)  # the setting holds for new queries only


def saved_table(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, as a new Parquet table in the shared folder (smaller for wide rows)."""
    folder = f"{shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    with shuffles_freed(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def fold(key: Column | str, folds: int) -> Column:
    """A repeatable fold number from a key's text (null keys: null)."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(column.cast("string").cast("binary")) % folds
