"""Materialisation and layout: checkpoint to Parquet, cache, and partition sizing.

These keep a table's rows unchanged and only change how Spark holds or splits them.
"""

from __future__ import annotations

import math
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from cauce.session import fresh_folder


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new folder (under the shared work root unless ``path`` is
    given) and continue from the files, which cuts the lineage: a lost executor then recomputes
    from the written copy, not from the start of the job."""
    target = path or fresh_folder(df.sparkSession, "materialized")
    df.write.mode("errorifexists").parquet(target)
    return df.sparkSession.read.parquet(target)


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` for reuse inside the ``with`` block and release it on exit.

    Actions that should reuse it belong inside the block.
    """
    held = df.persist(level)
    try:
        yield held
    finally:
        held.unpersist(blocking=True)


def partition_count(df: DataFrame) -> int:
    """Current number of partitions."""
    return df.rdd.getNumPartitions()


def set_partitions(df: DataFrame, n: int) -> DataFrame:
    """Grow to ``n`` partitions with a shuffle, or shrink to ``n`` by merging without one."""
    n = max(1, int(n))
    return df.repartition(n) if n > partition_count(df) else df.coalesce(n)


def resize_partitions(df: DataFrame, rows_per_partition: int = 100_000) -> DataFrame:
    """About ``rows_per_partition`` rows per partition: max(1, ceil(rows / rows_per_partition)).

    Counting is one pass. The table is reshuffled only when that target exceeds the current count,
    and merged otherwise.
    """
    rows = df.count()
    return set_partitions(df, max(1, math.ceil(rows / rows_per_partition)))
