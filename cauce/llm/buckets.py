"""Comparing the rows of each bucket without emitting pairs and without one task per bucket."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.operators.layout import materialize


def compared(rows: DataFrame, key: str, spread: str, most: int, compare: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``compare`` to all rows that share ``key``.

    A bucket of more than ``most`` rows is cut into parts by a hash of ``spread``, and each two parts
    meet in a block of their own, so a large bucket is shared out among many tasks and no pair is
    missed. ``compare`` gets whole blocks at a time, sorted by the long column ``block``; rows with
    different ``part`` meet only there, and ``own`` marks blocks of a single part.
    """
    rows = materialize(rows)
    large = rows.groupBy(key).count().where(F.col("count") > most).select(key, F.ceil(F.col("count") / most).cast("int").alias("parts"))
    split = (
        rows.join(large, key)
        .withColumn("part", F.expr(f"cast(pmod(xxhash64({spread}, 7), parts) as int)"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("own", F.expr("part = other"))
        .withColumn("block", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
        .drop("parts", "other")
    )
    whole = rows.join(large, key, "left_anti").select("*", F.lit(0).alias("part"), F.lit(True).alias("own"), F.xxhash64(key, F.lit(0), F.lit(0)).alias("block"))
    blocks = whole.unionByName(split).repartition("block").sortWithinPartitions("block")
    return blocks.mapInArrow(whole_blocks(compare), schema)


def whole_blocks(compare: Callable[[pa.Table], pa.Table], most: int = 1 << 17):
    """``mapInArrow`` step over rows sorted by block: about ``most`` rows at a time, blocks unbroken."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= most:
                table = pa.Table.from_batches(held)
                block = table["block"].to_numpy()
                end = int(np.searchsorted(block, block[-1], "left"))
                if end:
                    yield from compare(table.slice(0, end)).to_batches()
                    held = table.slice(end).to_batches()
        if held:
            yield from compare(pa.Table.from_batches(held)).to_batches()

    return step


class Forest:
    """Joins linked rows into trees: of all links inside a block only a spanning forest leaves the task."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def find(self, x: np.ndarray) -> np.ndarray:
        root = self.root[x]
        while (self.root[root] != root).any():
            root = self.root[root]
        return root

    def link(self, x: np.ndarray, y: np.ndarray) -> None:
        while len(x):
            x, y = self.find(x), self.find(y)
            apart = x != y
            x, y = np.maximum(x, y)[apart], np.minimum(x, y)[apart]
            np.minimum.at(self.root, x, y)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(self.root))
        root = self.find(rows)
        away = np.flatnonzero(root != rows)
        return away, root[away]


def largest_first(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of rows that puts the largest blocks first, and the size of each row's block in that order."""
    _, own, size = np.unique(block, return_inverse=True, return_counts=True)
    order = np.lexsort((own, -size[own]))
    return order, size[own][order]
