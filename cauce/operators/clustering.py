"""Comparing groupings of a table into different numbers of clusters.

Every pass over the table serves all groupings at once. Tasks send back one row of sums for each cluster, so
what reaches the driver does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.operators.cleaning import drop_incomplete
from cauce.operators.layout import materialize


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Points × centres."""
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(2)


def _seeded_centres(points: np.ndarray, weight: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++: each next centre is drawn by squared distance to those chosen before."""
    chosen = [points[rng.choice(len(points), p=weight / weight.sum())]]
    for _ in range(k - 1):
        far = weight * squared_distances(points, np.array(chosen)).min(1)
        chosen.append(points[rng.choice(len(points), p=far / far.sum())])
    return np.array(chosen)


def _settled_centres(points: np.ndarray, weight: np.ndarray, centres: np.ndarray, steps: int = 300) -> tuple[float, np.ndarray]:
    """Lloyd steps until nothing moves, and the cost; infinite if a cluster lost all its points."""
    for _ in range(steps):
        distance = squared_distances(points, centres)
        own = distance.argmin(1)
        size = np.bincount(own, weight, len(centres))
        if not size.all():
            return np.inf, centres
        new = np.stack([np.bincount(own, weight * x, len(centres)) / size for x in points.T], 1)
        if np.allclose(new, centres, rtol=0, atol=1e-9):
            break
        centres = new
    return float((weight * distance.min(1)).sum()), centres


def _blocks(batches: Iterator[pa.RecordBatch], features: list[str], most: int = 8192) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        points = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in features], 1).astype(float)
        weight = batch["weight"].to_numpy().astype(float)
        for low in range(0, len(points), most):
            yield points[low : low + most], weight[low : low + most]


def cluster_sums(points: DataFrame, features: list[str], groupings: list[np.ndarray]) -> list[np.ndarray]:
    """For each grouping, an array clusters × (rows, sum of squared norms, cost, sum of each feature) over the
    points nearest to each centre; ties go to the first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(c), 3 + len(features))) for c in groupings]
        for x, weight in _blocks(batches, features):
            norm = (x**2).sum(1)
            for sums, centres in zip(total, groupings, strict=True):
                distance = squared_distances(x, centres)
                own = distance.argmin(1)
                for j, value in enumerate([np.ones(len(x)), norm, distance.min(1), *x.T]):
                    sums[:, j] += np.bincount(own, weight * value, len(centres))
        rows = [(g, c, sums[c].tolist()) for g, sums in enumerate(total) for c in range(len(sums))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["g", "c", "sums"])

    parts = points.mapInArrow(add, "g long, c long, sums array<double>")
    wide = parts.groupBy("g", "c").agg(*[F.sum(F.col("sums")[j]).alias(f"s{j}") for j in range(3 + len(features))]).collect()
    out = [np.zeros((len(c), 3 + len(features))) for c in groupings]
    for g, c, *sums in wide:
        out[g][c] = sums
    return out


def mean_silhouettes(points: DataFrame, features: list[str], groupings: list[np.ndarray], sums: list[np.ndarray]) -> list[float]:
    """Mean silhouette of squared distances for each grouping, exact and without comparing rows.

    The mean squared distance from x to the rows of a cluster with n rows, mean m and sum of squared norms q is
    |x|² - 2 x·m + q / n. For x's own cluster that is scaled by n / (n - 1), as x is no row of its own company.
    Lone rows, and those at no distance from either cluster, count 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(groupings))
        for x, weight in _blocks(batches, features):
            for g, (centres, s) in enumerate(zip(groupings, sums, strict=True)):
                n, q, mean = s[:, 0], s[:, 1], s[:, 3:] / s[:, :1]
                own = squared_distances(x, centres).argmin(1)
                each = np.maximum((x**2).sum(1)[:, None] - 2 * x @ mean.T + q / n, 0)
                row = np.arange(len(x))
                a = each[row, own] * n[own] / np.maximum(n[own] - 1, 1)
                each[row, own] = np.inf
                b = each.min(1)
                most = np.maximum(a, b)
                total[g] += (weight * np.where((n[own] > 1) & (most > 0), (b - a) / np.where(most > 0, most, 1), 0)).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["g", "total"])

    found = {r["g"]: r["s"] for r in points.mapInArrow(score, "g long, total double").groupBy("g").agg(F.sum("total").alias("s")).collect()}
    return [found[g] / s[:, 0].sum() for g, s in enumerate(sums)]


def compare_cluster_counts(df: DataFrame, features: list[str], counts: range, starts: int = 10, sample: int = 20_000,
                           steps: int = 200, seed: int = 11) -> DataFrame:
    """(k, cost, silhouette) of squared-distance clusterings of ``df`` into each number of clusters in ``counts``.

    Equal rows are counted once and weighted. ``starts`` seeded starts for each k are tried on at most
    ``sample`` different points, taken by hash; the best one goes on over all rows until each centre is the mean
    of the rows nearest to it. Rows without all features are left out; a k above the number of different points
    has no row. A rerun gives the same rows.
    """
    cast = [F.col(f"`{c}`").cast("double").alias(c) for c in features]
    points = materialize(drop_incomplete(df.select(*cast)).groupBy(*features).agg(F.count(F.lit(1)).alias("weight")))
    taken = points.orderBy(F.xxhash64(*features), *features).limit(sample).toArrow()
    schema = "k int, cost double, silhouette double"
    counts = [k for k in counts if k <= taken.num_rows or k <= points.count()]
    if not counts:
        return df.sparkSession.createDataFrame([], schema)
    # Distances keep more digits around the middle of the points.
    middle = points.agg(*[F.avg(c).alias(c) for c in features]).first()
    points = points.select(*[(F.col(c) - F.lit(middle[c])).alias(c) for c in features], "weight")
    few = np.stack([taken[c].to_numpy() - middle[c] for c in features], 1)
    weight = taken["weight"].to_numpy().astype(float)
    groupings = []
    for k in counts:
        rng = np.random.default_rng([seed, k])
        best = min((_settled_centres(few, weight, _seeded_centres(few, weight, k, rng)) for _ in range(starts)), key=lambda found: found[0])
        groupings.append(best[1])
    for _ in range(steps):
        sums = cluster_sums(points, features, groupings)
        new = [np.where(s[:, :1] > 0, s[:, 3:] / np.maximum(s[:, :1], 1), c) for s, c in zip(sums, groupings, strict=True)]
        moved = max(np.abs(a - b).max() for a, b in zip(new, groupings, strict=True))
        if moved <= 1e-6:
            break
        groupings = new
    else:
        raise RuntimeError(f"centres still move by {moved} after {steps} steps")
    found = mean_silhouettes(points, features, groupings, sums)
    rows = [(int(k), float(s[:, 2].sum()), float(x)) for k, s, x in zip(counts, sums, found, strict=True)]
    return df.sparkSession.createDataFrame(rows, schema)
