"""Chains of parents and groupings into clusters against direct computation."""

import random

import numpy as np
import pytest

from cauce.operators.chains import chain_figures
from cauce.operators.clustering import compare_cluster_counts
from cauce.plans.outbreak import INFECTION_CHAINS_SQL, infection_chains
from tests.helpers import assert_same_rows, duckdb_frame


def figures(parent):
    """{key: (origin, generation, children, chain size)} by walking each chain."""
    found = {}
    for key in parent:
        at, steps, seen = key, 0, set()
        while at not in seen and parent[at] in parent:
            seen.add(at)
            at, steps = parent[at], steps + 1
        found[key] = (None, None) if at in seen else (at, steps)
    origins = [origin for origin, _ in found.values()]
    ups = list(parent.values())
    return {key: (*f, ups.count(key), origins.count(f[0]) if f[0] is not None else None) for key, f in found.items()}


def test_chains(spark):
    """One long chain, a cycle with a tail, a row that is its own parent, unknown parents and random trees."""
    rng = random.Random(4)
    parent = {i: i - 1 for i in range(300)} | {1000: 1002, 1001: 1000, 1002: 1001, 1003: 1000, 1004: 1003, 1005: 1005, 1006: 1005}
    parent |= {i: rng.choice([None, 5000, rng.randrange(2000, 2100)]) for i in range(2000, 2100)}
    rows = spark.createDataFrame(list(parent.items()), "id long, up long")
    got = {r[0]: tuple(r[1:]) for r in chain_figures(rows, "id", "up").collect()}
    assert got == figures(parent)
    assert chain_figures(rows.where("false"), "id", "up").count() == 0


def test_infection_chains(spark, small):
    assert_same_rows(infection_chains(spark, small), duckdb_frame(INFECTION_CHAINS_SQL, small))


def test_cluster_counts(spark):
    """Silhouettes from sums equal those over all pairs of rows, and costs come near the best of many starts."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    rng = np.random.default_rng(2)
    points = np.concatenate([rng.integers(0, 12, (40, 2)) + centre for centre in ([0, 0], [40, 5], [20, 30])] + [[[90, 90]]])
    rows = spark.createDataFrame([(int(a), int(b)) for a, b in points] + [(None, 1)], "a int, b int")
    got = {r.k: r for r in compare_cluster_counts(rows, ["a", "b"], range(2, 6)).collect()}
    assert sorted(got) == [2, 3, 4, 5]
    assert got[4].silhouette > got[2].silhouette
    vectors = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows.dropna()).cache()
    distance = ((points[:, None] - points[None]) ** 2).sum(2)
    for k in (3, 4):
        fits = [KMeans(k=k, seed=s, maxIter=100, tol=1e-9).fit(vectors) for s in range(4)]
        best = min(fits, key=lambda m: m.summary.trainingCost)
        assert got[k].cost <= 1.05 * best.summary.trainingCost
        if got[k].cost == pytest.approx(best.summary.trainingCost):  # the same grouping: compare its silhouette
            own = ((points[:, None] - np.array(best.clusterCenters())[None]) ** 2).sum(2).argmin(1)
            each = []
            for i in range(len(points)):
                mine = (own == own[i]) & (np.arange(len(points)) != i)
                a = distance[i, mine].mean() if mine.any() else None
                b = min(distance[i, own == c].mean() for c in range(k) if c != own[i])
                each.append((b - a) / max(a, b) if a is not None and max(a, b) > 0 else 0)
            assert got[k].silhouette == pytest.approx(np.mean(each))


def test_fewer_points_than_clusters(spark):
    rows = spark.createDataFrame([(1, 1)] * 5 + [(2, 2), (9, 9)], "a int, b int")
    got = [tuple(r) for r in compare_cluster_counts(rows, ["a", "b"], range(2, 6)).collect()]
    assert [k for k, *_ in got] == [2, 3] and got[1][1] == pytest.approx(0)
    assert compare_cluster_counts(rows.where("false"), ["a", "b"], range(2, 4)).count() == 0
