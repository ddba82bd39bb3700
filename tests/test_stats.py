"""Exact order statistics against brute force on rows built here."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cauce.operators import stats


def brute_lower(values, p):
    v = sorted(values)
    k = max(math.ceil(p * len(v)), 1)
    return v[k - 1]


def brute_linear(values, p):
    return float(np.quantile(np.array(values, dtype=float), p))


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_exact_quantiles_match_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    cols = {"a": [rng.randint(-5, 5) for _ in range(301)],  # many ties
            "b": [rng.gauss(0, 100) for _ in range(57)],
            "c": [7.0]}  # one value
    for name, values in cols.items():
        rows += [(name, float(v)) for v in values]
    rows += [("a", None), ("d", None)]  # NULLs, and a key with no value at all
    df = spark.createDataFrame(rows, "k string, v double")
    counts = df.groupBy("k", "v").agg(F.count(F.lit(1)).alias("cnt"))
    probs = [0.0, 0.25, 0.5, 0.75, 0.99, 1.0]
    for method, brute in [("lower", brute_lower), ("linear", brute_linear)]:
        got = {(r["k"], r["p"]): r["q"] for r in stats.exact_quantiles(counts, ["k"], "v", "cnt", probs, method).collect()}
        for name, values in cols.items():
            for p in probs:
                assert got[(name, p)] == pytest.approx(brute(values, p)), (method, name, p)
        assert all(got[("d", p)] is None for p in probs)


def test_running_totals_with_null_keys_and_small_buckets(spark):
    rows = [(None, float(i % 13), 1) for i in range(200)] + [("x", float(i), 2) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, v double, w long")
    counts = df.groupBy("k", "v").agg(F.sum("w").alias("w"))
    for buckets in (2, 4):
        cum = stats.running_totals(counts, ["k"], "v", ["w"], ranges=buckets).collect()
        assert len(cum) == 13 + 50
        for r in cum:
            vals = [x for x in rows if x[0] == r["k"] and x[1] <= r["v"]]
            assert r["cum_w"] == sum(x[2] for x in vals)


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 16), (1, 20000), (2, 3)], "part long, whole long")
    got = [r[0] for r in df.select(stats.percent(F.col("part"), F.col("whole"), 2)).collect()]
    # 12.5, 6.25 -> 6.25, 0.005 -> 0.01 (half up), 66.666... -> 66.67
    assert got == [12.5, 6.25, 0.01, 66.67]
    zero = spark.createDataFrame([(1, 0)], "part long, whole long")
    assert zero.select(stats.percent(F.col("part"), F.col("whole"), 2)).first()[0] is None


def test_join_null_safe(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    b = spark.createDataFrame([(None, 10), ("x", 20)], "k string, b int")
    got = sorted((r["k"] or "", r["a"], r["b"]) for r in stats.join_null_safe(a, b, ["k"]).collect())
    assert got == [("", 1, 10), ("x", 2, 20)]


def test_exact_quantiles_without_keys(spark):
    df = spark.createDataFrame([(float(v),) for v in [4, 1, 3, 2]], "v double")
    counts = df.groupBy("v").agg(F.count(F.lit(1)).alias("cnt"))
    got = {r["p"]: r["q"] for r in stats.exact_quantiles(counts, [], "v", "cnt", [0.5], "linear").collect()}
    assert got == {0.5: 2.5}


def test_quantiles_across_ranges(spark):
    """Many ranges, one value holding a third of the rows, and ranks at the edges of ranges."""
    rng = random.Random(9)
    values = [float(rng.randint(0, 400)) for _ in range(2000)] + [250.0] * 1000
    counts = spark.createDataFrame([("a", v) for v in values] + [("b", None)], "k string, v double").groupBy("k", "v").agg(F.count(F.lit(1)).alias("cnt"))
    cum = stats.running_totals(counts, ["k"], "v", ["cnt"], ranges=7)
    assert {r.v: r.cum_cnt for r in cum.collect()} == {v: sum(x <= v for x in values) for v in set(values)}
    probs = [i / 20 for i in range(21)]
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merged, "false")  # keeps small ranges apart
    try:
        got = {r.p: r.q for r in stats.exact_quantiles(counts, ["k"], "v", "cnt", probs, "lower").where("k = 'a'").collect()}
    finally:
        spark.conf.unset(merged)
    assert got == {p: brute_lower(values, p) for p in probs}
