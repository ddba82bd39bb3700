"""Properties on generated data: exact operators agree with brute force and do not depend on how
the rows are partitioned; splits are disjoint and complete; layout keeps the rows."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cauce.operators import features, layout, profiling, stats

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=60)


@SETTINGS
@given(xs=values, buckets=st.sampled_from([2, 3, None]))
def test_exact_quantiles_equal_brute_force(spark, xs, buckets):
    df = spark.createDataFrame([(("k", None if x is None else float(x))) for x in xs], "k string, v double")
    counts = df.groupBy("k", "v").agg(F.count(F.lit(1)).alias("cnt"))
    cum = stats.running_totals(counts, ["k"], "v", ["cnt"], ranges=buckets)
    got = {(r["p"]): r["q"] for r in stats.exact_quantiles(counts, ["k"], "v", "cnt", [0.1, 0.5, 0.9], "lower", cum).collect()}
    present = sorted(x for x in xs if x is not None)
    for p, q in got.items():
        if not present:
            assert q is None
        else:
            assert q == present[max(math.ceil(p * len(present)), 1) - 1]


@SETTINGS
@given(xs=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=2, max_size=80), parts=st.integers(1, 7))
def test_profiles_do_not_depend_on_partitioning(spark, xs, parts):
    base = spark.createDataFrame([(x, x * x % 97) for x in xs], "a double, b double")
    one = {r["columna"]: r for r in profiling.describe_numeric(base.coalesce(1), ["a", "b"]).collect()}
    many = {r["columna"]: r for r in profiling.describe_numeric(base.repartition(parts), ["a", "b"]).collect()}
    for col in ("a", "b"):
        for stat in ("n", "minimo", "q1", "mediana", "q3", "maximo"):
            assert one[col][stat] == many[col][stat]
        assert one[col]["media"] == pytest.approx(many[col]["media"], rel=1e-9, abs=1e-6)
    assert one["a"]["mediana"] == pytest.approx(float(np.median(xs)))


@SETTINGS
@given(n=st.integers(1, 3000), share=st.floats(0.05, 0.95), seed=st.integers(0, 10_000))
def test_split_is_disjoint_complete_and_stable(spark, n, share, seed):
    df = spark.range(n).withColumnRenamed("id", "key")
    a1, b1 = features.split_train_test(df.repartition(3), (share, 1 - share), seed, key="key")
    a2, _ = features.split_train_test(df.repartition(5), (share, 1 - share), seed, key="key")
    ka, kb = {r[0] for r in a1.collect()}, {r[0] for r in b1.collect()}
    assert not ka & kb and len(ka | kb) == n
    assert ka == {r[0] for r in a2.collect()}


@SETTINGS
@given(levels=st.lists(st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])), min_size=1, max_size=40))
def test_indicators_mark_at_most_one_level(spark, levels):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(levels)], "id long, x string")
    vocab = features.fit_vocabulary(df, ["x"])
    rows = features.dummy_columns(df, ["x"], vocab).collect()
    names = features.dummy_names("x", vocab["x"])
    for r in rows:
        total = sum(r[c] for c in names)
        assert total == (0.0 if r["x"] is None else 1.0)


@SETTINGS
@given(n=st.integers(0, 500), per=st.integers(1, 200))
def test_resize_keeps_rows(spark, n, per):
    df = spark.range(n).repartition(4)
    out = layout.resize_partitions(df, per)
    assert layout.partition_count(out) == max(1, math.ceil(n / per))
    assert sorted(r[0] for r in out.collect()) == list(range(n))
