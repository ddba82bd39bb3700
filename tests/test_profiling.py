"""Profiles on rows built here: NULLs, constant and empty columns, ties, brute-force checks."""

import math
import random

import numpy as np
import pytest

from cauce.operators import profiling


def test_describe_numeric_edge_columns(spark):
    rows = [(1, 5, None), (2, 5, None), (3, 5, None), (None, 5, None)]
    df = spark.createDataFrame(rows, "a int, const int, empty int")
    got = {r["columna"]: r for r in profiling.describe_numeric(df, ["a", "const", "empty"]).collect()}
    assert got["a"]["n"] == 3 and got["a"]["mediana"] == 2.0 and got["a"]["q1"] == 1.5
    assert got["const"]["desv"] == 0.0 and got["const"]["q3"] == 5.0
    assert got["empty"]["n"] == 0 and got["empty"]["media"] is None and got["empty"]["q1"] is None


def test_describe_categorical_ties_and_all_null(spark):
    rows = [("b", None), ("a", None), ("b", None), ("a", None), (None, None)]
    df = spark.createDataFrame(rows, "x string, y string")
    got = {r["columna"]: r for r in profiling.describe_categorical(df, ["x", "y"]).collect()}
    assert (got["x"]["n"], got["x"]["distintos"], got["x"]["moda"], got["x"]["n_moda"]) == (4, 2, "a", 2)
    assert (got["y"]["n"], got["y"]["distintos"], got["y"]["moda"], got["y"]["n_moda"]) == (0, 0, None, 0)


def test_dominant_columns_null_can_win_and_ties_prefer_text(spark):
    rows = [(None, 1), (None, 1), ("a", 2), ("b", 2)]
    df = spark.createDataFrame(rows, "x string, n int")
    got = {r["columna"]: r for r in profiling.dominant_columns(df, ["x", "n"], 0.5).collect()}
    assert got["x"]["valor"] is None and got["x"]["cuota"] == 0.5 and got["x"]["dominante"] is True
    assert got["n"]["valor"] == "1"


def test_correlation_constant_and_sparse_pairs(spark):
    rows = [(1.0, 2.0, 3.0, None), (2.0, 4.1, 3.0, 1.0), (3.0, 5.9, 3.0, None), (4.0, 8.0, 3.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r["col_a"], r["col_b"]): r for r in profiling.correlation_pairs(df, ["a", "b", "c", "d"]).collect()}
    assert got[("a", "b")]["r"] == pytest.approx(np.corrcoef([1, 2, 3, 4], [2, 4.1, 5.9, 8])[0, 1])
    assert got[("a", "c")]["r"] is None and got[("a", "c")]["n"] == 4
    assert got[("a", "d")]["r"] is None and got[("a", "d")]["n"] == 1


def test_correlations_equal_brute_force_with_missing_values(spark):
    """Large values far from zero, gaps that differ by column, and values that are no numbers."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 4)) @ rng.normal(size=(4, 4)) + [1e7, 0, -50, 3]
    x[rng.random(x.shape) < 0.2] = np.nan
    rows = [[None if math.isnan(v) else float(v) for v in r] + [math.nan if i == 7 else float(i)] for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double").repartition(5)
    got = {(r["col_a"], r["col_b"]): r for r in profiling.correlation_pairs(df, list("abcde")).collect()}
    for i, j in [(i, j) for i in range(4) for j in range(i + 1, 4)]:
        both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
        r = got["abcd"[i], "abcd"[j]]
        assert r["n"] == both.sum() and r["r"] == pytest.approx(np.corrcoef(x[both, i], x[both, j])[0, 1], abs=1e-9)
    assert [got[c, "e"]["r"] is None for c in "abcd"] == [x[7, i] == x[7, i] for i in range(4)]


def test_rank_correlations_orders_and_breaks_ties(spark):
    pairs = spark.createDataFrame(
        [("a", "b", 3, 0.5), ("a", "c", 3, 0.5), ("b", "c", 3, -0.2), ("a", "d", 3, None)],
        "col_a string, col_b string, n long, r double")
    out = profiling.rank_correlations(pairs, ["a", "b", "c", "d"], k=2).collect()
    alta = [(r["col_a"], r["col_b"]) for r in sorted(out, key=lambda r: r["puesto"]) if r["extremo"] == "alta"]
    baja = [(r["col_a"], r["col_b"]) for r in sorted(out, key=lambda r: r["puesto"]) if r["extremo"] == "baja"]
    assert alta == [("a", "b"), ("a", "c")]
    assert baja == [("b", "c"), ("a", "b")]


def brute_ks(values):
    x = np.sort(np.array(values, dtype=float))
    n = len(x)
    mu, sd = x.mean(), x.std(ddof=1)
    phi = np.array([0.5 * math.erfc(-(v - mu) / sd / math.sqrt(2)) for v in x])
    upper = np.arange(1, n + 1) / n - phi
    lower = phi - np.arange(0, n) / n
    return max(upper.max(), lower.max())


def kolmogorov_q(lam):
    return max(0.0, min(1.0, 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 200))))


def test_normality_statistic_and_p_value(spark):
    rng = random.Random(3)
    normal = [rng.gauss(10, 2) for _ in range(400)]
    skewed = [rng.expovariate(1.0) for _ in range(400)]
    ties = [float(rng.randint(0, 3)) for _ in range(100)]
    rows = [(a, b, c if i < 100 else None, 4.0) for i, (a, b, c) in enumerate(zip(normal, skewed, ties + [0.0] * 300))]
    df = spark.createDataFrame(rows, "n double, s double, t double, k double")
    got = {r["columna"]: r for r in profiling.normality_test(df, ["n", "s", "t", "k"]).collect()}
    for col, values in [("n", normal), ("s", skewed), ("t", ties)]:
        d = brute_ks(values)
        assert got[col]["estadistico"] == pytest.approx(d, abs=1e-9)
        assert got[col]["p_valor"] == pytest.approx(kolmogorov_q(math.sqrt(len(values)) * d), abs=1e-9)
    assert got["n"]["es_normal"] is True and got["s"]["es_normal"] is False
    assert got["k"]["estadistico"] is None and got["k"]["p_valor"] is None and got["k"]["es_normal"] is None


def test_outlier_report_counts_nulls_apart_and_keeps_fence_values(spark):
    # q1 = 1, q3 = 2 (lower quartiles of 1..2 repeated), fences -2 and 5: 5 stays, 6 is out.
    values = [1, 1, 2, 2, 5, 6, None, -2, 1, 2]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    r = profiling.outlier_report(df, ["x"]).first()
    assert (r["q1"], r["q3"], r["inferior"], r["superior"]) == (1.0, 2.0, -2.0, 5.0)
    assert r["atipicos"] == 1 and r["nulos"] == 1 and r["pct"] == 10.0


def test_box_summary_iqr_zero(spark):
    df = spark.createDataFrame([(v,) for v in [3, 3, 3, 3, 9]], "x int")
    got = {r["etapa"]: r for r in profiling.box_summary(df, ["x"]).collect()}
    assert got["despues"]["n"] == 4 and got["antes"]["n"] == 5
    assert got["antes"]["bigote_sup"] == 3.0 and got["despues"]["q3"] == 3.0


def test_value_frequencies_top_numeric_with_null_last(spark):
    rows = [(None, 1), (None, 1), ("a", 2), ("a", None), ("b", None), ("c", 3)]
    df = spark.createDataFrame(rows, "t string, n int")
    out = profiling.value_frequencies(df, ["t"], ["n"], top=2).collect()
    num = {r["valor"]: r["cantidad"] for r in out if r["columna"] == "n"}
    # counts 1:2, NULL:2, 2:1, 3:1 -> the two most frequent, the tie going to the value before NULL
    assert num == {"1": 2, None: 2}
    text = {r["valor"]: r["porcentaje"] for r in out if r["columna"] == "t"}
    assert text == {None: 33.33, "a": 33.33, "b": 16.67, "c": 16.67}


def test_null_profile_and_duplicates(spark):
    rows = [(1, None), (1, None), (2, "x")]
    df = spark.createDataFrame(rows, "a int, b string")
    got = {r["columna"]: r for r in profiling.null_profile(df).collect()}
    assert got["b"]["nulos"] == 2 and got["b"]["pct"] == 66.6667 and got["a"]["con_nulos"] is False
    d = profiling.duplicate_count(df).first()
    assert (d["filas"], d["distintas"], d["duplicados"]) == (3, 2, 1)


def test_quantiles_approx_within_rank_error(spark):
    rng = random.Random(5)
    values = [rng.randint(0, 10_000) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    s = sorted(values)
    n = len(s)
    for r in profiling.quantiles_approx(df, ["x"], [0.25, 0.5, 0.75], 0.01).collect():
        lo, hi = math.floor((r["p"] - 0.01) * n), math.ceil((r["p"] + 0.01) * n)
        first = s.index(r["valor"]) + 1
        last = n - s[::-1].index(r["valor"])
        assert first <= hi and last >= lo


def test_correlation_pairs_on_empty_table(spark):
    df = spark.createDataFrame([], "a double, b double, c double")
    rows = profiling.correlation_pairs(df, ["a", "b", "c"]).collect()
    assert sorted((r["col_a"], r["col_b"], r["n"], r["r"]) for r in rows) == [
        ("a", "b", 0, None), ("a", "c", 0, None), ("b", "c", 0, None)]


def test_quantiles_exact_or_sketch(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 1, 3, 2, 4]], "x double")
    exact = {r["p"]: r["valor"] for r in profiling.quantiles(df, ["x"], [0.25, 0.5, 0.75], rel_error=0).collect()}
    assert exact == {0.25: 2.0, 0.5: 3.0, 0.75: 4.0}
    sketch = profiling.quantiles(df, ["x"], [0.5], rel_error=0.01).first()
    assert sketch["valor"] == 3.0


def test_describe_numeric_approximate_is_one_aggregate(spark):
    df = spark.createDataFrame([(float(v),) for v in range(1, 1001)], "x double")
    exact = profiling.describe_numeric(df, ["x"]).first()
    approx = profiling.describe_numeric(df, ["x"], approximate=True).first()
    assert (approx["n"], approx["minimo"], approx["maximo"]) == (exact["n"], exact["minimo"], exact["maximo"])
    for q in ("q1", "mediana", "q3"):
        assert abs(approx[q] - exact[q]) <= 2.0  # within 0.1% of 1,000 ranks


def test_normal_distribution_function_is_exact():
    z = np.concatenate([np.linspace(-40, 40, 4001), [0.0, np.inf, -np.inf]])
    expected = np.array([0.5 * math.erfc(-v / math.sqrt(2)) for v in z])
    assert np.abs(profiling.normal_cdf_values(z) - expected).max() < 1e-12
    assert np.isnan(profiling.normal_cdf_values(np.array([np.nan]))).all()
