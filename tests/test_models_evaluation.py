"""Models and evaluation on data built here: brute-force and NumPy comparisons, planted signals."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cauce.operators import evaluation, models


def test_roc_auc_matches_pairwise_count(spark):
    rng = random.Random(1)
    rows = [(float(rng.randint(0, 20)), rng.random() < 0.3) for _ in range(300)]
    df = spark.createDataFrame(rows, "s double, pos boolean")
    got = evaluation.roc_auc(df, F.col("pos"), "s").first()
    pos = [s for s, p in rows if p]
    neg = [s for s, p in rows if not p]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a, b in itertools.product(pos, neg))
    assert got["auc"] == pytest.approx(wins / (len(pos) * len(neg)))
    assert (got["n_pos"], got["n_neg"]) == (len(pos), len(neg))
    one_class = spark.createDataFrame([(1.0, True)], "s double, pos boolean")
    assert evaluation.roc_auc(one_class, F.col("pos"), "s").first()["auc"] is None


def test_roc_points(spark):
    rows = [(1.0, False), (2.0, True), (2.0, False), (3.0, True)]
    df = spark.createDataFrame(rows, "s double, pos boolean")
    got = {r["umbral"]: (r["fpr"], r["tpr"]) for r in evaluation.roc_points(df, F.col("pos"), "s").collect()}
    assert got == {None: (0.0, 0.0), 1.0: (1.0, 1.0), 2.0: (0.5, 1.0), 3.0: (0.0, 0.5)}


def test_confusion_and_balanced_accuracy(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 0), (0, 0), (0, 1)], "y int, p int")
    got = {(r["real"], r["prediccion"]): r["cantidad"] for r in evaluation.confusion_matrix(df, "y", "p").collect()}
    assert got == {(1, 1): 1, (1, 0): 1, (0, 0): 2, (0, 1): 1}
    ba = df.agg(*evaluation.balanced_accuracy_of(F.col("y"), F.col("p"))).first()[0]
    assert ba == pytest.approx((0.5 + 2 / 3) / 2)


def test_linear_regression_matches_least_squares(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(200, 3))
    y = 2 + x @ np.array([1.5, -2.0, 0.5]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, y double")
    model = models.fit_linear(df, "y", ["a", "b", "c"])
    design = np.column_stack([np.ones(200), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    assert model.intercept == pytest.approx(beta[0], abs=1e-8)
    assert np.allclose(model.coefficients.toArray(), beta[1:], atol=1e-8)
    fitted = df.withColumn("p", models.linear_prediction_of(model, ["a", "b", "c"]))
    m = evaluation.regression_metrics(fitted, "y", "p").first()
    resid = y - design @ beta
    assert m["mse"] == pytest.approx(np.mean(resid ** 2), rel=1e-6)
    assert m["r2"] == pytest.approx(1 - np.sum(resid ** 2) / np.sum((y - y.mean()) ** 2), rel=1e-6)
    assert evaluation.residuals(fitted, "y", "p").agg(F.sum("residuo")).first()[0] == pytest.approx(0, abs=1e-6)


def brute_adaboost(x, y, thresholds, rounds):
    w = np.ones(len(y))
    out = []
    for _ in range(rounds):
        best = None
        for j, ts in enumerate(thresholds):
            for t in ts:
                left = x[:, j] <= t
                for lc, rc in itertools.product((0, 1), repeat=2):
                    e = w[np.where(left, lc, rc) != y].sum() / w.sum()
                    if best is None or e < best[0] - 1e-15:
                        best = (e, j, t)
        e, j, t = best
        if e <= 0 or e >= 0.5:
            break
        a = math.log((1 - e) / e)
        left = x[:, j] <= t
        lw = [w[left & (y == c)].sum() for c in (0, 1)]
        rw = [w[~left & (y == c)].sum() for c in (0, 1)]
        pred = np.where(left, int(lw[1] > lw[0]), int(rw[1] > rw[0]))
        w = w * np.exp(a * (pred != y))
        out.append((j, t, round(a, 9)))
    return out


def test_adaboost_matches_brute_force_and_finds_signal(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 3))
    y = ((x[:, 1] > 0.3) ^ (rng.random(400) < 0.1)).astype(int)
    df = spark.createDataFrame([([float(v) for v in r], int(t)) for r, t in zip(x, y)], "x array<double>, y int")
    stumps = models.fit_adaboost(df, "x", "y", rounds=6, bins=16)
    thresholds = models._feature_thresholds(df, "x", 3, 16)
    expected = brute_adaboost(x, y, thresholds, 6)
    assert [(s.feature, s.threshold, round(s.alpha, 9)) for s in stumps] == expected
    folded = models.fit_adaboost(df, "x", "y", rounds=6, bins=16, fold_every=2)
    assert [(s.feature, s.threshold, round(s.alpha, 9)) for s in folded] == expected
    assert stumps[0].feature == 1
    scored = df.select("y", models.adaboost_score(stumps, F.col("x")).alias("s"))
    assert evaluation.roc_auc(scored, F.col("y") == 1, "s").first()["auc"] > 0.85


def test_kmeans_recovers_separated_groups(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[10.0, 10.0], [10.0, 90.0], [50.0, 50.0], [90.0, 10.0], [90.0, 90.0]])
    pts = np.vstack([c + rng.normal(scale=2.0, size=(40, 2)) for c in centres])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "a double, b double")
    got = models.fit_kmeans(df, ["a", "b"], 5, seeds=(0, 1))
    assert np.allclose(np.array(got), centres, atol=1.5)
    assign = df.select(models.nearest_centre_of(["a", "b"], got).alias("c")).groupBy("c").count().collect()
    assert sorted(r["count"] for r in assign) == [40] * 5
    # every centre is the mean of the rows nearest to it
    means = (df.withColumn("c", models.nearest_centre_of(["a", "b"], got)).groupBy("c")
             .agg(F.avg("a").alias("a"), F.avg("b").alias("b")).collect())
    for r in means:
        assert got[r["c"]] == pytest.approx([r["a"], r["b"]], abs=1e-4)


def test_nearest_centre_ties_go_to_lower_number(spark):
    df = spark.createDataFrame([(5.0, 0.0)], "a double, b double")
    assert df.select(models.nearest_centre_of(["a", "b"], [[0.0, 0.0], [10.0, 0.0]])).first()[0] == 0


def test_logistic_and_forest_find_planted_signal(spark):
    rng = random.Random(6)
    rows = []
    for i in range(1500):
        x = rng.gauss(0, 1)
        cat = rng.choice(["a", "b", "c"])
        p = 1 / (1 + math.exp(-(2.5 * x + (1.5 if cat == "c" else -0.5))))
        rows.append((i, x, rng.gauss(0, 1), cat, int(rng.random() < p)))
    df = spark.createDataFrame(rows, "id long, x double, noise double, cat string, label int")
    train, test = df.where("id % 5 <> 0"), df.where("id % 5 = 0")
    for fit in (models.fit_logistic, lambda t, *a: models.fit_random_forest(t, *a, trees=30)):
        model = fit(train, "label", ["x", "noise"], ["cat"])
        scored = model.transform(test).select("label", models.positive_probability().alias("s"))
        assert evaluation.roc_auc(scored, F.col("label") == 1, "s").first()["auc"] > 0.8
    forest = models.fit_random_forest(train, "label", ["x", "noise"], ["cat"], trees=30)
    ranked = sorted(models.feature_importance(forest, train), key=lambda t: -t[1])
    assert ranked[0][0] == "x" and abs(sum(v for _, v in ranked) - 1) < 1e-9
    assert {name for name, _ in ranked} >= {"x", "noise", "cat=a", "cat=b", "cat=c"}


def test_forest_groups_hold_every_tree_and_score_as_one(spark):
    rows = spark.range(600).selectExpr("CAST(id AS DOUBLE) AS x", "CAST(id * 7 % 11 AS DOUBLE) AS noise",
                                       "IF(id % 3 = 0, 'a', 'b') AS cat", "CAST(id > 300 AS INT) AS y")
    prep, groups = models.fit_forest_groups(rows, "y", ["x", "noise"], ["cat"], trees=20, max_depth=9, counts=600)
    assert [g.getNumTrees for g in groups] == [4] * 5
    importance = dict(models.forest_importance(rows, prep, groups))
    assert sum(importance.values()) == pytest.approx(1) and max(importance, key=importance.get) == "x"
    scored = models.with_forest_score(rows, prep, groups)
    assert scored.columns == ["x", "noise", "cat", "y", "score"]
    assert evaluation.roc_auc(scored, F.col("y") == 1, "score").first()["auc"] > 0.99


def test_dealt_rows_are_the_same_rows_in_the_same_places(spark):
    rows = spark.range(1000, numPartitions=1).selectExpr("id", "id % 7 AS v")
    place = lambda n: [tuple(r) for r in models.dealt_rows(rows.repartition(n), small=100).select(
        F.spark_partition_id(), "id", "v").collect()]
    assert place(3) == place(5)
    assert len({p for p, *_ in place(3)}) == 10 and sorted(r[1:] for r in place(3)) == [(i, i % 7) for i in range(1000)]
    assert models.dealt_rows(rows) is rows
