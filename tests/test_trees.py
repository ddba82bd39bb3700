"""Trees grown from sums over binned rows, against a direct search for the best splits."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cauce.operators import evaluation, models, trees


def made(spark, n=500):
    rng = np.random.default_rng(8)
    x = rng.integers(0, 6, (n, 3)).astype(float)
    y = ((x[:, 0] > 2) & (x[:, 1] > 1) | (rng.random(n) < 0.1)).astype(int)
    rows = spark.createDataFrame([([*map(float, r)], int(t)) for r, t in zip(x, y)], "x array<double>, y int").repartition(3).checkpoint()
    thresholds = [[0.0, 1.0, 2.0, 3.0, 4.0, 5.0]] * 3
    return x, y, thresholds, rows.mapInArrow(trees.binned_blocks(thresholds), trees.BLOCK_SCHEMA).checkpoint()


def best_split(x, y, least):
    found = []
    for j in range(x.shape[1]):
        for t in range(5):
            left = x[:, j] <= t
            if min(left.sum(), (~left).sum()) >= least:
                found.append((len(y) * y.var() - left.sum() * y[left].var() - (~left).sum() * y[~left].var(), j, t))
    return max(found)


def test_splits_are_the_best_ones(spark):
    x, y, thresholds, blocks = made(spark)
    grown = trees.grow_trees(blocks, thresholds, 1, 2, 3, 1, trees.label_targets(thresholds), bootstrap=False, least=5)
    parts = [(0, np.ones(len(y), bool))]
    for node, rows in parts:
        gain, j, t = best_split(x[rows], y[rows], 5)
        assert (grown.feature[0, node], grown.cut[0, node]) == (j, t) and grown.gain[0, node] == pytest.approx(gain)
        sides = [(2 * node + 1, rows & (x[:, j] <= t)), (2 * node + 2, rows & (x[:, j] > t))]
        assert [grown.value[0, i] for i, _ in sides] == pytest.approx([y[r].mean() for _, r in sides])
        if node == 0:
            parts += sides


def test_a_forest_is_seeded_and_every_tree_has_its_own_sample(spark):
    _, y, thresholds, blocks = made(spark)
    grow = lambda: trees.grow_trees(blocks, thresholds, 20, 3, 2, 1, trees.label_targets(thresholds))
    one, two = grow(), grow()
    assert (one.value == two.value).all() and (one.feature == two.feature).all()
    assert len(set(one.value[:, 0])) > 10 and one.value[:, 0].mean() == pytest.approx(y.mean(), abs=0.03)


def test_rows_without_a_split_get_the_mean(spark):
    _, _, thresholds, blocks = made(spark)
    grown = trees.grow_trees(blocks, thresholds, 2, 3, 3, 1, trees.label_targets(thresholds), bootstrap=False, least=400)
    assert len(set(grown.value.ravel())) == 1


def test_boosted_trees_find_planted_signal(spark):
    rows = spark.range(900).selectExpr("CAST(id % 30 AS DOUBLE) AS x", "CAST(id * 7 % 11 AS DOUBLE) AS noise",
                                       "IF(id % 4 = 0, 'a', 'b') AS cat", "CAST(id % 30 > 14 AND id % 4 > 0 AS INT) AS y")
    fitted = models.fit_boosted_trees(rows, "y", ["x", "noise"], ["cat"], rounds=12, max_depth=2)
    scored = models.with_boosted_score(rows, *fitted)
    assert scored.columns == ["x", "noise", "cat", "y", "score"] and len(fitted[1]) == 12
    assert evaluation.roc_auc(scored, F.col("y") == 1, "score").first()["auc"] > 0.99
    assert scored.where("score < 0 OR score > 1 OR score IS NULL").isEmpty()
