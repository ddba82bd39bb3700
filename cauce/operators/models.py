"""Model fitting on MLlib: logistic regression, forests, boosted trees, adaptive boosting of
stumps, least squares, ridge tuning and k-means.

Preprocessing (category indexing and encoding) is fitted on training rows only and reused on test
rows; unseen levels are kept in their own slot instead of failing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.session import work_root

from .trees import BLOCK_SCHEMA, Trees, binned_blocks, block, boost_trees, grow_trees, label_targets, read_blocks


def dealt_rows(df: DataFrame, small: int = 10_000, large: int = 500_000, tasks: int = 48) -> DataFrame:
    """``df`` stored once in the shared folder, dealt evenly over tasks for the many passes of a model fit.

    Each task gets at least ``small`` rows, and at most about ``large`` once ``tasks`` tasks are not enough. A
    row's task and place depend on its values only, so seeded fits come out the same on every run. A table
    too small for two tasks is returned as it is.
    """
    n = df.count()
    parts = max(min(n // small, tasks), -(-n // large))
    if parts < 2:
        return df
    work_root(df.sparkSession)
    return df.repartition(parts, F.xxhash64(*df.columns)).sortWithinPartitions(*df.columns).checkpoint(eager=True)


def featurizer(numeric: list[str], categorical: list[str], output: str = "features") -> Pipeline:
    """Index categories by frequency (ties alphabetical), one-hot encode them and assemble.

    Unseen or NULL levels go to an extra index that the encoder drops, so they give all zeros.
    """
    idx = [f"{c}__idx" for c in categorical]
    ohe = [f"{c}__ohe" for c in categorical]
    stages = []
    if categorical:
        stages.append(StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=numeric + ohe, outputCol=output, handleInvalid="error"))
    return Pipeline(stages=stages)


def feature_names(df: DataFrame, features: str = "features") -> list[str]:
    """Names of the slots of an assembled vector column, from its ML metadata.

    Indicator slots ``col__ohe_level`` become ``col=level``; the slot for unseen levels is
    ``col=__unknown``.
    """
    attrs = df.schema[features].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    names = []
    for _, name in slots:
        col, sep, level = name.partition("__ohe_")
        names.append(f"{col}={level}" if sep else name)
    return names


def fit_logistic(train: DataFrame, label: str, numeric: list[str], categorical: list[str]) -> PipelineModel:
    """Encode and fit a binary logistic model with default settings."""
    lr = LogisticRegression(featuresCol="features", labelCol=label)
    return Pipeline(stages=featurizer(numeric, categorical).getStages() + [lr]).fit(train)


def fit_random_forest(train: DataFrame, label: str, numeric: list[str], categorical: list[str],
                      trees: int = 100, seed: int = 42, max_depth: int = 8, subset: str = "onethird",
                      min_rows: int = 5, max_memory_mb: int = 512) -> PipelineModel:
    """Encode and fit a seeded random forest.

    A third of the features per split (rather than the square root) gives the few informative
    columns among many indicator slots a fair chance at every node.
    """
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, seed=seed,
                                maxDepth=max_depth, featureSubsetStrategy=subset,
                                minInstancesPerNode=min_rows, maxMemoryInMB=max_memory_mb)
    return Pipeline(stages=featurizer(numeric, categorical).getStages() + [rf]).fit(train)


def split_points(train: DataFrame, numeric: list[str], dim: int, bins: int = 32) -> list[list[float]]:
    """Candidate split points of the ``dim`` features that :func:`featurizer` builds: the numeric columns come first, the rest are 0 or 1."""
    values = train.select(F.array(*[F.col(f"`{c}`").cast("double") for c in numeric]).alias("x"))
    return _feature_thresholds(values, "x", len(numeric), bins) + [[0.0, 1.0]] * (dim - len(numeric))


def binned_rows(train: DataFrame, label: str, numeric: list[str], categorical: list[str],
                bins: int = 32) -> tuple[PipelineModel, list[list[float]], DataFrame]:
    """The fitted encoding, the candidate split points per feature, and the encoded rows stored as blocks of bin numbers."""
    work_root(train.sparkSession)
    prep = featurizer(numeric, categorical).fit(train)
    rows = prep.transform(train).select(vector_to_array("features").alias("x"), F.col(label).cast("int").alias("y"))
    thresholds = split_points(train, numeric, len(feature_names(prep.transform(train))), bins)
    return prep, thresholds, rows.mapInArrow(binned_blocks(thresholds), BLOCK_SCHEMA).checkpoint(eager=True)


def fit_boosted_trees(train: DataFrame, label: str, numeric: list[str], categorical: list[str],
                      seed: int = 42, rounds: int = 50, max_depth: int = 3) -> tuple[PipelineModel, list[Trees]]:
    """Encode and fit gradient-boosted trees (many shallow trees): the fitted encoding and the trees."""
    prep, thresholds, blocks = binned_rows(train, label, numeric, categorical)
    return prep, boost_trees(blocks, thresholds, rounds, max_depth, seed)


def with_boosted_score(df: DataFrame, prep: PipelineModel, trees: list[Trees], output: str = "score") -> DataFrame:
    """``df`` with the probability of class 1 by the trees of :func:`fit_boosted_trees`."""
    half_odds = _tree_values(trees)(vector_to_array("features"))
    kept = [F.col(f"`{c}`") for c in df.columns]
    return prep.transform(df).select(*kept, (1.0 / (1.0 + F.exp(-2.0 * half_odds))).alias(output))


def _tree_values(groups: list[Trees]):
    """A function of a feature array: the sum of the values that all trees give it."""
    @F.arrow_udf("double")
    def total(x: pa.Array) -> pa.Array:
        columns = np.ascontiguousarray(x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1).T)
        return pa.array(sum(group.values(columns, group.cut) for group in groups))
    return total


def positive_probability() -> Column:
    """Probability of class 1 from a classifier's ``probability`` vector."""
    return vector_to_array(F.col("probability"))[1]


def fit_forest_groups(train: DataFrame, label: str, numeric: list[str], categorical: list[str], trees: int,
                      seed: int = 42, max_depth: int = 8, subset: str = "onethird", min_rows: int = 5,
                      counts: int = 10_000_000_000) -> tuple[PipelineModel, list[Trees]]:
    """A seeded random forest grown in groups of trees, each on all rows: the fitted encoding and the groups.

    A pass over the rows grows one level of all trees of a group and draws a bootstrap count per row and tree.
    One group holds all trees if that takes at most ``counts`` bootstrap counts. Otherwise a group has as many
    trees as have 2,048 nodes at the deepest level, which keeps a pass and its tasks short.
    """
    prep, thresholds, blocks = binned_rows(train, label, numeric, categorical)
    size = trees if train.count() * trees <= counts else min(trees, max(1, 2048 >> max_depth))
    slots = math.ceil({"onethird": len(thresholds) / 3, "sqrt": math.sqrt(len(thresholds))}[subset])
    return prep, [grow_trees(blocks, thresholds, min(size, trees - first), max_depth, slots, seed + first,
                             label_targets(thresholds), least=min_rows) for first in range(0, trees, size)]


def with_forest_score(df: DataFrame, prep: PipelineModel, groups: list[Trees], output: str = "score") -> DataFrame:
    """``df`` with the mean probability of class 1 over all trees of :func:`fit_forest_groups`."""
    total, kept = _tree_values(groups)(vector_to_array("features")), [F.col(f"`{c}`") for c in df.columns]
    return prep.transform(df).select(*kept, (total / sum(g.getNumTrees for g in groups)).alias(output))


def forest_importance(train: DataFrame, prep: PipelineModel, groups: list[Trees]) -> list[tuple[str, float]]:
    """(feature name, normalised impurity importance) pairs over all trees of :func:`fit_forest_groups`;
    every tree has the same say."""
    names = feature_names(prep.transform(train.limit(1)))
    total = np.zeros(len(names))
    for group in groups:
        share = group.gain / np.maximum(group.gain.sum(axis=1, keepdims=True), 1e-300)  # a tree without a split ranks nothing
        total += np.bincount(group.feature.ravel(), share.ravel(), len(names))
    return list(zip(names, (total / max(total.sum(), 1e-300)).tolist(), strict=True))


def feature_importance(model: PipelineModel, sample: DataFrame) -> list[tuple[str, float]]:
    """(feature name, normalised impurity importance) pairs from a fitted forest pipeline; names
    come from the metadata of the features ``model`` builds from ``sample``."""
    forest = model.stages[-1]
    names = feature_names(model.transform(sample.limit(1)))
    imp = forest.featureImportances.toArray()
    return list(zip(names, [float(v) for v in imp], strict=True))


# --- adaptive boosting of stumps ---------------------------------------------------------------------

@dataclass
class Stump:
    feature: int
    threshold: float
    left: int
    right: int
    alpha: float
    bin: int = 0

    def predict(self, x: Column) -> Column:
        return F.when(x[self.feature] <= F.lit(self.threshold), F.lit(self.left)).otherwise(F.lit(self.right))


def _feature_thresholds(train: DataFrame, x: str, dim: int, bins: int) -> list[list[float]]:
    """Candidate split points per feature: distinct approximate quantiles of the training rows."""
    fr = [i / bins for i in range(1, bins)]
    aggs = [F.percentile_approx(F.col(x)[j], fr, 10_000).alias(f"t{j}") for j in range(dim)]
    aggs += [F.max(F.col(x)[j]).alias(f"m{j}") for j in range(dim)]
    row = train.agg(*aggs).first()
    out = []
    for j in range(dim):
        ts = sorted(set(float(v) for v in (row[f"t{j}"] or [])))
        mx = row[f"m{j}"]
        if mx is not None:
            ts = [t for t in ts if t < mx] + [float(mx)]
        out.append(ts)
    return out


def fit_adaboost(train: DataFrame, x: str, y: str, rounds: int = 50, bins: int = 32,
                 fold_every: int = 25, thresholds: list[list[float]] | None = None) -> list[Stump]:
    """Adaptive boosting (Freund and Schapire, 1997) of depth-one trees.

    ``train`` holds a feature array ``x`` and a 0/1 label ``y``. Each round fits a stump to weighted
    rows, its weighted error e gives it weight α = ln((1 − e) / e), and misclassified rows are
    up-weighted by exp(α) (the weights are renormalised implicitly). Rounds stop early when e is 0
    or at least 0.5. ``thresholds`` are the candidate split points per feature, by default quantiles.

    The rows are stored in the shared folder as blocks of bin numbers, one byte per value, with the rows'
    log-weights. A round reads the blocks, adds the terms of the latest stumps to the log-weights and sums
    the weights by class per (feature, bin) in each task; only features × bins × 2 sums per task are
    shuffled. Every ``fold_every`` rounds the blocks are stored anew with those terms folded in.
    """
    work_root(train.sparkSession)
    thresholds = thresholds or _feature_thresholds(train, x, len(train.select(x).first()[0]), bins)
    blocks = (train.select(F.col(x).alias("x"), F.col(y).cast("int").alias("y"))
              .mapInArrow(binned_blocks(thresholds), BLOCK_SCHEMA).checkpoint(eager=True))
    stumps: list[Stump] = []
    pending: list[Stump] = []
    for _ in range(rounds):
        scale = sum(s.alpha for s in stumps) / 2.0
        sums = (blocks.mapInArrow(_class_sums(pending, scale, thresholds), "j int, bin int, w0 double, w1 double")
                .groupBy("j", "bin").agg(F.sum("w0").alias("w0"), F.sum("w1").alias("w1")).collect())
        best = _best_stump(sums, thresholds)
        if best is None:
            break
        err, stump = best
        if err <= 0.0:
            stump.alpha = 1.0 if not stumps else max(s.alpha for s in stumps) + 1.0
            stumps.append(stump)
            break
        if err >= 0.5:
            break
        stump.alpha = math.log((1.0 - err) / err)
        stumps.append(stump)
        pending.append(stump)
        if len(pending) == fold_every:
            blocks = blocks.mapInArrow(_folded(pending, thresholds), BLOCK_SCHEMA).checkpoint(eager=True)
            pending = []
    return stumps


def _weighted_blocks(batches, stumps: list[Stump], thresholds: list[list[float]]):
    """(bin numbers, labels, log-weights) of each block, with α of every stump that misclassifies a row added."""
    for binned, y, stored in read_blocks(batches, thresholds):
        log_w = stored.copy()
        for s in stumps:
            log_w += s.alpha * (np.where(binned[s.feature] <= s.bin, s.left, s.right) != y)
        yield binned, y, log_w


def _folded(stumps: list[Stump], thresholds: list[list[float]]):
    def fold(batches):
        for binned, y, log_w in _weighted_blocks(batches, stumps, thresholds):
            yield block(binned.tobytes(), y.tobytes(), log_w)
    return fold


def _class_sums(stumps: list[Stump], scale: float, thresholds: list[list[float]]):
    """Sums the row weights of a task's blocks, exp of log-weight less ``scale``, by class for every (feature, bin)."""
    width = 2 * (max(map(len, thresholds), default=0) + 1)

    def add_up(batches):
        sums = np.zeros((len(thresholds), width))
        for binned, y, log_w in _weighted_blocks(batches, stumps, thresholds):
            w = np.exp(log_w - scale)
            for j, column in enumerate(binned):
                sums[j] += np.bincount(column.astype(np.int64) * 2 + y, w, width)
        j, b = np.nonzero(sums[:, ::2] + sums[:, 1::2])
        yield pa.RecordBatch.from_pydict({"j": pa.array(j, pa.int32()), "bin": pa.array(b, pa.int32()),
                                          "w0": sums[j, 2 * b], "w1": sums[j, 2 * b + 1]})
    return add_up


def _best_stump(sums: list, thresholds: list[list[float]]) -> tuple[float, Stump] | None:
    per_feature: dict[int, dict[int, tuple[float, float]]] = {}
    for r in sums:
        per_feature.setdefault(int(r["j"]), {})[int(r["bin"])] = (float(r["w0"]), float(r["w1"]))
    best = None
    for j, bins in sorted(per_feature.items()):
        ts = thresholds[j]
        nb = len(ts) + 1
        w = np.zeros((nb, 2))
        for b, (w0, w1) in bins.items():
            w[b] = (w0, w1)
        total = w.sum(axis=0)
        left = np.cumsum(w, axis=0)
        for b in range(len(ts)):
            lw, rw = left[b], total - left[b]
            lc, rc = int(lw[1] > lw[0]), int(rw[1] > rw[0])
            wrong = lw[1 - lc] + rw[1 - rc]
            err = wrong / max(total.sum(), 1e-300)
            if best is None or err < best[0] - 1e-15:
                best = (float(err), Stump(j, ts[b], lc, rc, 0.0, b))
    return best


def adaboost_score(stumps: list[Stump], x: Column) -> Column:
    """Weighted vote share for class 1."""
    total = sum(s.alpha for s in stumps)
    if total <= 0:
        return F.lit(0.0)
    vote = F.lit(0.0)
    for s in stumps:
        vote = vote + F.when(s.predict(x) == 1, F.lit(s.alpha)).otherwise(F.lit(0.0))
    return vote / F.lit(total)


# --- regression -------------------------------------------------------------------------------------

def fit_linear(df: DataFrame, label: str, features: list[str], reg_param: float = 0.0):
    """Least squares with intercept (ridge when ``reg_param`` > 0), solved from the normal
    equations: one distributed pass builds the small Gram matrix, the driver solves it."""
    vec = VectorAssembler(inputCols=features, outputCol="__f").transform(df)
    lr = LinearRegression(featuresCol="__f", labelCol=label, regParam=reg_param, elasticNetParam=0.0,
                          solver="normal", fitIntercept=True)
    return lr.fit(vec)


def linear_prediction_of(model, features: list[str]) -> Column:
    """intercept + Σ coefficient·feature, as a native expression."""
    expr = F.lit(float(model.intercept))
    for c, w in zip(features, model.coefficients.toArray(), strict=True):
        expr = expr + F.col(f"`{c}`").cast("double") * F.lit(float(w))
    return expr


def tune_ridge(train: DataFrame, label: str, features: list[str], grid: list[float], key: str,
               validation_share: float = 0.2, seed: int = 13):
    """Choose the ridge penalty from ``grid`` by validation RMSE, then refit on all of ``train``.

    The validation rows are a seeded hash of ``key``, so the choice does not depend on
    partitioning. Returns (penalty, its validation RMSE, the refitted model).
    """
    from cauce.operators.evaluation import regression_metrics
    from cauce.operators.features import split_fraction_of

    frac = split_fraction_of(key, seed)
    fit_part, valid = train.where(frac >= F.lit(validation_share)), train.where(frac < F.lit(validation_share))
    best = None
    for reg in grid:
        m = fit_linear(fit_part, label, features, reg_param=reg)
        scored = valid.withColumn("__pred", linear_prediction_of(m, features))
        rmse = regression_metrics(scored, label, "__pred").first()["rmse"]
        if best is None or rmse < best[1]:
            best = (reg, rmse)
    return best[0], best[1], fit_linear(train, label, features, reg_param=best[0])


# --- clustering -------------------------------------------------------------------------------------

def nearest_centre_of(features: list[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre by squared distance; ties go to the lower index."""
    dists = []
    for c in centres:
        d = None
        for f, v in zip(features, c, strict=True):
            t = (F.col(f"`{f}`").cast("double") - F.lit(float(v))) ** 2
            d = t if d is None else d + t
        dists.append(d)
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = None
    for i, d in enumerate(dists):
        expr = F.when(d == best, F.lit(i)) if expr is None else expr.when(d == best, F.lit(i))
    return expr


def fit_kmeans(df: DataFrame, features: list[str], k: int = 5, seeds: tuple[int, ...] = tuple(range(10)),
               max_iter: int = 300, refine: int = 50, tol: float = 1e-9) -> list[list[float]]:
    """Centres of a squared-distance clustering run to convergence, best of several seeded starts.

    MLlib fits each start; a few more Lloyd steps (one grouped aggregate each) then make every centre
    the mean of the rows nearest to it. Centres are sorted by their coordinates, so cluster numbers
    do not depend on the start.
    """
    vec = VectorAssembler(inputCols=features, outputCol="__f").transform(df.select(*features)).cache()
    try:
        best = None
        for seed in seeds:
            model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="__f").fit(vec)
            cost = model.summary.trainingCost
            if best is None or cost < best[0]:
                best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
    finally:
        vec.unpersist()
    centres = sorted(best[1])
    for _ in range(refine):
        assign = nearest_centre_of(features, centres)
        rows = (df.select(assign.alias("__c"), *features).groupBy("__c")
                .agg(*[F.avg(F.col(f"`{f}`").cast("double")).alias(f) for f in features]).collect())
        new = [list(c) for c in centres]
        for r in rows:
            new[r["__c"]] = [float(r[f]) for f in features]
        moved = max(abs(a - b) for c0, c1 in zip(centres, new, strict=True) for a, b in zip(c0, c1, strict=True))
        centres = sorted(new)
        if moved <= tol:
            break
    else:
        if refine and moved > 1e-4:
            raise RuntimeError(f"centres still move by {moved} after {refine} further steps; raise max_iter or refine")
    return centres


def within_cluster_cost(df: DataFrame, features: list[str], centres: list[list[float]]) -> float:
    """Sum of squared distances of rows to their nearest centre."""
    dists = []
    for c in centres:
        d = None
        for f, v in zip(features, c, strict=True):
            t = (F.col(f"`{f}`").cast("double") - F.lit(float(v))) ** 2
            d = t if d is None else d + t
        dists.append(d)
    return float(df.agg(F.sum(F.least(*dists))).first()[0] or 0.0)


# --- reports built from the above --------------------------------------------------------------------

def classification_report(df: DataFrame, label: str, numeric: list[str], categorical: list[str], key: str,
                          train_share: float = 0.7, seed: int = 7) -> DataFrame:
    """Drop rows missing the label or any feature, split by a seeded hash of ``key``, fit a default
    logistic model on the training rows (categories encoded on them only) and count (actual,
    predicted) pairs on the test rows, predicting 1 at probability >= 0.5."""
    from cauce.operators.cleaning import drop_incomplete
    from cauce.operators.evaluation import confusion_matrix
    from cauce.operators.features import split_fraction_of

    rows = drop_incomplete(df.select(key, label, *numeric, *categorical))
    frac = split_fraction_of(key, seed)
    train, test = rows.where(frac < F.lit(train_share)), rows.where(frac >= F.lit(train_share))
    model = fit_logistic(train, label, numeric, categorical)
    scored = model.transform(test).withColumn("__pred", (positive_probability() >= 0.5).cast("int"))
    return confusion_matrix(scored, label, "__pred")


def segment_customers(df: DataFrame, features: list[str], key: str, k: int = 5, train_share: float = 0.7,
                      seed: int = 5) -> tuple[list[list[float]], DataFrame]:
    """Cluster the training share of rows (a seeded hash of ``key``) into ``k`` groups on
    ``features``, assign every row to its nearest centre, and count training and test rows per
    cluster. Returns the centres (numbered in sorted order) and the counts."""
    from cauce.operators.features import split_fraction_of

    frac = split_fraction_of(key, seed)
    marked = df.select(key, *features).withColumn("__train", frac < F.lit(train_share))
    centres = fit_kmeans(marked.where("__train"), features, k)
    counts = (marked.withColumn("cluster", nearest_centre_of(features, centres)).groupBy("cluster")
              .agg(F.count_if(F.col("__train")).alias("n_train"), F.count_if(~F.col("__train")).alias("n_test")))
    return centres, counts
