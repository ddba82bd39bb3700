"""Campaign outcome models: logistic regression, random forest, gradient-boosted trees and
adaptive boosting, their comparison, forest feature importance, and ROC figures of a stand-in score.

All models share one setup: the cleaned call table, label 1 for 'yes', a split of about 80/20 by a
seeded hash of the call id, and preprocessing fitted on the training rows only.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators import evaluation, models
from cauce.operators.features import split_fraction_of
from cauce.plans.campaign import calls, clean_campaign
from cauce.session import work_root

NUMERIC_FEATURES = ["age", "balance", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome"]
CATEGORICAL_FEATURES = ["job", "marital", "education", "default", "housing", "loan", "contact"]
TRAIN_SHARE = 0.8
SPLIT_SEED = 42
MODEL_SEED = 42
SCORED_COLUMNS = ["call_id", "y", "score", "prediccion"]


def model_split(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) of the cleaned calls with an integer ``label``; same split on every run."""
    clean = clean_campaign(calls(spark, root)).withColumn("label", (F.col("y") == "yes").cast("int"))
    clean = models.dealt_rows(clean.select("call_id", "label", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES))
    frac = split_fraction_of("call_id", SPLIT_SEED)
    return clean.where(frac < F.lit(TRAIN_SHARE)), clean.where(frac >= F.lit(TRAIN_SHARE))


def _scored(test: DataFrame, score) -> DataFrame:
    return test.select("call_id", F.col("label").alias("y"), score.alias("score")).withColumn(
        "prediccion", (F.col("score") >= 0.5).cast("int"))


def logistic_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    model = models.fit_logistic(train, "label", NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    return _scored(model.transform(test), vector_to_array("probability")[1])


def forest_scores(train: DataFrame, test: DataFrame, trees: int = 100) -> DataFrame:
    forest = models.fit_forest_groups(train, "label", NUMERIC_FEATURES, CATEGORICAL_FEATURES, trees, MODEL_SEED)
    out = models.with_forest_score(test, *forest)
    return out.select("call_id", F.col("label").alias("y"), "score", (F.col("score") > 0.5).cast("int").alias("prediccion"))


def boosted_scores(train: DataFrame, test: DataFrame) -> DataFrame:
    boosted = models.fit_boosted_trees(train, "label", NUMERIC_FEATURES, CATEGORICAL_FEATURES, MODEL_SEED)
    return _scored(models.with_boosted_score(test, *boosted), F.col("score"))


def adaboost_scores(train: DataFrame, test: DataFrame, rounds: int = 50) -> DataFrame:
    prep = models.featurizer(NUMERIC_FEATURES, CATEGORICAL_FEATURES).fit(train)
    as_array = vector_to_array("features").alias("x")
    tr = prep.transform(train).select(as_array, "label")
    points = models.split_points(train, NUMERIC_FEATURES, len(models.feature_names(prep.transform(train))))
    stumps = models.fit_adaboost(tr, "x", "label", rounds=rounds, thresholds=points)
    te = prep.transform(test).select("call_id", "label", as_array)
    return _scored(te, models.adaboost_score(stumps, F.col("x")))


def campaign_logistic_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out calls scored by a logistic model fitted on the training calls."""
    return logistic_scores(*model_split(spark, root))


def campaign_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Held-out calls scored by a seeded random forest (mean class probability)."""
    return forest_scores(*model_split(spark, root))


def campaign_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Held-out calls scored by seeded gradient-boosted trees."""
    return boosted_scores(*model_split(spark, root))


def campaign_adaboost(spark: SparkSession, root: str) -> DataFrame:
    """Held-out calls scored by adaptive boosting of one-split trees (weighted vote share)."""
    return adaboost_scores(*model_split(spark, root))


def compare_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """AUC and balanced accuracy of the four models on one shared split."""
    work_root(spark)
    train, test = model_split(spark, root)
    frames = {
        "logistic": logistic_scores(train, test),
        "random_forest": forest_scores(train, test),
        "boosted_trees": boosted_scores(train, test),
        "adaboost": adaboost_scores(train, test),
    }
    rows = []
    for name, scored in frames.items():
        # Score once into a table so that the AUC and accuracy aggregates do not refit anything.
        kept = scored.checkpoint(eager=True)
        auc = evaluation.roc_auc(kept, F.col("y") == 1, "score").first()["auc"]
        stats = kept.agg(*evaluation.balanced_accuracy_of(F.col("y"), F.col("prediccion")),
                         F.count(F.lit(1)).alias("n_test")).first()
        rows.append((name, auc, stats["balanced_accuracy"], int(stats["n_test"])))
    return spark.createDataFrame(rows, "modelo string, auc double, balanced_accuracy double, n_test long")


def campaign_feature_importance(spark: SparkSession, root: str, trees: int = 1000) -> DataFrame:
    """Features ranked by a seeded 1,000-tree forest's normalised impurity importance."""
    train, _ = model_split(spark, root)
    forest = models.fit_forest_groups(train, "label", NUMERIC_FEATURES, CATEGORICAL_FEATURES, trees, MODEL_SEED,
                                      max_depth=5, subset="sqrt", min_rows=1)
    pairs = models.forest_importance(train, *forest)
    ranked = sorted(pairs, key=lambda t: (-t[1], t[0]))
    rows = [(name, imp, i + 1) for i, (name, imp) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importancia double, puesto int")


def _duration_rows(spark: SparkSession, root: str) -> DataFrame:
    return calls(spark, root).where(F.col("duration").isNotNull() & F.col("y").isin("yes", "no"))


def campaign_roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """ROC points of call duration as a stand-in score for the outcome, one per distinct duration."""
    return evaluation.roc_points(_duration_rows(spark, root), F.col("y") == "yes", "duration")


CAMPAIGN_ROC_CURVE_SQL = """
WITH r AS (SELECT CAST(duration AS DOUBLE) AS d, y = 'yes' AS pos FROM campaign_calls
           WHERE duration IS NOT NULL AND y IN ('yes', 'no')),
t AS (SELECT count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n FROM r),
v AS (SELECT DISTINCT d FROM r)
SELECT v.d AS umbral,
       CASE WHEN t.n > 0 THEN (SELECT count(*) FROM r WHERE NOT pos AND r.d >= v.d) / t.n END AS fpr,
       CASE WHEN t.p > 0 THEN (SELECT count(*) FROM r WHERE pos AND r.d >= v.d) / t.p END AS tpr
FROM v, t
UNION ALL SELECT NULL, CASE WHEN n > 0 THEN 0.0 END, CASE WHEN p > 0 THEN 0.0 END FROM t
"""


def campaign_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact AUC of call duration as a stand-in score for the outcome (ties count one half)."""
    return evaluation.roc_auc(_duration_rows(spark, root), F.col("y") == "yes", "duration")


CAMPAIGN_ROC_AUC_SQL = """
WITH r AS (SELECT duration AS d, y = 'yes' AS pos FROM campaign_calls WHERE duration IS NOT NULL AND y IN ('yes', 'no')),
c AS (SELECT d, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n FROM r GROUP BY d),
k AS (SELECT d, p, n, sum(p) OVER (ORDER BY d) AS cum_p FROM c),
t AS (SELECT sum(p) AS np, sum(n) AS nn FROM c)
SELECT CASE WHEN t.np > 0 AND t.nn > 0
            THEN sum(k.n * (t.np - k.cum_p + 0.5 * k.p)) / (t.np * t.nn) END AS auc,
       CAST(t.np AS BIGINT) AS n_pos, CAST(t.nn AS BIGINT) AS n_neg
FROM k, t GROUP BY t.np, t.nn
"""
