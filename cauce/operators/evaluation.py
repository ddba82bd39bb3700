"""Model evaluation on any scored table: confusion counts, ROC points, exact AUC, balanced
accuracy, residuals and regression metrics.

ROC and AUC need scores in order; they use running counts over distinct scores
(:mod:`cauce.operators.stats`), so the work is a grouped aggregate plus windows over bounded
ranges, never a global sort in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.operators.stats import running_totals


def confusion_matrix(df: DataFrame, label: str, prediction: str, real: str = "real",
                     predicted: str = "prediccion", count: str = "cantidad") -> DataFrame:
    """Rows per (actual, predicted) pair that occurs."""
    return (df.groupBy(F.col(label).cast("int").alias(real), F.col(prediction).cast("int").alias(predicted))
            .agg(F.count(F.lit(1)).alias(count)))


def _score_counts(df: DataFrame, positive: Column, score: str) -> DataFrame:
    return (df.groupBy(F.col(score).cast("double").alias("__s"))
            .agg(F.sum(F.when(positive, 1).otherwise(0)).cast("long").alias("pos"),
                 F.sum(F.when(positive, 0).otherwise(1)).cast("long").alias("neg")))


def _class_totals(counts: DataFrame) -> tuple[int, int]:
    r = counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("p"), F.coalesce(F.sum("neg"), F.lit(0)).alias("n")).first()
    return int(r["p"]), int(r["n"])


def roc_points(df: DataFrame, positive: Column, score: str) -> DataFrame:
    """One row per distinct score t, plus a first row with t NULL for (0, 0).

    A row is predicted positive at threshold t when its score >= t. Rates are NULL when there are no
    positives (tpr) or no negatives (fpr). ``df`` holds only rows to evaluate (non-null score).
    """
    counts = _score_counts(df, positive, score)
    p, n = _class_totals(counts)
    cum = _running_no_key(counts)
    pos_ge = F.lit(p) - (F.col("cum_pos") - F.col("pos"))
    neg_ge = F.lit(n) - (F.col("cum_neg") - F.col("neg"))
    tpr = (pos_ge / F.lit(p)) if p else F.lit(None).cast("double")
    fpr = (neg_ge / F.lit(n)) if n else F.lit(None).cast("double")
    points = cum.select(F.col("__s").alias("umbral"), fpr.alias("fpr"), tpr.alias("tpr"))
    origin = counts.sparkSession.createDataFrame(
        [(None, 0.0 if n else None, 0.0 if p else None)], "umbral double, fpr double, tpr double")
    return points.unionByName(origin)


def _running_no_key(counts: DataFrame) -> DataFrame:
    """:func:`running_totals` for a table without grouping keys (a constant key is added)."""
    keyed = counts.withColumn("__k", F.lit(0))
    return running_totals(keyed, ["__k"], "__s", ["pos", "neg"]).drop("__k")


def roc_auc(df: DataFrame, positive: Column, score: str) -> DataFrame:
    """One row: exact AUC (ties count one half), positives and negatives; AUC NULL if a class is empty.

    AUC = Σ over distinct scores of neg(t) · (positives above t + pos(t)/2) / (P · N).
    """
    counts = _score_counts(df, positive, score)
    cum = _running_no_key(counts)
    wins = cum.select("pos", "neg", "cum_pos").agg(
        F.coalesce(F.sum("pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("n_neg"),
        F.sum(F.col("neg").cast("double") * (F.col("pos").cast("double") * 0.5 - F.col("cum_pos").cast("double")))
        .alias("__part"))
    # Σ neg·(P − cum_pos + pos/2) = P·N + Σ neg·(pos/2 − cum_pos)
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 (F.col("n_pos").cast("double") * F.col("n_neg") + F.col("__part"))
                 / (F.col("n_pos").cast("double") * F.col("n_neg")))
    return wins.select(auc.alias("auc"), "n_pos", "n_neg")


def balanced_accuracy_of(label: Column, prediction: Column) -> list[Column]:
    """Aggregates giving the mean of the true-positive and true-negative rates."""
    pos = label == 1
    tpr = F.try_divide(F.count_if(pos & (prediction == 1)), F.count_if(pos))
    tnr = F.try_divide(F.count_if(~pos & (prediction == 0)), F.count_if(~pos))
    return [((tpr + tnr) / 2.0).alias("balanced_accuracy")]


def residuals(df: DataFrame, label: str, prediction: str, name: str = "residuo") -> DataFrame:
    """Label minus prediction."""
    return df.withColumn(name, F.col(label) - F.col(prediction))


def regression_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rmse, mse and r² (1 − residual / total sum of squares about the label mean)."""
    err = F.col(label) - F.col(prediction)
    m = df.agg(F.avg(err * err).alias("mse"), F.var_pop(F.col(label)).alias("__var"))
    return m.select(F.sqrt("mse").alias("rmse"), "mse",
                    (F.lit(1.0) - F.try_divide(F.col("mse"), F.col("__var"))).alias("r2"))
