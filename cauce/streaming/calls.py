"""Scoring campaign calls as they stream in, with a model trained and saved before.

Training learns more than coefficients: which value fills a gap, and the average that stands in for a missing
number. All of it is saved beside the model, so that a call's score depends on the call and the saved folder alone.
"""

from __future__ import annotations

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators import cleaning, models
from cauce.plans.campaign import IMPUTED, clean_campaign
from cauce.plans.campaign_models import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from cauce.session import create_marker, read_marker
from cauce.sources.schemas import CAMPAIGN_CALLS
from cauce.streaming.feed import run_to_end

SENTINELS = ["unknown"]


def train_call_model(known: DataFrame, model_dir: str) -> None:
    """Clean ``known`` calls, fit a logistic model of the outcome and save it with what cleaning learned.

    ``model_dir`` must be new. The file ``learned`` is written last, so a folder without it is unfinished.
    """
    modes = cleaning.fit_modes(cleaning.sentinels_to_null(known, SENTINELS), IMPUTED)
    clean = clean_campaign(known).withColumn("label", (F.col("y") == "yes").cast("int"))
    means = clean.agg(*[F.avg(c).alias(c) for c in NUMERIC_FEATURES]).first().asDict()
    models.fit_logistic(clean, "label", NUMERIC_FEATURES, CATEGORICAL_FEATURES).write().save(f"{model_dir}/model")
    create_marker(known.sparkSession, f"{model_dir}/learned", json.dumps({"modes": modes, "means": means}))


def with_scores(calls: DataFrame, model_dir: str) -> DataFrame:
    """``calls`` (batch or stream) with ``score``, the probability of a deposit, and ``prediccion``.

    No row is dropped: a missing category takes the saved mode, or none of the known levels; a missing number,
    or a month or outcome that is no known text, takes the saved average. Values beyond those seen in training
    are used as they are.
    """
    saved = read_marker(calls.sparkSession, f"{model_dir}/learned")
    if saved is None:
        raise FileNotFoundError(f"no finished model under {model_dir}")
    learned = json.loads(saved)
    ready = cleaning.impute_mode(cleaning.sentinels_to_null(calls, SENTINELS), IMPUTED, learned["modes"])
    ready = ready.withColumns({"poutcome": cleaning.outcome_of("poutcome"), "month": cleaning.month_number_of("month")})
    ready = cleaning.fill_constant(
        ready.withColumns({c: F.col(c).cast("double") for c in NUMERIC_FEATURES}), {c: learned["means"][c] or 0.0 for c in NUMERIC_FEATURES})
    scored = PipelineModel.load(f"{model_dir}/model").transform(ready)
    return scored.withColumn("score", models.positive_probability()).withColumn("prediccion", (F.col("score") >= 0.5).cast("int"))


def score_calls_stream(spark: SparkSession, calls_dir: str, model_dir: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = 1, timeout_s: float | None = None) -> None:
    """Score every file of calls (Parquet) that is available now and append (call_id, score, prediccion) to ``out_dir``.

    Progress is kept under ``checkpoint`` and the sink's log lists each batch's files once, so a restart neither
    loses nor repeats rows.
    """
    reader = spark.readStream.schema(CAMPAIGN_CALLS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    scored = with_scores(reader.parquet(calls_dir), model_dir).select("call_id", "score", "prediccion")
    run_to_end(scored.writeStream.format("parquet").outputMode("append").option("path", out_dir)
               .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(), timeout_s)
