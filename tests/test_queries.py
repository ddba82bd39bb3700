"""Jobs over the sf0.01 tables: expected results stated in SQL and run by DuckDB, quality rules, and physical plans."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F

from cauce.operators import evaluation
from cauce.plans import campaign, campaign_models, credit_risk, ml_tables, outbreak, staff, transactions
from tests.helpers import assert_same_rows, duckdb_frame, rows_of

MODULES = [campaign, campaign_models, credit_risk, ml_tables, outbreak, staff, transactions]
WITH_SQL = [(m, name[: -len("_SQL")].lower()) for m in MODULES for name in dir(m)
            if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[: -len("_SQL")].lower())]


@pytest.mark.parametrize("module,name", WITH_SQL, ids=[n for _, n in WITH_SQL])
def test_matches_expected_sql(spark, sf, module, name):
    df = getattr(module, name)(spark, sf)
    assert_same_rows(df, duckdb_frame(getattr(module, f"{name.upper()}_SQL"), sf))


def test_every_job_with_sql_is_checked():
    assert len(WITH_SQL) >= 40


def test_quantiles_approx_rank_error(spark, sf):
    got = campaign.campaign_quantiles_approx(spark, sf).collect()
    con = duckdb.connect()
    for r in got:
        values = [v for (v,) in con.execute(
            f"SELECT CAST(\"{r['columna']}\" AS DOUBLE) FROM read_parquet('{sf}/campaign_calls.parquet') "
            f"WHERE \"{r['columna']}\" IS NOT NULL ORDER BY 1").fetchall()]
        n = len(values)
        lo, hi = math.floor((r["p"] - 0.01) * n), math.ceil((r["p"] + 0.01) * n)
        first, last = values.index(r["valor"]) + 1, n - values[::-1].index(r["valor"])
        assert first <= hi and last >= lo, r


def test_approx_company_figures_within_bounds(spark, sf):
    exact = {r[0]: r for r in duckdb.connect().execute(
        f"SELECT empresa.id_empresa, count(DISTINCT persona.id_persona), count(*) "
        f"FROM read_parquet('{sf}/txn_feed.parquet') GROUP BY 1").fetchall()}
    for r in credit_risk.approx_distinct_payers_per_company(spark, sf).collect():
        e = exact[r["id_empresa"]]
        assert abs(r["personas_aprox"] - e[1]) <= 0.05 * e[1] + 1 and r["n_registros"] == e[2]
    amounts = {}
    for k, m in duckdb.connect().execute(
            f"SELECT empresa.id_empresa, transaccion.monto FROM read_parquet('{sf}/txn_feed.parquet') "
            f"WHERE transaccion.monto IS NOT NULL").fetchall():
        amounts.setdefault(k, []).append(m)
    for r in credit_risk.approx_amount_quantiles_per_company(spark, sf).collect():
        values = sorted(amounts.get(r["id_empresa"], []))
        n = len(values)
        if n == 0:
            assert r["valor"] is None
            continue
        lo, hi = math.floor((r["p"] - 0.01) * n), math.ceil((r["p"] + 0.01) * n)
        first, last = values.index(r["valor"]) + 1, n - values[::-1].index(r["valor"])
        assert first <= hi and last >= lo


def test_train_test_split_is_keyed_and_seeded(spark, sf):
    split = campaign.campaign_train_test_split(spark, sf)
    again = campaign.campaign_train_test_split(spark, sf)
    assert rows_of(split) == rows_of(again)
    per_id = split.groupBy("call_id").agg(F.countDistinct("conjunto").alias("k"))
    assert per_id.where("k > 1").count() == 0
    assert split.count() == spark.read.parquet(f"{sf}/campaign_calls.parquet").count()
    other = campaign.campaign_train_test_split(spark, sf, seed=7)
    assert rows_of(other) != rows_of(split)


def test_pca_components_are_unit_and_signed(spark, sf):
    import numpy as np

    from cauce.operators.cleaning import drop_incomplete
    from cauce.operators.features import fit_pca

    df = drop_incomplete(spark.read.parquet(f"{sf}/campaign_calls.parquet"), campaign.NUMERIC)
    axes = fit_pca(df, campaign.NUMERIC, 3)
    assert np.allclose(np.linalg.norm(axes, axis=0), 1.0)
    for j in range(3):
        assert axes[np.argmax(np.abs(axes[:, j])), j] > 0
    out = campaign.campaign_pca(spark, sf)
    assert out.columns == ["call_id", "pc1", "pc2", "pc3"] and out.count() == df.count()


def test_housing_models_quality(spark, sf):
    lin = {r["termino"]: r["valor"] for r in ml_tables.housing_linear_regression(spark, sf).collect()}
    assert lin["r2"] > 0.8 and lin["rmse"] == pytest.approx(math.sqrt(lin["mse"]))
    tuned = ml_tables.housing_tune_regression(spark, sf).first()
    assert tuned["reg_param"] == 0.001
    resid = ml_tables.housing_residuals(spark, sf)
    assert abs(resid.agg(F.avg("residuo")).first()[0]) < 1e-3 * lin["rmse"]


def test_passenger_report_diagonal(spark, sf):
    rows = ml_tables.passenger_survival_report(spark, sf).collect()
    total = sum(r["cantidad"] for r in rows)
    assert sum(r["cantidad"] for r in rows if r["real"] == r["prediccion"]) >= 0.72 * total


def test_segment_shoppers(spark, sf):
    rows = ml_tables.segment_shoppers(spark, sf).collect()
    assert [r["cluster"] for r in rows] == [0, 1, 2, 3, 4]
    assert [(r["centro_ingreso"], r["centro_puntaje"]) for r in rows] == sorted(
        (r["centro_ingreso"], r["centro_puntaje"]) for r in rows)
    assert sum(r["n_train"] + r["n_test"] for r in rows) == spark.read.parquet(f"{sf}/mall_shoppers.parquet").count()


@pytest.mark.parametrize("job,threshold", [("campaign_logistic_model", 0.70), ("campaign_boosted_trees", 0.70)])
def test_classifiers_beat_chance(spark, sf, job, threshold):
    scored = getattr(campaign_models, job)(spark, sf)
    assert scored.columns == campaign_models.SCORED_COLUMNS
    assert evaluation.roc_auc(scored, F.col("y") == 1, "score").first()["auc"] >= threshold


# --- physical plans ----------------------------------------------------------------------------------

def plan_of(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_filters_and_columns_reach_the_scan(spark, sf):
    plan = plan_of(staff.large_transactions(spark, sf))
    assert "PushedFilters: [IsNotNull(monto), IsNotNull(fecha), GreaterThan(monto,1000.0), EqualTo(fecha,2024-06-19)" in plan \
        or ("GreaterThan(monto,1000.0)" in plan and "EqualTo(fecha,2024-06-19)" in plan)
    assert "GreaterThan(edad,30)" in plan
    assert "ReadSchema: struct<id_persona:string,monto:double,fecha:string>" in plan


def test_no_python_in_native_jobs(spark, sf):
    for df in [campaign.campaign_outlier_report(spark, sf), staff.staff_text_tags(spark, sf),
               credit_risk.credit_risk_reports(spark, sf), transactions.person_amount_lists(spark, sf)]:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ArrowEvalPython" in plan_of(staff.custom_function_column(spark, sf))


def test_top_k_per_column_is_limited_before_the_shuffle(spark, sf):
    df = campaign.campaign_value_frequencies(spark, sf)
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString() or \
        "WindowGroupLimit" in df._jdf.queryExecution().optimizedPlan().toString()


def test_report_filters_reach_the_scan_and_prune_nested_fields(spark, sf):
    plan = plan_of(credit_risk.credit_risk_reports(spark, sf))
    assert "GreaterThan(transaccion.monto,500.0)" in plan
    assert "EqualTo(empresa.nombre_empresa,Andina Retail)" in plan
    assert "ReadSchema: struct<empresa:struct<id_empresa:string>,persona:struct<id_persona:string>," \
           "transaccion:struct<monto:double,fecha:string>>" in plan
    assert "LeftSemi" in plan
