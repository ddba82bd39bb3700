"""Streaming jobs on a small feed written here, including a stop and restart halfway."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cauce.plans import credit_risk
from cauce.session import fresh_folder
from cauce.streaming import feed as streaming
from tests.helpers import local_dir

# Made-up feed records for the test: repeats, late dates, bad dates, NULL ids, amounts out of range.
RECORDS = [
    {"empresa": {"id_empresa": "7", "nombre_empresa": "Andina Retail"},
     "persona": {"id_persona": "1", "nombre_persona": "Ana", "edad": 35, "salario": 3000.0},
     "transaccion": {"monto": 800.0, "fecha": "2024-06-19"}},
    {"empresa": {"id_empresa": "7", "nombre_empresa": "Andina Retail"},
     "persona": {"id_persona": "1", "nombre_persona": "Ana", "edad": 35, "salario": 3000.0},
     "transaccion": {"monto": 800.0, "fecha": "2024-06-19"}},
    {"empresa": {"id_empresa": "7", "nombre_empresa": "Andina Retail"},
     "persona": {"id_persona": "2", "nombre_persona": "Luis", "edad": 45, "salario": 5000.0},
     "transaccion": {"monto": 1200.0, "fecha": "2023-01-10"}},
    {"empresa": {"id_empresa": "8", "nombre_empresa": "Otra"},
     "persona": {"id_persona": "3", "nombre_persona": "Eva", "edad": 55, "salario": 4000.0},
     "transaccion": {"monto": 50.0, "fecha": "2024/06/19"}},
    {"empresa": {"id_empresa": None, "nombre_empresa": "Otra"},
     "persona": {"id_persona": "3", "nombre_persona": "Eva", "edad": 55, "salario": 4000.0},
     "transaccion": {"monto": 50.0, "fecha": "2024-06-20"}},
    {"empresa": {"id_empresa": "8", "nombre_empresa": "Otra"},
     "persona": {"id_persona": None},
     "transaccion": {"monto": 10.0, "fecha": "2024-06-20"}},
    {"empresa": {"id_empresa": "8", "nombre_empresa": "Otra"},
     "persona": {"id_persona": "4", "nombre_persona": "Rosa", "edad": 99, "salario": 1.0},
     "transaccion": {"monto": -5.0, "fecha": "2024-06-21"}},
    {"empresa": {"id_empresa": "7", "nombre_empresa": "Andina Retail"},
     "persona": {"id_persona": "2", "nombre_persona": "Luis", "edad": 45, "salario": 6500.0},
     "transaccion": {"monto": 900.0, "fecha": "2022-12-01"}},
]


def write_files(folder, groups):
    folder = local_dir(folder)
    for i, recs in groups:
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"part-{i:03d}.json"), "w") as fh:
            fh.write("\n".join(json.dumps(r) for r in recs) + "\n")


def batch_feed(spark, folder):
    return spark.read.schema(streaming.TXN_FEED).json(folder)


def test_valid_and_quarantine_survive_restart(spark):
    root = fresh_folder(spark, "test-stream-valid")
    feed = f"{root}/feed"
    write_files(feed, [(i, [r]) for i, r in enumerate(RECORDS[:4])])
    streaming.valid_transactions_stream(spark, feed, f"{root}/valid", f"{root}/q", f"{root}/ck")
    write_files(feed, [(i, [r]) for i, r in enumerate(RECORDS) if i >= 4])
    streaming.valid_transactions_stream(spark, feed, f"{root}/valid", f"{root}/q", f"{root}/ck")
    valid = streaming.read_sink(spark, f"{root}/valid", streaming.VALID_COLUMNS)
    assert sorted((r["id_persona"], r["monto"]) for r in valid.collect()) == [
        ("1", 800.0), ("1", 800.0), ("2", 900.0), ("2", 1200.0)]
    rules = sorted(r["regla"] for r in streaming.read_sink(spark, f"{root}/q", ["regla"]).collect())
    assert rules == ["fecha", "id_empresa", "id_persona", "monto"]


def test_daily_totals_equal_batch_after_restart_with_late_records(spark):
    root = fresh_folder(spark, "test-stream-totals")
    feed = f"{root}/feed"
    write_files(feed, [(0, RECORDS[:3]), (1, RECORDS[3:5])])
    streaming.company_daily_totals_stream(spark, feed, f"{root}/table", f"{root}/ck")
    write_files(feed, [(2, RECORDS[5:]), (3, RECORDS[:1])])  # a 500-day-late record and a repeat
    streaming.company_daily_totals_stream(spark, feed, f"{root}/table", f"{root}/ck")
    got = {(r["id_empresa"], str(r["fecha_dia"])): (r["n"], r["suma"]) for r in
           streaming.read_merged(spark, f"{root}/table").collect()}
    assert got == {("7", "2024-06-19"): (3, 2400.0), ("7", "2023-01-10"): (1, 1200.0), ("7", "2022-12-01"): (1, 900.0)}


def test_merge_by_key_replaces_and_is_idempotent(spark):
    root = fresh_folder(spark, "test-merge")
    a = spark.createDataFrame([("x", 1), ("y", 2)], "k string, v long")
    b = spark.createDataFrame([("y", 5), ("z", 6)], "k string, v long")
    streaming.merge_by_key(spark, a, root, ["k"], 0)
    streaming.merge_by_key(spark, b, root, ["k"], 1)
    streaming.merge_by_key(spark, b, root, ["k"], 1)  # a replayed batch
    assert sorted(map(tuple, streaming.read_merged(spark, root).collect())) == [("x", 1), ("y", 5), ("z", 6)]


def test_merge_rewrites_only_parts_with_changed_keys(spark):
    root = fresh_folder(spark, "test-merge-parts")
    rows = spark.range(200).selectExpr("id AS k", "1L AS n")
    streaming.merge_by_key(spark, rows, root, ["k"], 0, combine={"n": F.sum}, parts=8)
    before = streaming._newest(spark, root)[1]["folders"]
    streaming.merge_by_key(spark, rows.where("k = 5"), root, ["k"], 1, combine={"n": F.sum})
    after = streaming._newest(spark, root)[1]["folders"]
    assert len(before) == 8 and len(set(after.values()) - set(before.values())) == 1
    assert {r.k: r.n for r in streaming.read_merged(spark, root).collect()} == {k: 1 + (k == 5) for k in range(200)}


def test_another_stream_adds_to_the_same_totals(spark):
    """A stream with its own checkpoint counts its batches from zero again, and they still count."""
    root = fresh_folder(spark, "test-two-streams")
    write_files(f"{root}/empty", [(0, RECORDS[3:4])])  # no valid record
    streaming.company_daily_totals_stream(spark, f"{root}/empty", f"{root}/table", f"{root}/ck0")
    assert streaming.read_merged(spark, f"{root}/table").collect() == []
    for name in ("a", "b"):
        write_files(f"{root}/{name}", [(0, RECORDS[:3])])
        for _ in range(2):
            streaming.company_daily_totals_stream(spark, f"{root}/{name}", f"{root}/table", f"{root}/ck-{name}")
    got = {str(r.fecha_dia): (r.n, r.suma) for r in streaming.read_merged(spark, f"{root}/table").collect()}
    assert got == {"2024-06-19": (4, 3200.0), "2023-01-10": (2, 2400.0)}


def test_merge_goes_on_after_a_commit_that_was_cut_off(spark):
    from cauce.session import create_marker

    root = fresh_folder(spark, "test-merge-cut")
    rows = spark.createDataFrame([("x", 1)], "k string, n long")
    streaming.merge_by_key(spark, rows, root, ["k"], 0, combine={"n": F.sum})
    create_marker(spark, f"{root}/_commits/{1:020d}")
    for batch in (1, 1, 2):
        streaming.merge_by_key(spark, rows, root, ["k"], batch, combine={"n": F.sum})
    assert [tuple(r) for r in streaming.read_merged(spark, root).collect()] == [("x", 3)]


def test_stream_reports_without_a_qualifying_row(spark):
    root = fresh_folder(spark, "test-stream-no-reports")
    risk = spark.createDataFrame([], "id_cliente string, riesgo_central_1 double, riesgo_central_2 double, riesgo_central_3 double")
    write_files(f"{root}/feed", [(0, RECORDS)])
    streaming.credit_risk_reports_stream(spark, f"{root}/feed", risk, f"{root}/out", f"{root}/ck")
    got = streaming.read_stream_reports(spark, f"{root}/out")
    assert got.columns == credit_risk.REPORT_COLUMNS and got.collect() == []


def test_stream_reports_equal_batch_reports(spark):
    root = fresh_folder(spark, "test-stream-reports")
    feed = f"{root}/feed"
    risk = spark.createDataFrame([("1", 0.5, 0.5, 0.5), ("2", 0.1, 0.2, 0.3), ("2", 0.1, 0.2, 0.3), ("3", 2.0, 0.0, 0.0)],
                                 "id_cliente string, riesgo_central_1 double, riesgo_central_2 double, "
                                 "riesgo_central_3 double")
    write_files(feed, [(0, RECORDS[2:3]), (1, RECORDS[:2])])
    streaming.credit_risk_reports_stream(spark, feed, risk, f"{root}/out", f"{root}/ck")
    write_files(feed, [(2, RECORDS[3:]), (3, RECORDS[:3])])
    streaming.credit_risk_reports_stream(spark, feed, risk, f"{root}/out", f"{root}/ck")
    got = sorted(tuple(r) for r in streaming.read_stream_reports(spark, f"{root}/out").collect())
    expected = sorted(tuple(r) for r in credit_risk.report_rows(batch_feed(spark, feed), risk).collect())
    assert got == expected
    # person 2 has two attribute versions and two transactions: four rows in report 2
    assert [r[0] for r in got] == [1, 2, 2, 2, 2]
    assert got[0][-1] == pytest.approx(4.0 / 7)


def test_stream_reports_go_on_with_a_new_checkpoint(spark):
    """The seen rows lie with the reports: a stream that reads the feed anew adds what is new, and nothing twice."""
    root = fresh_folder(spark, "test-stream-anew")
    risk = spark.createDataFrame([("1", 0.5, 0.5, 0.5), ("2", 0.1, 0.2, 0.3)],
                                 "id_cliente string, riesgo_central_1 double, riesgo_central_2 double, "
                                 "riesgo_central_3 double")
    for n, part in enumerate((RECORDS[:2], RECORDS[2:])):
        write_files(f"{root}/feed", [(n, part)])
        streaming.credit_risk_reports_stream(spark, f"{root}/feed", risk, f"{root}/out", f"{root}/ck{n}", files_per_batch=None)
    got = sorted(tuple(r) for r in streaming.read_stream_reports(spark, f"{root}/out").collect())
    assert got and got == sorted(tuple(r) for r in credit_risk.report_rows(batch_feed(spark, f"{root}/feed"), risk).collect())


def test_scored_calls_survive_a_restart(spark, small):
    """Calls arrive in two runs; odd texts and missing values are scored too, and a rerun adds nothing."""
    from cauce.streaming import calls

    rows = spark.read.parquet(f"{small}/campaign_calls.parquet")
    folder = fresh_folder(spark, "scored-calls")
    calls.train_call_model(rows.where("call_id % 5 <> 0"), f"{folder}/model")
    new = rows.where("call_id % 5 = 0")
    odd = new.limit(1).selectExpr(*(f"CAST({'-1' if c == 'call_id' else 'NULL'} AS {t}) AS `{c}`" for c, t in new.dtypes))
    parts = [new.where("call_id % 2 = 0"), new.where("call_id % 2 = 1").unionByName(odd).unionByName(odd.withColumn("month", F.lit("sept")))]
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{folder}/calls")
        for _ in range(2):
            calls.score_calls_stream(spark, f"{folder}/calls", f"{folder}/model", f"{folder}/scores", f"{folder}/_checkpoint")
    got = streaming.read_sink(spark, f"{folder}/scores", ["call_id", "score", "prediccion"]).collect()
    assert sorted(r.call_id for r in got) == sorted([-1, -1, *(r.call_id for r in new.select("call_id").collect())])
    assert all(0 <= r.score <= 1 and r.prediccion == (r.score >= 0.5) for r in got)
    again = {r.call_id: r.score for r in calls.with_scores(new, f"{folder}/model").select("call_id", "score").collect()}
    assert all(r.score == pytest.approx(again[r.call_id]) for r in got if r.call_id >= 0)
