"""Features, layout and file round trips on rows built here."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cauce.operators import features, layout
from cauce.session import fresh_folder
from cauce.sources import files
from cauce.sources.schemas import STAFF_ROSTER, TXN_FEED
from tests.helpers import local_dir


def test_split_is_keyed_and_partition_independent(spark):
    df = spark.range(20_000).withColumnRenamed("id", "k")
    a = features.split_train_test(df.repartition(3), (0.7, 0.3), seed=1, key="k")[0]
    b = features.split_train_test(df.repartition(11), (0.7, 0.3), seed=1, key="k")[0]
    ka = {r[0] for r in a.collect()}
    assert ka == {r[0] for r in b.collect()}
    assert abs(len(ka) / 20_000 - 0.7) < 0.01
    other = {r[0] for r in features.split_train_test(df, (0.7, 0.3), seed=2, key="k")[0].collect()}
    assert other != ka
    labels = df.select("k", features.split_label_of("k", 0.7, 1).alias("s"))
    assert {r["k"] for r in labels.where("s = 'train'").collect()} == ka


def test_vocabulary_dummies_and_one_hot(spark):
    rows = [(1, "a-b"), (2, "a.b"), (3, "a.b"), (4, None), (5, "c")]
    df = spark.createDataFrame(rows, "id long, x string")
    vocab = features.fit_vocabulary(df, ["x"])
    assert vocab == {"x": ["a.b", "a-b", "c"]}
    dummies = features.dummy_columns(df, ["x"], vocab)
    assert dummies.columns == ["id", "x", "x_a_b", "x_a_b_2", "x_c"]
    got = {r["id"]: (r["x_a_b"], r["x_a_b_2"], r["x_c"]) for r in dummies.collect()}
    assert got[2] == (1.0, 0.0, 0.0) and got[1] == (0.0, 1.0, 0.0) and got[4] == (0.0, 0.0, 0.0)
    first = features.dummy_columns_drop_first(df, ["x"])
    assert first.columns == ["id", "x_a_b", "x_c"]  # sorted levels a-b, a.b, c without the first
    hot = {r["id"]: r["indicador"] for r in features.one_hot_long(df, ["x"], "id").collect()}
    assert hot[2] == [1.0, 0.0] and hot[5] == [0.0, 0.0] and hot[4] == [0.0, 0.0]


def test_one_hot_of_many_levels(spark):
    df = spark.range(5000).selectExpr("id", "lpad(cast(id as string), 4, '0') as x")
    out = features.one_hot_long(df, ["x"], "id")
    row = out.selectExpr("count(*)", "count_if(size(indicador) = 4999)", "sum(aggregate(indicador, 0D, (a, b) -> a + b))",
                         "count_if(array_position(indicador, 1D) = id + 1)").first()
    assert tuple(row) == (5000, 5000, 4999.0, 4999)


def test_indicator_columns_of_levels_that_differ_in_case(spark):
    df = spark.createDataFrame([(1, "a", 0), (2, "A", 0), (3, "a", 0)], "id long, x string, X_a_2 int")
    out = features.dummy_columns(df, ["x"])
    assert out.columns == ["id", "x", "X_a_2", "x_a", "x_A_3"]
    assert [tuple(r)[3:] for r in out.orderBy("id").collect()] == [(1.0, 0.0), (0.0, 1.0), (1.0, 0.0)]


def test_one_large_csv_file_is_read_in_several_tasks(spark, tmp_path):
    path = str(tmp_path / "roster")
    spark.range(200_000).selectExpr("id", "repeat('x', 50) as name").coalesce(1).write.option("header", True).csv(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2m")
    try:
        back = files.read_csv_inferred(spark, path, sep=",")
        assert back.rdd.getNumPartitions() > 2 and back.count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_malformed_json_line_stops_the_job(spark, tmp_path):
    # A line broken on purpose for this test.
    (tmp_path / "feed.json").write_text('{"a": 1}\n{"a": \n')
    with pytest.raises(Exception, match="MALFORMED"):
        files.read_json_nested(spark, str(tmp_path), "a int").collect()


def test_category_index_ties_alphabetical(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "x string")
    got = {r["valor"]: r["indice"] for r in features.category_index(df, ["x"]).collect()}
    assert got == {"c": 0, "a": 1, "b": 2}


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 2))
    data = np.column_stack([base[:, 0] * 5, base[:, 0] * 2 + base[:, 1], base[:, 1] * 0.5, rng.normal(size=300)])
    df = spark.createDataFrame([tuple(map(float, r)) for r in data], "a double, b double, c double, d double")
    axes = features.fit_pca(df, ["a", "b", "c", "d"], 2)
    cov = np.cov(data, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        v = top[:, j] * np.sign(top[np.argmax(np.abs(top[:, j])), j])
        assert np.allclose(axes[:, j], v, atol=1e-6)
    projected = features.pca_project(df, ["a", "b", "c", "d"], axes, ["p1", "p2"]).first()
    assert projected["p1"] == pytest.approx(float(data[0] @ axes[:, 0]))


def test_resize_partitions_and_set_partitions(spark):
    df = spark.range(250_001).repartition(2)
    grown = layout.resize_partitions(df, 100_000)
    assert layout.partition_count(grown) == 3 and grown.count() == 250_001
    shrunk = layout.resize_partitions(spark.range(10).repartition(5), 100_000)
    assert layout.partition_count(shrunk) == 1
    empty = layout.resize_partitions(spark.range(0), 100_000)
    assert layout.partition_count(empty) == 1


def test_materialize_and_cached(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    back = layout.materialize(df)
    assert sorted(r["x"] for r in back.collect()) == [2 * i for i in range(100)]
    assert "Scan parquet" in back._jdf.queryExecution().executedPlan().toString()
    with layout.cached(df) as held:
        assert held.is_cached and held.count() == 100
    assert not df.is_cached


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up roster rows for the test: blanks, tabs, quotes, separators, line breaks, € and ñ.
    rows = [("1", " Ana\t", "", None, "2024-01-01", 30, 1.5, "7"),
            ("2", 'Pe"pe|x', "+34\n611", "ñ€@x", None, None, None, None),
            ("2", 'Pe"pe|x', "+34\n611", "ñ€@x", None, None, None, None)]
    df = spark.createDataFrame(rows, STAFF_ROSTER)
    path = fresh_folder(spark, "test-csv")
    files.write_csv(df, path, sep="|")
    back = files.read_csv_typed(spark, path, STAFF_ROSTER, sep="|", multiline=True)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_csv_typed_read_fails_on_malformed_rows(spark):
    path = fresh_folder(spark, "test-bad-csv")
    os.makedirs(local_dir(path))
    with open(os.path.join(local_dir(path), "part.csv"), "w") as fh:
        fh.write("id|edad\n1|30\n2|treinta\n")
    schema = "id string, edad int"
    from pyspark.sql.types import _parse_datatype_string

    with pytest.raises(Exception):
        files.read_csv_typed(spark, path, _parse_datatype_string(schema), sep="|").collect()


def test_json_nested_and_partitioned_parquet(spark):
    rows = [(("7", "Andina"), ("1", "Ana", 30, 10.0), (600.0, "2024-01-01")),
            (None, ("2", None, None, None), (None, "2024/01/01"))]
    df = spark.createDataFrame(rows, TXN_FEED)
    path = fresh_folder(spark, "test-json")
    files.write_json(df, path)
    back = files.read_json_nested(spark, path, TXN_FEED)
    got = sorted(back.select("empresa.id_empresa", "persona.id_persona", "transaccion.fecha").collect(), key=str)
    assert [tuple(r) for r in got] == [("7", "1", "2024-01-01"), (None, "2", "2024/01/01")]
    flat = back.select(F.col("persona.id_persona").alias("p"), F.col("empresa.id_empresa").alias("e"))
    out = fresh_folder(spark, "test-part")
    files.write_partitioned(flat.fillna({"e": "none"}), out, "e", n=2)
    read = spark.read.parquet(out).where(F.col("e") == "7")
    assert [r["p"] for r in read.collect()] == ["1"]
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "isnotnull(e" in plan


def test_sql_query_registers_views(spark):
    people = files.from_rows(spark, [("Ana", 25), ("Luis", 30), ("Eva", 22)], "nombre string, edad long")
    out = files.sql_query(spark, "SELECT avg(edad) AS m, sum(edad) AS s FROM people WHERE edad >= 22", people=people)
    r = out.first()
    assert r["s"] == 77 and r["m"] == pytest.approx(25.6667, abs=1e-4)


def test_expand_vector_and_select_by_type(spark):
    from pyspark.ml.linalg import Vectors

    from cauce.operators.relational import select_by_type

    df = spark.createDataFrame([(1, Vectors.sparse(3, [1], [2.0])), (2, Vectors.dense([1.0, 0.0, 3.0]))],
                               ["id", "v"])
    out = {r["id"]: (r["a"], r["b"], r["c"]) for r in features.expand_vector(df, "v", ["a", "b", "c"]).collect()}
    assert out == {1: (0.0, 2.0, 0.0), 2: (1.0, 0.0, 3.0)}
    mixed = spark.createDataFrame([(1, 2.0, "x", 3)], "a int, b double, c string, d long")
    assert select_by_type(mixed, "numeric").columns == ["a", "b", "d"]
    assert select_by_type(mixed, "text").columns == ["c"]


def test_csv_with_byte_order_mark_and_crlf(spark):
    from cauce.sources.schemas import RISK_SCORES

    path = fresh_folder(spark, "test-bom")
    os.makedirs(local_dir(path))
    # Made-up score file for the test, written as the source delivers it: BOM, CRLF, blanks in ids.
    with open(os.path.join(local_dir(path), "scores.csv"), "wb") as fh:
        fh.write("﻿ID_CLIENTE;RIESGO_CENTRAL_1;RIESGO_CENTRAL_2;RIESGO_CENTRAL_3\r\n"
                 "1;0.5;0.4;0.3\r\n 2 ;0.1;;0.2\r\n".encode("utf-8"))
    for multiline in (True, False):
        rows = files.read_csv_typed(spark, path, RISK_SCORES, sep=";", multiline=multiline).collect()
        assert sorted(map(tuple, rows)) == [(" 2 ", 0.1, None, 0.2), ("1", 0.5, 0.4, 0.3)]
