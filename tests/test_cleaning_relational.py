"""Cleaning and relational operators on rows built here."""

import pytest
from pyspark.sql import functions as F

from cauce.operators import cleaning, relational


def test_sentinels_and_mode_imputation(spark):
    rows = [("unknown", "x"), ("Unknown", "y"), (None, "y"), ("b", "unknown"), ("a", None), ("b", None), ("a", None)]
    df = spark.createDataFrame(rows, "job string, edu string")
    nulled = cleaning.sentinels_to_null(df, ["unknown"])
    assert sorted((r["job"] or "-") for r in nulled.collect()) == ["-", "-", "Unknown", "a", "a", "b", "b"]
    modes = cleaning.fit_modes(nulled, ["job", "edu"])
    assert modes == {"job": "a", "edu": "y"}  # a and b tie at 2: the smaller text wins
    filled = cleaning.impute_mode(nulled, ["job"], modes).collect()
    assert sorted(r["job"] for r in filled) == ["Unknown", "a", "a", "a", "a", "b", "b"]
    all_null = spark.createDataFrame([(None,)], "x string")
    assert cleaning.fit_modes(all_null, ["x"]) == {"x": None}
    assert cleaning.impute_mode(all_null, ["x"]).first()["x"] is None


def test_recodes_and_months(spark):
    rows = [("yes", "success", "may"), ("no", "failure", "MAY"), ("maybe", "null", "sept"), (None, None, ""),
            ("yes", "other", "dec"), ("no", "weird", None)]
    df = spark.createDataFrame(rows, "y string, p string, m string")
    out = df.select(cleaning.yes_no_of("y").alias("y"), cleaning.outcome_of("p").alias("p"),
                    cleaning.month_number_of("m").alias("m")).collect()
    assert [r["y"] for r in out] == [1, 0, None, None, 1, 0]
    assert [r["p"] for r in out] == [1, 0, 0, 0, 0, None]
    assert [r["m"] for r in out] == [5, None, None, None, 12, None]


def test_job_groups(spark):
    df = spark.createDataFrame([("retired",), ("student",), ("admin.",), (None,), ("Student",)], "j string")
    assert [r[0] for r in df.select(cleaning.job_group_of("j")).collect()] == [
        "No trabaja", "No trabaja", "Trabaja", "Trabaja", "Trabaja"]


def test_drop_incomplete_drops_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (None, 2.0), (3, float("nan")), (4, 4.0)], "a int, b double")
    assert sorted(r["a"] for r in cleaning.drop_incomplete(df).collect()) == [1, 4]


def test_sequential_outliers_order_matters(spark):
    # x holds one far value; removing it first changes the quartiles of y on the survivors.
    rows = [(1, 10), (1, 10), (1, 11), (2, 11), (2, 12), (2, 12), (100, 1000), (None, 11)]
    df = spark.createDataFrame(rows, "x int, y int")
    xy = cleaning.remove_outliers_sequential(df, ["x", "y"]).collect()
    assert sorted((r["x"], r["y"]) for r in xy) == [(1, 10), (1, 10), (1, 11), (2, 11), (2, 12), (2, 12)]
    fences = cleaning.fit_fences(df, "x")
    assert fences == (1 - 3 * 1, 2 + 3 * 1)


def test_outliers_keep_values_on_the_fence(spark):
    df = spark.createDataFrame([(v,) for v in [0, 0, 1, 1, 4, -3]], "x int")
    assert sorted(r[0] for r in cleaning.remove_outliers(df, "x").collect()) == [-3, 0, 0, 1, 1, 4]


def test_validate_rows(spark):
    df = spark.createDataFrame([("1", 30, 10.0), (None, 30, 1.0), ("2", 61, 1.0), ("3", None, 1.0), ("4", 60, 0.0)],
                               "id string, age int, pay double")
    ok = cleaning.validate_rows(df, ["id"], {"age": (0, 60), "pay": (0.0, 1e6)})
    assert sorted(r["id"] for r in ok.collect()) == ["1", "4"]
    flags = [r[0] for r in df.select(cleaning.rule_check(["id"], {"age": (0, 60)})).collect()]
    assert flags == [True, False, False, False, True]


def test_bucketize_right_closed_and_null(spark):
    ages = [17, 18, 19, 20, 21, 40, 41, 60, 61, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(relational.bucketize("age", [20, 40, 60], ["<=20", "21-40", "41-60", ">60"])).collect()]
    assert got == ["<=20", "<=20", "<=20", "<=20", "21-40", "21-40", "41-60", "41-60", ">60", None]
    with pytest.raises(ValueError):
        relational.bucketize("age", [1, 2], ["a"])


def test_top_with_ties(spark):
    amounts = [5.0, 9.0, 9.0, 7.0, 7.0, 7.0, None, 1.0]
    df = spark.createDataFrame([(str(i), a) for i, a in enumerate(amounts)], "id string, amount double")
    out = relational.top_with_ties(df, "amount", 3).collect()
    assert [(r["amount"], r["rank"]) for r in out] == [(9.0, 1), (9.0, 1), (7.0, 3), (7.0, 3), (7.0, 3)]
    empty = df.where(F.col("amount").isNull())
    assert relational.top_with_ties(empty, "amount", 3).count() == 0


def test_latest_per_key(spark):
    rows = [(1, "2024-01-01", "b", "x"), (1, "2024-02-01", "z", "y"), (1, "bad", "a", "q"),
            (2, None, "b", None), (2, None, "a", "k"), (2, None, "a", None), (3, "2024-01-01", "a", "m"),
            (3, "2024-01-01", "a", "m")]
    df = spark.createDataFrame(rows, "id long, day string, state string, other string")
    from cauce.functions.columns import iso_date_of
    day = iso_date_of("day")
    order = [F.coalesce(-F.datediff(day, F.lit("1970-01-01")), F.lit(2**31 - 1)), F.col("state")]
    got = {r["id"]: tuple(r) for r in relational.latest_per_key(df, "id", order).collect()}
    assert got[1] == (1, "2024-02-01", "z", "y")
    assert got[2] == (2, None, "a", None)
    assert got[3] == (3, "2024-01-01", "a", "m")


def test_membership_and_sets(spark):
    a = spark.createDataFrame([("1",), (" 1",), (None,), ("2",)], "id string")
    b = spark.createDataFrame([("2",), ("3",), ("3",)], "id string")
    got = {r["id"]: (r["a"], r["b"]) for r in relational.membership({"a": a, "b": b}, "id").collect()}
    assert got == {"1": (True, False), " 1": (True, False), "2": (True, True), "3": (False, True)}
    assert sorted(r[0] for r in relational.union_distinct(a.dropna(), b).collect()) == [" 1", "1", "2", "3"]
    assert [r[0] for r in relational.intersect_rows(a, b).collect()] == ["2"]


def test_distinct_with_copies_null_equal(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 1.0), ("a", None)], "k string, v double")
    got = sorted((r["k"] or "-", r["copias"]) for r in relational.distinct_with_copies(df).collect())
    assert got == [("-", 2), ("a", 1)]


def test_filters(spark):
    df = spark.createDataFrame([(1, "2023-01-02"), (-3, "2022-12-31"), (None, "2023/01/05"), (4, None)],
                               "n int, d string")
    assert [r["n"] for r in relational.filter_parity(df, "n", even=False).collect()] == [1, -3]
    assert [r["n"] for r in relational.filter_compare(df, "n", ">=", 1).collect()] == [1, 4]
    assert [r["n"] for r in relational.filter_date(df, "d", ">", "2023-01-01").collect()] == [1]
    assert [r["n"] for r in relational.filter_between(df, {"n": (-3, 1)}).collect()] == [1, -3]
    assert [r["n"] for r in relational.filter_present(df, "n", present=False).collect()] == [None]


def test_group_having_and_top_groups(spark):
    rows = [("a", "x", 5), ("a", "x", None), ("a", "-", 100), ("b", "x", 5), ("b", "y", None), ("c", "z", 3)]
    df = spark.createDataFrame(rows, "prov string, city string, n int")
    top = relational.top_groups(df, ["prov", "city"], "n", 3, exclude={"city": ["-"]}).collect()
    assert [(r["prov"], r["city"], r["n"]) for r in top] == [("a", "x", 5), ("b", "x", 5), ("c", "z", 3)]
    kept = relational.group_having(df, ["prov"], {"total": F.sum("n"), "rows": F.count(F.lit(1))},
                                   [F.col("total") > 5, F.col("prov") != "c"])
    assert sorted((r["prov"], r["total"], r["rows"]) for r in kept.collect()) == [("a", 105, 3)]
    first = relational.first_rows(df, 2, [F.col("n").desc_nulls_last(), F.col("city")]).collect()
    assert [r["n"] for r in first] == [100, 5]
