"""Column expressions on small tables built here, NULL and edge values included."""

import math

import pytest
from pyspark.sql import functions as F

from cauce.functions import columns as fc
from cauce.functions.udf import apply_udf


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_numbers(spark):
    df = one_col(spark, [2, 3, 4, -3, 0, 121, None, 2_000_000_000], "x int")
    out = df.select("x", fc.square_of("x").alias("sq"), fc.is_even_of("x").alias("even"),
                    fc.sign_of("x").alias("sign"), fc.is_single_digit_of("x").alias("one"),
                    fc.is_digit_palindrome_of("x").alias("pal")).collect()
    got = {r["x"]: r for r in out}
    assert got[2]["sq"] == 4 and got[3]["sq"] == 9 and got[4]["sq"] == 16
    assert got[2_000_000_000]["sq"] == 4_000_000_000_000_000_000
    assert got[-3]["even"] is False and got[4]["even"] is True and got[0]["even"] is True
    assert (got[-3]["sign"], got[0]["sign"], got[121]["sign"]) == (-1, 0, 1)
    assert got[-3]["one"] is True and got[121]["one"] is False
    assert got[121]["pal"] is True and got[-3]["pal"] is True and got[2_000_000_000]["pal"] is False
    assert all(v is None for k, v in got[None].asDict().items())


def test_circle_area_and_age(spark):
    df = one_col(spark, [1, 2, 3], "r long")
    areas = [r[0] for r in df.select(fc.circle_area_of("r")).orderBy(F.col("r")).collect()]
    assert areas == pytest.approx([math.pi, 4 * math.pi, 9 * math.pi])
    years = one_col(spark, [2000, 1990, 1985], "y long")
    assert sorted(r[0] for r in years.select(fc.age_at_of("y", 2023)).collect()) == [23, 33, 38]


def test_leap_years(spark):
    df = one_col(spark, [1900, 2000, 2023, 2024, None], "y int")
    got = {r[0]: r[1] for r in df.select("y", fc.is_leap_year_of("y")).collect()}
    assert got == {1900: False, 2000: True, 2023: False, 2024: True, None: None}


def test_text(spark):
    # Made-up names for the test, with tabs, an accent, a German sharp s and an empty value.
    df = one_col(spark, ["Hola", "\tana  ", "Óscar", "ß", "", "oso", None], "s string")
    out = df.select("s", fc.length_of("s").alias("len"), fc.reversed_of("s").alias("rev"),
                    fc.upper_of("s").alias("up"), fc.trim_upper_of("s").alias("trim"),
                    fc.word_count_of("s").alias("words"), fc.is_palindrome_of("s").alias("pal"),
                    fc.starts_with_vowel_of("s").alias("vowel")).collect()
    got = {r["s"]: r for r in out}
    assert got["Hola"]["rev"] == "aloH" and got["Hola"]["len"] == 4
    assert got["\tana  "]["trim"] == "ANA" and got["\tana  "]["words"] == 1 and got["\tana  "]["vowel"] is False
    assert got["Óscar"]["vowel"] is False
    assert got["ß"]["up"] == "SS"
    assert got[""]["words"] == 0 and got[""]["vowel"] is False and got[""]["pal"] is True
    assert got["oso"]["pal"] is True and got["oso"]["vowel"] is True
    assert all(v is None for v in got[None].asDict().values())


def test_vowel_and_digits(spark):
    df = one_col(spark, ["a", "b", "E", "ei", "", None], "s string")
    got = {r[0]: r[1] for r in df.select("s", fc.is_vowel_of("s")).collect()}
    assert got == {"a": True, "b": False, "E": True, "ei": False, "": False, None: None}
    phones = one_col(spark, ["611204733", "+34 611", "", "12\n", "１２", None], "p string")
    got = {r[0]: r[1] for r in phones.select("p", fc.is_digits_of("p")).collect()}
    assert got == {"611204733": True, "+34 611": False, "": False, "12\n": False, "１２": False, None: None}


def test_joined_skips_nulls(spark):
    df = spark.createDataFrame([("a", None, "c"), (None, None, None)], "x string, y string, z string")
    assert [r[0] for r in df.select(fc.joined_of(["x", "y", "z"], " | ")).collect()] == ["a | c", ""]


def test_dates(spark):
    df = one_col(spark, ["2024-03-05", "2024/03/05", "05-03-2024", "", "2024-03-05 10:00", "2023-02-30",
                         "2024-02-29", None], "d string")
    got = {r[0]: r[1] for r in df.select("d", fc.iso_date_of("d")).collect()}
    assert str(got["2024-03-05"]) == "2024-03-05" and str(got["2024-02-29"]) == "2024-02-29"
    assert all(got[k] is None for k in ["2024/03/05", "05-03-2024", "", "2024-03-05 10:00", "2023-02-30", None])


def test_arrays(spark):
    df = spark.createDataFrame([([1.0, 2000.0, None],), ([],), (None,)], "a array<double>")
    out = df.select(fc.array_sum_of("a").alias("s"), fc.array_mean_of("a").alias("m"),
                    F.size(fc.array_filter_of("a", 1000)).alias("big"),
                    fc.array_scaled_of("a", 2).alias("x2")).collect()
    assert out[0]["s"] == 2001.0 and out[0]["m"] == 1000.5 and out[0]["big"] == 1
    assert out[0]["x2"] == [2.0, 4000.0, None]
    assert out[1]["s"] == 0.0 and out[1]["m"] is None


def test_maps(spark):
    df = spark.createDataFrame([(0.5, None, 0.3)], "a double, b double, c double")
    m = fc.map_of_present({"r1": "a", "r2": "b", "r3": "c"})
    row = df.select(m.alias("m"), fc.map_put_of(m, "r1", F.lit(0.9)).alias("put"),
                    fc.map_above_of(m, 0.4).alias("above")).first()
    assert row["m"] == {"r1": 0.5, "r3": 0.3}
    assert row["put"] == {"r1": 0.9, "r3": 0.3}
    assert row["above"] == {"r1": 0.5}


def test_spanish_bool(spark):
    df = one_col(spark, ["VERDADERO", "FALSO", "verdadero", None], "g string")
    got = {r[0]: r[1] for r in df.select("g", fc.spanish_bool_of("g")).collect()}
    assert got == {"VERDADERO": True, "FALSO": False, "verdadero": None, None: None}


def test_weighted_score(spark):
    df = spark.createDataFrame([(0.4, 0.4, 0.4), (1.0, 1.0, 0.4), (0.1, None, 0.1)], "a double, b double, c double")
    got = [r[0] for r in df.select(fc.weighted_score_of(["a", "b", "c"], [2, 3, 3], 7)).collect()]
    assert got[0] == pytest.approx(3.2 / 7) and got[1] == pytest.approx(6.2 / 7) and got[2] is None


def test_apply_udf_row_and_vectorized(spark):
    df = one_col(spark, ["ana maria", None], "s string")
    out = apply_udf(df, lambda s: s.title(), ["s"], "string", "t").collect()
    assert [r["t"] for r in out] == ["Ana Maria", None]

    def doubled(x):
        return x * 2

    nums = one_col(spark, [1, 2], "n long")
    got = sorted(r["d"] for r in apply_udf(nums, doubled, ["n"], "long", "d", vectorized=True).collect())
    assert got == [2, 4]
