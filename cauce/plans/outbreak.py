"""Outbreak jobs over case clusters and patients: top cities, province summaries, flag and word
recoding, current patient records, the patient export and birth-year tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.functions import columns as fc
from cauce.operators.chains import chain_figures
from cauce.operators.relational import latest_per_key, top_groups
from cauce.sources.files import read_csv_typed, read_table, write_partitioned
from cauce.sources.schemas import OUTBREAK_CASES, PATIENT_INFO

# City placeholders that stand for no real city.
CITY_PLACEHOLDERS = ["-", "from other city"]


def cases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outbreak_cases")


def patients(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "patient_info")


def top_cities(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` real (province, city) pairs with the most confirmed cases, summed over their rows.

    Ties go to province, then city. Sums are a grouped aggregate; only the top ``k`` reach the
    ordered limit, which keeps ``k`` rows per task.
    """
    return top_groups(df, ["province", "city"], "confirmed", k, exclude={"city": CITY_PLACEHOLDERS})


def top_outbreak_cities(spark: SparkSession, root: str) -> DataFrame:
    """Top three real cities by confirmed cases, from the Parquet copy."""
    return top_cities(cases(spark, root))


TOP_OUTBREAK_CITIES_SQL = """
SELECT province, city, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed
FROM outbreak_cases WHERE city NOT IN ('-', 'from other city')
GROUP BY province, city ORDER BY confirmed DESC, province, city LIMIT 3
"""


def top_outbreak_cities_job(spark: SparkSession, cases_csv: str, k: int = 3) -> DataFrame:
    """Top ``k`` real cities from the cases file, a semicolon CSV with header."""
    return top_cities(read_csv_typed(spark, cases_csv, OUTBREAK_CASES, sep=";"), k)


def province_case_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per province: case rows, confirmed total, and rows flagged as clusters or not."""
    g = F.col("group")
    return (cases(spark, root).groupBy("province")
            .agg(F.count(F.lit(1)).alias("n_casos"),
                 F.coalesce(F.sum("confirmed"), F.lit(0)).cast("long").alias("confirmados"),
                 F.count_if(g == "VERDADERO").alias("n_grupo"), F.count_if(g == "FALSO").alias("n_no_grupo")))


PROVINCE_CASE_SUMMARY_SQL = """
SELECT province, count(*) AS n_casos, CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmados,
       count(*) FILTER (WHERE "group" = 'VERDADERO') AS n_grupo, count(*) FILTER (WHERE "group" = 'FALSO') AS n_no_grupo
FROM outbreak_cases GROUP BY province
"""


def case_flags_and_words(spark: SparkSession, root: str) -> DataFrame:
    """Per case: the Spanish cluster flag as a boolean and the word count of the description."""
    return cases(spark, root).select("case_id", fc.spanish_bool_of("group").alias("es_grupo"),
                                     fc.word_count_of("infection_case").alias("palabras"))


CASE_FLAGS_AND_WORDS_SQL = """
SELECT case_id, CASE "group" WHEN 'VERDADERO' THEN true WHEN 'FALSO' THEN false END AS es_grupo,
       CAST(len(regexp_extract_all(infection_case, '\\S+')) AS INTEGER) AS palabras
FROM outbreak_cases
"""


def current_records(df: DataFrame) -> DataFrame:
    """One row per patient: latest valid release date (NULL or invalid counts as earliest), then
    the smallest state, then the smallest remaining columns in table order, NULL first."""
    released = fc.iso_date_of("released_date")
    # NULL dates sort last when ascending on the negated day number, i.e. they count as earliest.
    latest_first = F.coalesce(-F.datediff(released, F.lit("1970-01-01")), F.lit(2**31 - 1))
    return latest_per_key(df, "patient_id", [latest_first, F.col("state")])


def latest_patient_records(spark: SparkSession, root: str) -> DataFrame:
    """One current record per patient."""
    return current_records(patients(spark, root))


_PATIENT_COLS = [f.name for f in PATIENT_INFO.fields]
_PATIENT_ORDER = ", ".join(
    ["CASE WHEN regexp_full_match(released_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
     "THEN try_strptime(released_date, '%Y-%m-%d')::DATE END DESC NULLS LAST", "state ASC NULLS FIRST"]
    + [f"\"{c}\" ASC NULLS FIRST" for c in _PATIENT_COLS if c != "patient_id"])

LATEST_PATIENT_RECORDS_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in _PATIENT_COLS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY {_PATIENT_ORDER}) AS rn FROM patient_info)
WHERE rn = 1
"""


def export_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current records with a known infector, of those the female ones without the two date
    columns). The first is the side output whose row count is reported."""
    known = current_records(df).where(F.col("infected_by").isNotNull())
    out = known.where(F.col("sex") == "female").drop("released_date", "deceased_date")
    return known, out


def patient_export(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated female patients with a known infector, without the two date columns."""
    return export_rows(patients(spark, root))[1]


PATIENT_EXPORT_SQL = f"""
SELECT {", ".join(f'"{c}"' for c in _PATIENT_COLS if c not in ("released_date", "deceased_date"))}
FROM ({LATEST_PATIENT_RECORDS_SQL}) WHERE infected_by IS NOT NULL AND sex = 'female'
"""


def patient_export_job(spark: SparkSession, patients_csv: str, out_dir: str, partitions: int = 2,
                       mode: str = "errorifexists") -> tuple[DataFrame, int]:
    """Read patients (CSV with header), deduplicate, keep those with a known infector and count
    them, keep female patients, drop the two date columns and write Parquet by province with
    ``partitions`` writing tasks (``mode="overwrite"`` replaces an earlier export).

    Returns the written table (read back) and the count of patients with a known infector.
    """
    src = read_csv_typed(spark, patients_csv, PATIENT_INFO, sep=",")
    known, out = export_rows(src)
    n_known = known.count()
    write_partitioned(out, out_dir, "province", partitions, mode)
    # The declared schema also reads an export without rows.
    return spark.read.schema(out.schema).parquet(out_dir).select(*out.columns), n_known


def patient_birth_year_tags(spark: SparkSession, root: str, as_of_year: int = 2023) -> DataFrame:
    """Per patient row: age reached in ``as_of_year`` and whether the birth year is a leap year."""
    return patients(spark, root).select("patient_id", "birth_year",
                                        fc.age_at_of("birth_year", as_of_year).alias("edad"),
                                        fc.is_leap_year_of("birth_year").alias("bisiesto"))


PATIENT_BIRTH_YEAR_TAGS_SQL = """
SELECT patient_id, birth_year, 2023 - birth_year AS edad,
       (birth_year % 4 = 0 AND birth_year % 100 <> 0) OR birth_year % 400 = 0 AS bisiesto
FROM patient_info
"""


def infection_chains(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: the first patient of the infection chain, the steps from there, how many people the
    patient infected directly, and the size of the whole chain.

    A patient infected by nobody on file starts a chain. Records that name each other in a circle have no
    first patient, and neither have those infected from one.
    """
    people = current_records(patients(spark, root)).select("patient_id", "infected_by")
    return chain_figures(people, "patient_id", "infected_by").select(
        "patient_id", F.col("origin").alias("origin_id"), F.col("generation").cast("int").alias("generation"),
        F.col("children").alias("direct_infections"), "chain_size")


INFECTION_CHAINS_SQL = f"""
WITH RECURSIVE p AS (SELECT patient_id, infected_by FROM ({LATEST_PATIENT_RECORDS_SQL})),
c AS (SELECT patient_id, patient_id AS origin_id, 0 AS generation FROM p
      WHERE infected_by IS NULL OR infected_by NOT IN (SELECT patient_id FROM p)
      UNION ALL SELECT p.patient_id, c.origin_id, c.generation + 1 FROM p JOIN c ON p.infected_by = c.patient_id),
d AS (SELECT infected_by, count(*) AS n FROM p GROUP BY infected_by),
s AS (SELECT origin_id, count(*) AS n FROM c GROUP BY origin_id)
SELECT p.patient_id, c.origin_id, c.generation, coalesce(d.n, 0) AS direct_infections, s.n AS chain_size
FROM p LEFT JOIN c ON c.patient_id = p.patient_id LEFT JOIN d ON d.infected_by = p.patient_id
LEFT JOIN s ON s.origin_id = c.origin_id
"""


def province_daily_cases(spark: SparkSession, root: str) -> DataFrame:
    """Daily confirmed, released, deceased and active patients per province, with a seven-day total.

    Patients are counted per province and day before any running total, so a window holds days.
    """
    day = {c: fc.iso_date_of(f"{c}_date") for c in ("confirmed", "released", "deceased")}
    people = current_records(patients(spark, root)).select("province", *(d.alias(c) for c, d in day.items()))
    # A patient stops being active on the day the case ends, or never starts if it ended before.
    gone = F.greatest("confirmed", F.least("released", "deceased"))
    ended = F.when(F.col("confirmed").isNotNull() & F.coalesce("released", "deceased").isNotNull(), gone)
    kinds = [*((c, F.col(c)) for c in day), ("ended", ended)]
    events = people.select("province", F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), d.alias("day")) for k, d in kinds))).alias("e"))
    counted = (events.where("e.day IS NOT NULL").groupBy("province", F.col("e.day").alias("day"))
               .agg(*(F.count(F.when(F.col("e.kind") == k, 1)).alias(k) for k, _ in kinds)))
    past = Window.partitionBy("province").orderBy("day")
    week = Window.partitionBy("province").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return counted.select("province", "day", *day, F.sum("confirmed").over(week).alias("confirmed_7d"),
                          F.sum(F.col("confirmed") - F.col("ended")).over(past).alias("active"))


def _iso_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({col}, '%Y-%m-%d')::DATE END"


PROVINCE_DAILY_CASES_SQL = f"""
WITH p AS (SELECT province, {_iso_sql("confirmed_date")} AS c, {_iso_sql("released_date")} AS r, {_iso_sql("deceased_date")} AS d
           FROM ({LATEST_PATIENT_RECORDS_SQL})),
days AS (SELECT DISTINCT province, day FROM (SELECT province, unnest([c, r, d]) AS day FROM p) WHERE day IS NOT NULL)
SELECT days.province, day, count(*) FILTER (c = day) AS confirmed, count(*) FILTER (r = day) AS released,
       count(*) FILTER (d = day) AS deceased, count(*) FILTER (c BETWEEN day - 6 AND day) AS confirmed_7d,
       count(*) FILTER (c <= day AND coalesce(r > day, true) AND coalesce(d > day, true)) AS active
FROM days JOIN p ON p.province = days.province GROUP BY 1, 2
"""
