"""Staff-roster jobs: payroll per age (straight and restartable), large transactions, bands,
salaries per employer, hires after a date, text and number tags, a CSV round trip and a
caller-supplied function.

The roster arrives as a pipe-delimited CSV read with a declared schema; the jobs that take the
folder of Parquet copies read ``staff_roster.parquet`` and ``txn_flat.parquet`` instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.functions import columns as fc
from cauce.functions.udf import apply_udf
from cauce.operators.relational import bucket_counts, group_summary, membership
from cauce.session import create_marker, files_state, fresh_folder, read_marker, stable_folder
from cauce.sources.files import read_csv_typed, read_table, write_csv, sql_query
from cauce.sources.schemas import STAFF_ROSTER

# Payroll filters: ages above this, salary total and top salary above these amounts.
PAYROLL_MIN_AGE = 35
PAYROLL_MIN_TOTAL = 20_000.0
PAYROLL_MIN_TOP = 1_000.0
# Age bands of the staff count, closed on the right.
AGE_BAND_EDGES = [20, 40, 60]
AGE_BAND_LABELS = ["<=20", "21-40", "41-60", ">60"]


def roster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "staff_roster")


def flat(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_flat")


# --- payroll ---------------------------------------------------------------------------------------

def payroll_aggregate(people: DataFrame, min_age: int = PAYROLL_MIN_AGE) -> DataFrame:
    """Per age above ``min_age``: rows with an age, earliest valid hire date, salary total and top.

    The age filter is on the grouping key, so it runs before the aggregate and reaches the scan.
    Hire dates are parsed first, so the minimum is over dates and stays a hash aggregate.
    """
    return group_summary(people.where(F.col("edad") > F.lit(min_age)), ["edad"], {
        "cantidad": F.count("edad"),
        "earliest_hire_date": F.min(fc.iso_date_of("fecha_ingreso")),
        "suma_salarios": F.sum("salario"),
        "salario_mayor": F.max("salario"),
    })


def payroll_having(agg: DataFrame, min_total: float = PAYROLL_MIN_TOTAL, min_top: float = PAYROLL_MIN_TOP) -> DataFrame:
    """Keep ages whose salary total and top salary exceed the limits."""
    return agg.where((F.col("suma_salarios") > F.lit(min_total)) & (F.col("salario_mayor") > F.lit(min_top)))


def payroll_rows(people: DataFrame) -> DataFrame:
    """Payroll summary per age (above 35, total above 20,000, top above 1,000)."""
    return payroll_having(payroll_aggregate(people))


def payroll_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Payroll summary per age from the Parquet roster."""
    return payroll_rows(roster(spark, root))


PAYROLL_BY_AGE_SQL = """
SELECT edad, count(edad) AS cantidad,
       min(CASE WHEN regexp_full_match(fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(fecha_ingreso, '%Y-%m-%d')::DATE END) AS earliest_hire_date,
       sum(salario) AS suma_salarios, max(salario) AS salario_mayor
FROM staff_roster WHERE edad > 35 GROUP BY edad
HAVING sum(salario) > 20000 AND max(salario) > 1000
"""


def payroll_by_age_job(spark: SparkSession, roster_csv: str, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Read the roster (pipe CSV, declared schema), summarise payroll per age and write it as pipe
    CSV with header (``mode="overwrite"`` replaces an earlier result). Returns the written result,
    read back."""
    people = read_csv_typed(spark, roster_csv, STAFF_ROSTER, sep="|")
    write_csv(payroll_rows(people), out_path, sep="|", mode=mode)
    return read_csv_typed(spark, out_path, PAYROLL_SCHEMA, sep="|")


PAYROLL_SCHEMA = T.StructType([
    T.StructField("edad", T.IntegerType()), T.StructField("cantidad", T.LongType()),
    T.StructField("earliest_hire_date", T.DateType()), T.StructField("suma_salarios", T.DoubleType()),
    T.StructField("salario_mayor", T.DoubleType()),
])


def payroll_by_age_restartable_job(spark: SparkSession, roster_csv: str, out_path: str,
                                   checkpoint: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """As :func:`payroll_by_age_job`, with the per-age aggregate saved as Parquet midway.

    The checkpoint folder is fixed by the input's files, their sizes and modification times, so a
    changed roster is read anew; a folder given as ``checkpoint`` is taken as it is. Each attempt writes the
    aggregate to a new folder inside it and then records that folder in ``_COMPLETE``, created
    once; a rerun that finds the record resumes from the saved aggregate instead of reading the
    roster again. An attempt stopped before the record leaves a folder nobody reads. Returns the
    written result, read back.
    """
    root = checkpoint or stable_folder(spark, "payroll-by-age", PAYROLL_MIN_AGE, *files_state(spark, roster_csv))
    done = read_marker(spark, f"{root}/_COMPLETE")
    if done is None:
        attempt = f"{root}/attempt-{uuid.uuid4().hex}"
        people = read_csv_typed(spark, roster_csv, STAFF_ROSTER, sep="|")
        payroll_aggregate(people).write.parquet(attempt)
        create_marker(spark, f"{root}/_COMPLETE", attempt)
        done = read_marker(spark, f"{root}/_COMPLETE")
    saved = spark.read.parquet(done.strip())
    write_csv(payroll_having(saved), out_path, sep="|", mode=mode)
    return read_csv_typed(spark, out_path, PAYROLL_SCHEMA, sep="|")


# --- roster queries ---------------------------------------------------------------------------------

def large_transactions(spark: SparkSession, root: str, dia: str = "2024-06-19", min_age: int = 30,
                       min_amount: float = 1_000.0) -> DataFrame:
    """Flat transactions above ``min_amount`` on day ``dia`` (exact text) by staff older than
    ``min_age``, with name, age and salary; each matching pair once, so repeats multiply.

    Both filters reach their scans; the join is on the person id (exact text), and adaptive
    execution splits a skewed person id.
    """
    staff = roster(spark, root).where(F.col("edad") > F.lit(min_age)).select("id", "nombre", "edad", "salario")
    tx = (flat(spark, root).where((F.col("monto") > F.lit(min_amount)) & (F.col("fecha") == F.lit(dia)))
          .select("id_persona", "monto", "fecha"))
    return tx.join(staff, tx["id_persona"] == staff["id"]).select("nombre", "edad", "salario", "monto", "fecha")


LARGE_TRANSACTIONS_SQL = """
SELECT s.nombre, s.edad, s.salario, t.monto, t.fecha
FROM txn_flat t JOIN staff_roster s ON t.id_persona = s.id
WHERE s.edad > 30 AND t.monto > 1000 AND t.fecha = '2024-06-19'
"""


def staff_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Staff per labelled age band (closed on the right); NULL age forms its own band."""
    return bucket_counts(roster(spark, root), "edad", AGE_BAND_EDGES, AGE_BAND_LABELS)


STAFF_AGE_BANDS_SQL = """
SELECT CASE WHEN edad IS NULL THEN NULL WHEN edad <= 20 THEN '<=20' WHEN edad <= 40 THEN '21-40'
            WHEN edad <= 60 THEN '41-60' ELSE '>60' END AS banda, count(*) AS cantidad
FROM staff_roster GROUP BY 1
"""


def salary_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Average, row count and total salary per employer (NULL a group), highest average first."""
    return (roster(spark, root).groupBy("id_empresa")
            .agg(F.avg("salario").alias("salario_medio"), F.count(F.lit(1)).alias("n"), F.sum("salario").alias("total"))
            .orderBy(F.col("salario_medio").desc_nulls_last()))


SALARY_BY_COMPANY_SQL = """
SELECT id_empresa, avg(salario) AS salario_medio, count(*) AS n, sum(salario) AS total
FROM staff_roster GROUP BY id_empresa
"""


def staff_hired_after(spark: SparkSession, root: str, desde: str = "2023-01-01") -> DataFrame:
    """Staff whose hire date (valid ``YYYY-MM-DD`` text) is after ``desde``, with the parsed date."""
    day = fc.iso_date_of("fecha_ingreso")
    return (roster(spark, root).where(day > F.to_date(F.lit(desde)))
            .select("id", "nombre", "salario", day.alias("fecha_ingreso")))


STAFF_HIRED_AFTER_SQL = """
SELECT id, nombre, salario, d AS fecha_ingreso FROM (
  SELECT *, CASE WHEN regexp_full_match(fecha_ingreso, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(fecha_ingreso, '%Y-%m-%d')::DATE END AS d FROM staff_roster)
WHERE d > DATE '2023-01-01'
"""


def staff_text_tags(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and tags on names, phones and mails."""
    r = roster(spark, root)
    return r.select(
        "id",
        fc.length_of("nombre").alias("largo"),
        fc.reversed_of("nombre").alias("invertido"),
        fc.upper_of("nombre").alias("mayus"),
        fc.trim_upper_of("nombre").alias("limpio"),
        fc.word_count_of("nombre").alias("palabras"),
        fc.is_palindrome_of("nombre").alias("palindromo"),
        fc.starts_with_vowel_of("nombre").alias("vocal"),
        fc.is_digits_of("telefono").alias("solo_digitos"),
        fc.joined_of(["nombre", "telefono", "correo"], " | ").alias("contacto"),
    )


def staff_number_tags(spark: SparkSession, root: str) -> DataFrame:
    """Square, parity, sign, single digit and digit palindrome of each age."""
    r = roster(spark, root)
    return r.select("id", "edad", fc.square_of("edad").alias("cuadrado"), fc.is_even_of("edad").alias("par"),
                    fc.sign_of("edad").alias("signo"), fc.is_single_digit_of("edad").alias("un_digito"),
                    fc.is_digit_palindrome_of("edad").alias("capicua"))


STAFF_NUMBER_TAGS_SQL = """
SELECT id, edad, CAST(edad AS BIGINT) * edad AS cuadrado, edad % 2 = 0 AS par, CAST(sign(edad) AS INTEGER) AS signo,
       edad BETWEEN -9 AND 9 AS un_digito,
       CAST(abs(CAST(edad AS BIGINT)) AS VARCHAR) = reverse(CAST(abs(CAST(edad AS BIGINT)) AS VARCHAR)) AS capicua
FROM staff_roster
"""


def staff_roster_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the roster as pipe-delimited UTF-8 CSV to a new folder and read it back with the
    declared schema; malformed rows would stop the job rather than turn into NULLs."""
    target = fresh_folder(spark, "staff-roster-csv")
    write_csv(roster(spark, root), target, sep="|")
    return read_csv_typed(spark, target, STAFF_ROSTER, sep="|", multiline=True)


STAFF_ROSTER_CSV_ROUNDTRIP_SQL = "SELECT * FROM staff_roster"


def initials(nombre: str) -> str:
    """Upper-case initials of the words of a name (an example of a caller-supplied function)."""
    return "".join(w[0].upper() for w in nombre.split())


def custom_function_column(spark: SparkSession, root: str, fn: Callable = initials,
                           cols: tuple[str, ...] = ("nombre",), return_type: T.DataType | str = "string",
                           name: str = "iniciales") -> DataFrame:
    """The roster with ``fn`` applied to ``cols`` appended as a typed column ``name``."""
    return apply_udf(roster(spark, root), fn, list(cols), return_type, name)


def known_person_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct person ids seen in the roster or the flat transactions, with where each was seen."""
    ids = {"en_plantilla": roster(spark, root).select(F.col("id").alias("id_persona")),
           "en_transacciones": flat(spark, root).select("id_persona")}
    return membership(ids, "id_persona")


KNOWN_PERSON_IDS_SQL = """
SELECT id_persona, bool_or(p) AS en_plantilla, bool_or(t) AS en_transacciones FROM (
  SELECT id AS id_persona, true AS p, false AS t FROM staff_roster WHERE id IS NOT NULL
  UNION ALL SELECT id_persona, false, true FROM txn_flat WHERE id_persona IS NOT NULL)
GROUP BY id_persona
"""


STAFF_TEXT_TAGS_SQL = r"""
SELECT id, CAST(length(nombre) AS INTEGER) AS largo, reverse(nombre) AS invertido, upper(nombre) AS mayus,
       upper(regexp_replace(nombre, '^\s+|\s+$', '', 'g')) AS limpio,
       CAST(len(regexp_extract_all(nombre, '\S+')) AS INTEGER) AS palabras,
       nombre = reverse(nombre) AS palindromo,
       lower(substring(nombre, 1, 1)) IN ('a', 'e', 'i', 'o', 'u') AS vocal,
       regexp_full_match(telefono, '[0-9]+') AS solo_digitos,
       concat_ws(' | ', nombre, telefono, correo) AS contacto
FROM staff_roster
"""


def staff_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows repeated exactly (NULL equal to NULL), with their number of copies: the repeats
    that would be counted more than once by payroll sums."""
    from cauce.operators.relational import distinct_with_copies

    return distinct_with_copies(roster(spark, root)).where(F.col("copias") > 1)


STAFF_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS copias FROM staff_roster GROUP BY ALL HAVING count(*) > 1
"""


def roster_sql(spark: SparkSession, root: str, text: str = "SELECT * FROM staff_roster WHERE id_empresa = '100' ORDER BY salario DESC") -> DataFrame:
    """The result of a SQL text over the roster, under the name staff_roster."""
    return sql_query(spark, text, staff_roster=roster(spark, root))


ROSTER_SQL_SQL = "SELECT * FROM staff_roster WHERE id_empresa = '100'"

RAW_TABLES = ["txn_feed", "risk_scores", "staff_roster", "txn_flat", "campaign_calls", "outbreak_cases", "patient_info",
              "mall_shoppers", "passengers", "housing_listings", "feed_deliveries"]


def table_shapes(spark: SparkSession, root: str, tables: list[str] | None = None) -> DataFrame:
    """Row and column count of every raw table, as a receipt after loading."""
    shapes = []
    for name in tables or RAW_TABLES:
        table = read_table(spark, root, name)
        shapes.append(table.agg(F.lit(name).alias("tabla"), F.count(F.lit(1)).alias("n_filas"), F.lit(len(table.columns)).alias("n_columnas")))
    return reduce(DataFrame.unionByName, shapes)


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS tabla, (SELECT count(*) FROM {t}) AS n_filas, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INT AS n_columnas" for t in RAW_TABLES)
