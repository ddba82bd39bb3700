"""Credit-risk jobs over the nested transaction feed and the risk scores.

The feed arrives as line-delimited JSON with company, person and transaction structs; the scores
as a semicolon CSV. ``report_rows`` is the whole report computation on DataFrames, shared by the
batch job (``credit_risk_reports_job``) and the streaming job.

Plan notes: filters run before any deduplication or join (Catalyst moves them below ``distinct``),
the company filter reduces the transactions before they meet the people, and the report bands are
applied to the people before the join, so the joins only see rows that can reach a report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.functions.columns import (
    array_filter_of, array_mean_of, array_scaled_of, array_sum_of, iso_date_of, map_of_present, map_above_of, map_put_of, weighted_score_of,
)
from cauce.operators.cleaning import rule_check
from cauce.sources.files import read_csv_typed, read_json_nested, read_table, write_csv, write_parquet
from cauce.sources.schemas import RISK_SCORES, TXN_FEED

# The company whose transactions the reports cover, and the amount a transaction must exceed.
REPORT_COMPANY = "Andina Retail"
MIN_AMOUNT = 500.0
# Report bands: (report, (age low, age high), (salary low, salary high)), bounds inclusive.
SEGMENTS = [(1, (30, 39), (1000.0, 5000.0)), (2, (40, 49), (2500.0, 7000.0)), (3, (50, 60), (3500.0, 10000.0))]
# Risk weights and divisor of the weighted score. The weights sum to 8 but the divisor is 7, so a
# score can exceed 1; both are parameters of the score.
RISK_WEIGHTS = [2.0, 3.0, 3.0]
RISK_DIVISOR = 7.0
RISK_COLS = ["riesgo_central_1", "riesgo_central_2", "riesgo_central_3"]
# Validation bounds, inclusive.
AGE_RANGE = (0, 60)
MONEY_RANGE = (0.0, 1_000_000.0)
SCORE_RANGE = (0.0, 1.0)

REPORT_COLUMNS = ["report", "id_empresa", "id_persona", "monto", "fecha", "nombre_persona", "edad", "salario",
                  "nombre_empresa", "id_cliente", *RISK_COLS, "riesgo_ponderado"]
REPORT_SCHEMA = T.StructType([
    T.StructField("id_empresa", T.StringType()), T.StructField("id_persona", T.StringType()),
    T.StructField("monto", T.DoubleType()), T.StructField("fecha", T.StringType()),
    T.StructField("nombre_persona", T.StringType()), T.StructField("edad", T.IntegerType()),
    T.StructField("salario", T.DoubleType()), T.StructField("nombre_empresa", T.StringType()),
    T.StructField("id_cliente", T.StringType()), *[T.StructField(c, T.DoubleType()) for c in RISK_COLS],
    T.StructField("riesgo_ponderado", T.DoubleType()),
])


# --- flattening and validation -----------------------------------------------------------------------

def transactions_of(feed: DataFrame) -> DataFrame:
    """One row per feed record: company id, person id, amount and date text."""
    return feed.select(F.col("empresa.id_empresa").alias("id_empresa"), F.col("persona.id_persona").alias("id_persona"),
                       F.col("transaccion.monto").alias("monto"), F.col("transaccion.fecha").alias("fecha"))


def companies_of(feed: DataFrame) -> DataFrame:
    """One row per feed record: company id and name."""
    return feed.select(F.col("empresa.id_empresa").alias("id_empresa"),
                       F.col("empresa.nombre_empresa").alias("nombre_empresa"))


def persons_of(feed: DataFrame) -> DataFrame:
    """One row per feed record: the paying person's id, name, age and salary."""
    return feed.select(F.col("persona.id_persona").alias("id_persona"),
                       F.col("persona.nombre_persona").alias("nombre_persona"),
                       F.col("persona.edad").alias("edad"), F.col("persona.salario").alias("salario"))


def split_entities(feed: DataFrame) -> dict[str, DataFrame]:
    """The feed flattened into transaction, company and person tables (one row per record each)."""
    return {"transactions": transactions_of(feed), "companies": companies_of(feed), "persons": persons_of(feed)}


def person_rule() -> Column:
    return rule_check(["id_persona"], {"edad": AGE_RANGE, "salario": MONEY_RANGE})


def company_rule() -> Column:
    return rule_check(["id_empresa"], {})


def transaction_rule() -> Column:
    return rule_check(["id_persona", "id_empresa"], {"monto": MONEY_RANGE})


def risk_rule() -> Column:
    return rule_check(["id_cliente"], {c: SCORE_RANGE for c in RISK_COLS})


def weighted_risk_of() -> Column:
    return weighted_score_of(RISK_COLS, RISK_WEIGHTS, RISK_DIVISOR)


def segment_of(age: Column, salary: Column, segments=SEGMENTS) -> Column:
    """Report number whose age and salary bands hold the row, else NULL."""
    expr = None
    for report, (a_lo, a_hi), (s_lo, s_hi) in segments:
        cond = age.between(a_lo, a_hi) & salary.between(s_lo, s_hi)
        expr = F.when(cond, F.lit(report)) if expr is None else expr.when(cond, F.lit(report))
    return expr


def report_rows(feed: DataFrame, risk: DataFrame, company: str = REPORT_COMPANY, min_amount: float = MIN_AMOUNT,
                segments=SEGMENTS) -> DataFrame:
    """The three reports as one table with a ``report`` column.

    Each entity table is validated and deduplicated, then transactions are joined to persons,
    companies and scored risk rows (person id = client id, exact text). Kept: amount above
    ``min_amount``, company name ``company``, and age and salary within a report's bands.
    """
    companies = (companies_of(feed).where(company_rule() & (F.col("nombre_empresa") == F.lit(company)))
                 .select("id_empresa").distinct())
    # All kept transactions bear the company's name, so a semi-join on the id is enough, and it shrinks
    # the largest shuffle (the distinct over all transactions) to that company's share.
    tx = (transactions_of(feed).where(transaction_rule() & (F.col("monto") > F.lit(min_amount)))
          .join(companies, "id_empresa", "left_semi").distinct().withColumn("nombre_empresa", F.lit(company)))
    persons = (persons_of(feed).where(person_rule()).distinct()
               .withColumn("report", segment_of(F.col("edad"), F.col("salario"), segments))
               .where(F.col("report").isNotNull()))
    scored = risk.where(risk_rule()).distinct().withColumn("riesgo_ponderado", weighted_risk_of())
    joined = (tx.join(persons, "id_persona")
              .join(scored, F.col("id_persona") == F.col("id_cliente")))
    return joined.select(*REPORT_COLUMNS)


def credit_risk_reports_job(spark: SparkSession, feed_path: str, risk_path: str, out_dir: str,
                            company: str = REPORT_COMPANY, mode: str = "errorifexists") -> DataFrame:
    """Read the feed (JSON lines) and the scores (semicolon CSV), build the reports and write each
    as pipe-delimited UTF-8 CSV with header into its own folder ``{out_dir}/report=N``.

    One write pass produces the three folders; ``mode="overwrite"`` replaces an earlier run's.
    Returns the written reports, read back.
    """
    feed = read_json_nested(spark, feed_path, TXN_FEED)
    risk = read_csv_typed(spark, risk_path, RISK_SCORES, sep=";", multiline=False)
    rows = report_rows(feed, risk, company)
    write_csv(rows, out_dir, sep="|", partition_by=["report"], mode=mode)
    return read_reports(spark, out_dir)


def read_reports(spark: SparkSession, out_dir: str, lots: list[str] | None = None) -> DataFrame:
    """The reports written by :func:`credit_risk_reports_job`, with their report number; of reports
    appended in lots, those of ``lots``."""
    # Declared, because a run in which no row qualifies leaves no folder to tell the report from.
    folders = [T.StructField("report", T.IntegerType())] + ([] if lots is None else [T.StructField("lot", T.StringType())])
    back = read_csv_typed(spark, out_dir, T.StructType([*REPORT_SCHEMA.fields, *folders]), sep="|", multiline=True)
    return (back if lots is None else back.where(F.col("lot").isin(lots))).select(*REPORT_COLUMNS)


# --- jobs on the Parquet copies ------------------------------------------------------------------------

def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_feed")


def risk(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "risk_scores")


def credit_risk_reports(spark: SparkSession, root: str) -> DataFrame:
    """The three credit-risk reports from the Parquet copies of the feed and the scores."""
    return report_rows(feed(spark, root), risk(spark, root))


CREDIT_RISK_REPORTS_SQL = """
WITH t AS (SELECT DISTINCT empresa.id_empresa AS id_empresa, persona.id_persona AS id_persona,
                  transaccion.monto AS monto, transaccion.fecha AS fecha FROM txn_feed
           WHERE persona.id_persona IS NOT NULL AND empresa.id_empresa IS NOT NULL
             AND transaccion.monto BETWEEN 0 AND 1000000),
c AS (SELECT DISTINCT empresa.id_empresa AS id_empresa, empresa.nombre_empresa AS nombre_empresa FROM txn_feed
      WHERE empresa.id_empresa IS NOT NULL),
p AS (SELECT DISTINCT persona.id_persona AS id_persona, persona.nombre_persona AS nombre_persona,
             persona.edad AS edad, persona.salario AS salario FROM txn_feed
      WHERE persona.id_persona IS NOT NULL AND persona.edad BETWEEN 0 AND 60 AND persona.salario BETWEEN 0 AND 1000000),
r AS (SELECT DISTINCT * FROM risk_scores WHERE id_cliente IS NOT NULL AND riesgo_central_1 BETWEEN 0 AND 1
      AND riesgo_central_2 BETWEEN 0 AND 1 AND riesgo_central_3 BETWEEN 0 AND 1),
j AS (SELECT t.id_empresa, t.id_persona, t.monto, t.fecha, p.nombre_persona, p.edad, p.salario, c.nombre_empresa,
             r.id_cliente, r.riesgo_central_1, r.riesgo_central_2, r.riesgo_central_3,
             (2 * r.riesgo_central_1 + 3 * r.riesgo_central_2 + 3 * r.riesgo_central_3) / 7 AS riesgo_ponderado
      FROM t JOIN p ON t.id_persona = p.id_persona JOIN c ON t.id_empresa = c.id_empresa
      JOIN r ON t.id_persona = r.id_cliente
      WHERE t.monto > 500 AND c.nombre_empresa = 'Andina Retail'),
k AS (SELECT CASE WHEN edad BETWEEN 30 AND 39 AND salario BETWEEN 1000 AND 5000 THEN 1
                  WHEN edad BETWEEN 40 AND 49 AND salario BETWEEN 2500 AND 7000 THEN 2
                  WHEN edad BETWEEN 50 AND 60 AND salario BETWEEN 3500 AND 10000 THEN 3 END AS report, * FROM j)
SELECT DISTINCT CAST(report AS INTEGER) AS report, id_empresa, id_persona, monto, fecha, nombre_persona, edad, salario,
       nombre_empresa, id_cliente, riesgo_central_1, riesgo_central_2, riesgo_central_3, riesgo_ponderado
FROM k WHERE report IS NOT NULL
"""


def validated_persons(spark: SparkSession, root: str) -> DataFrame:
    """Distinct persons of the feed that pass the person rules of the risk job."""
    return persons_of(feed(spark, root)).where(person_rule()).distinct()


VALIDATED_PERSONS_SQL = """
SELECT DISTINCT persona.id_persona AS id_persona, persona.nombre_persona AS nombre_persona,
       persona.edad AS edad, persona.salario AS salario
FROM txn_feed
WHERE persona.id_persona IS NOT NULL AND persona.edad BETWEEN 0 AND 60 AND persona.salario BETWEEN 0 AND 1000000
"""


def weighted_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every risk row with its weighted score and a validity flag that is never NULL."""
    r = risk(spark, root)
    return r.select("id_cliente", *RISK_COLS, weighted_risk_of().alias("riesgo_ponderado"),
                    risk_rule().alias("valido"))


WEIGHTED_RISK_SCORES_SQL = """
SELECT id_cliente, riesgo_central_1, riesgo_central_2, riesgo_central_3,
       (2 * riesgo_central_1 + 3 * riesgo_central_2 + 3 * riesgo_central_3) / 7 AS riesgo_ponderado,
       coalesce(id_cliente IS NOT NULL AND riesgo_central_1 BETWEEN 0 AND 1 AND riesgo_central_2 BETWEEN 0 AND 1
                AND riesgo_central_3 BETWEEN 0 AND 1, false) AS valido
FROM risk_scores
"""


def transactions_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Per company (NULL a group): records, amount total and distinct paying persons.

    The distinct count is planned by Spark as an aggregate on (company, person) first, so the hot
    company is reduced on the map side before the shuffle by company.
    """
    t = transactions_of(feed(spark, root))
    return t.groupBy("id_empresa").agg(F.count(F.lit(1)).alias("n_registros"), F.sum("monto").alias("suma_monto"),
                                       F.countDistinct("id_persona").alias("n_personas"))


TRANSACTIONS_PER_COMPANY_SQL = """
SELECT empresa.id_empresa AS id_empresa, count(*) AS n_registros, sum(transaccion.monto) AS suma_monto,
       count(DISTINCT persona.id_persona) AS n_personas
FROM txn_feed GROUP BY 1
"""


def approx_distinct_payers_per_company(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per company: HyperLogLog++ estimate of distinct paying persons, and the exact record count.

    The sketch merges across tasks, so the estimate costs one partial aggregate whatever the skew.
    """
    t = transactions_of(feed(spark, root))
    return t.groupBy("id_empresa").agg(F.approx_count_distinct("id_persona", rsd).cast("long").alias("personas_aprox"),
                                       F.count(F.lit(1)).alias("n_registros"))


def approx_amount_quantiles_per_company(spark: SparkSession, root: str, rel_error: float = 0.01) -> DataFrame:
    """Per company: approximate median, 90th and 99th percentile of amounts (data values, rank error
    within ``rel_error``). A mergeable sketch per company, so the hot company costs no more."""
    probs = [0.5, 0.9, 0.99]
    accuracy = int(10 / rel_error)
    t = transactions_of(feed(spark, root))
    q = t.groupBy("id_empresa").agg(F.percentile_approx("monto", probs, accuracy).alias("qs"))
    return q.select("id_empresa", F.explode(F.array(*[
        F.struct(F.lit(p).alias("p"), F.element_at(F.col("qs"), i + 1).alias("valor")) for i, p in enumerate(probs)
    ])).alias("r")).select("id_empresa", "r.p", "r.valor")


def risk_score_maps(spark: SparkSession, root: str, threshold: float = 0.4) -> DataFrame:
    """Per risk row with an id: a map of the present scores, plus the weighted score when all three
    are present, keeping entries above ``threshold`` (an empty map rather than NULL)."""
    r = risk(spark, root).where(F.col("id_cliente").isNotNull())
    scores = map_of_present({"r1": "riesgo_central_1", "r2": "riesgo_central_2", "r3": "riesgo_central_3"})
    complete = F.col("riesgo_central_1").isNotNull() & F.col("riesgo_central_2").isNotNull() & F.col(
        "riesgo_central_3").isNotNull()
    with_weighted = F.when(complete, map_put_of(scores, "ponderado", weighted_risk_of())).otherwise(scores)
    return r.select("id_cliente", map_above_of(with_weighted, threshold).alias("scores"))


# --- normalisation ---------------------------------------------------------------------------------------

def normalized_transactions(feed_df: DataFrame) -> DataFrame:
    """Feed records flattened, with the date parsed when it is exactly ``YYYY-MM-DD``."""
    return transactions_of(feed_df).withColumn("fecha_dia", iso_date_of("fecha"))


def normalize_transaction_feed(spark: SparkSession, root: str) -> DataFrame:
    """The flattened transactions of the Parquet feed copy, with the parsed day."""
    return normalized_transactions(feed(spark, root))


NORMALIZE_TRANSACTION_FEED_SQL = """
SELECT empresa.id_empresa AS id_empresa, persona.id_persona AS id_persona, transaccion.monto AS monto,
       transaccion.fecha AS fecha,
       CASE WHEN regexp_full_match(transaccion.fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(transaccion.fecha, '%Y-%m-%d')::DATE END AS fecha_dia
FROM txn_feed
"""


def normalize_transaction_feed_job(spark: SparkSession, feed_path: str, out_dir: str,
                                   mode: str = "errorifexists") -> DataFrame:
    """Read the JSON feed and write three Parquet tables under ``out_dir``: ``transactions`` (one row
    per record, with the parsed day), ``companies`` and ``persons`` (distinct rows with an id).
    Returns the written transaction table."""
    f = read_json_nested(spark, feed_path, TXN_FEED)
    write_parquet(normalized_transactions(f), f"{out_dir}/transactions", mode)
    write_parquet(companies_of(f).where(F.col("id_empresa").isNotNull()).distinct(), f"{out_dir}/companies", mode)
    write_parquet(persons_of(f).where(F.col("id_persona").isNotNull()).distinct(), f"{out_dir}/persons", mode)
    return spark.read.parquet(f"{out_dir}/transactions")


# --- data-quality and summary reports ---------------------------------------------------------------

def company_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose id appears in the feed under more than one exact name spelling (case,
    blanks, suffixes), with the spellings and the records carrying each company id.

    Names are first reduced to distinct (id, name) pairs with record counts (a partial aggregate,
    so the hot company costs no more); the per-company list then holds only its spellings.
    """
    pairs = (companies_of(feed(spark, root)).where(F.col("id_empresa").isNotNull())
             .groupBy("id_empresa", "nombre_empresa").agg(F.count(F.lit(1)).alias("n")))
    per_company = pairs.groupBy("id_empresa").agg(
        F.count("nombre_empresa").alias("n_variantes"),
        F.array_sort(F.collect_list("nombre_empresa")).alias("variantes"),
        F.sum("n").alias("n_registros"))
    return per_company.where(F.col("n_variantes") > 1)


COMPANY_NAME_VARIANTS_SQL = """
SELECT id_empresa, count(nombre_empresa) AS n_variantes, list_sort(list(nombre_empresa) FILTER (WHERE nombre_empresa IS NOT NULL)) AS variantes,
       sum(n) AS n_registros
FROM (SELECT empresa.id_empresa AS id_empresa, empresa.nombre_empresa AS nombre_empresa, count(*) AS n
      FROM txn_feed WHERE empresa.id_empresa IS NOT NULL GROUP BY 1, 2)
GROUP BY id_empresa HAVING count(nombre_empresa) > 1
"""


def risk_score_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Clients (exact id text) scored more than once with different values: the number of distinct
    score rows and of rows, and whether any version would fail validation."""
    r = risk(spark, root).where(F.col("id_cliente").isNotNull())
    versions = r.groupBy("id_cliente", *RISK_COLS).agg(F.count(F.lit(1)).alias("n"),
                                                        F.min(risk_rule()).alias("ok"))
    out = versions.groupBy("id_cliente").agg(F.count(F.lit(1)).alias("n_versiones"), F.sum("n").alias("n_filas"),
                                             (~F.min("ok")).alias("alguna_invalida"))
    return out.where(F.col("n_versiones") > 1)


RISK_SCORE_CONFLICTS_SQL = """
SELECT id_cliente, count(*) AS n_versiones, sum(n) AS n_filas, NOT bool_and(ok) AS alguna_invalida
FROM (SELECT id_cliente, riesgo_central_1, riesgo_central_2, riesgo_central_3, count(*) AS n,
             bool_and(coalesce(riesgo_central_1 BETWEEN 0 AND 1 AND riesgo_central_2 BETWEEN 0 AND 1
                               AND riesgo_central_3 BETWEEN 0 AND 1, false)) AS ok
      FROM risk_scores WHERE id_cliente IS NOT NULL GROUP BY 1, 2, 3, 4)
GROUP BY id_cliente HAVING count(*) > 1
"""


def credit_risk_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per credit-risk report: rows, distinct persons, amount total, mean weighted risk and the
    rows whose weighted risk exceeds 1 (possible because the divisor is 7, not 8)."""
    rows = report_rows(feed(spark, root), risk(spark, root))
    return rows.groupBy("report").agg(
        F.count(F.lit(1)).alias("filas"), F.countDistinct("id_persona").alias("personas"),
        F.sum("monto").alias("monto_total"), F.avg("riesgo_ponderado").alias("riesgo_medio"),
        F.count_if(F.col("riesgo_ponderado") > 1).alias("riesgo_sobre_1"))


RISK_SCORE_MAPS_SQL = """
SELECT id_cliente, map_from_entries(list_filter([
    {'k': 'r1', 'v': riesgo_central_1}, {'k': 'r2', 'v': riesgo_central_2}, {'k': 'r3', 'v': riesgo_central_3},
    {'k': 'ponderado', 'v': (2 * riesgo_central_1 + 3 * riesgo_central_2 + 3 * riesgo_central_3) / 7}],
    lambda e: e.v IS NOT NULL AND e.v > 0.4)) AS scores
FROM risk_scores WHERE id_cliente IS NOT NULL
"""


CREDIT_RISK_SEGMENT_SUMMARY_SQL = (
    "SELECT report, count(*) AS filas, count(DISTINCT id_persona) AS personas, sum(monto) AS monto_total, "
    "avg(riesgo_ponderado) AS riesgo_medio, count(*) FILTER (WHERE riesgo_ponderado > 1) AS riesgo_sobre_1 FROM ("
    + CREDIT_RISK_REPORTS_SQL + ") GROUP BY report")


def risk_score_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per risk row, the three scores as a list: its sum, mean, scores above 0.4 and doubled scores."""
    scores = F.filter(F.array(*RISK_COLS), lambda x: x.isNotNull())
    return risk(spark, root).select("id_cliente", scores.alias("s")).select(
        "id_cliente", F.coalesce(array_sum_of("s"), F.lit(0.0)).alias("suma"), array_mean_of("s").alias("media"),
        array_filter_of("s", 0.4).alias("altos"), array_scaled_of("s", 2).alias("dobles"))


_SCORES = "list_filter([riesgo_central_1, riesgo_central_2, riesgo_central_3], lambda x: x IS NOT NULL)"
RISK_SCORE_LISTS_SQL = f"""
SELECT id_cliente, coalesce(list_sum({_SCORES}), 0) AS suma, list_avg({_SCORES}) AS media,
       list_filter({_SCORES}, lambda x: x > 0.4) AS altos, list_transform({_SCORES}, lambda x: x * 2) AS dobles
FROM risk_scores
"""


def person_salary_history(spark: SparkSession, root: str) -> DataFrame:
    """Salary periods per person, so that a transaction can be judged by the salary valid on its date.

    A day's salary is the highest recorded that day; windows see one row per person and day.
    """
    persona = F.col("persona")
    days = (feed(spark, root)
            .select(persona["id_persona"].alias("id_persona"), persona["salario"].alias("salario"), iso_date_of("transaccion.fecha").alias("dia"))
            .where(F.col("id_persona").isNotNull() & F.col("salario").between(0, 1_000_000) & F.col("dia").isNotNull())
            .groupBy("id_persona", "dia").agg(F.max("salario").alias("salario")))
    by_day = Window.partitionBy("id_persona").orderBy("dia")
    changed = F.coalesce(F.lag("salario").over(by_day) != F.col("salario"), F.lit(True))
    runs = (days.withColumn("changed", changed.cast("int")).withColumn("run", F.sum("changed").over(by_day))
            .groupBy("id_persona", "run").agg(F.first("salario").alias("salario"), F.min("dia").alias("desde"), F.count(F.lit(1)).alias("n_dias")))
    following = F.lead("desde").over(Window.partitionBy("id_persona").orderBy("desde"))
    return runs.select("id_persona", "salario", "desde", F.date_sub(following, 1).alias("hasta"), "n_dias")


PERSON_SALARY_HISTORY_SQL = """
WITH d AS (SELECT id_persona, dia, max(salario) AS salario FROM (
             SELECT persona.id_persona AS id_persona, persona.salario AS salario,
                    CASE WHEN regexp_full_match(transaccion.fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         THEN try_strptime(transaccion.fecha, '%Y-%m-%d')::DATE END AS dia FROM txn_feed)
           WHERE id_persona IS NOT NULL AND dia IS NOT NULL AND salario BETWEEN 0 AND 1000000 GROUP BY 1, 2),
g AS (SELECT *, row_number() OVER (PARTITION BY id_persona ORDER BY dia)
               - row_number() OVER (PARTITION BY id_persona, salario ORDER BY dia) AS grp FROM d),
r AS (SELECT id_persona, salario, min(dia) AS desde, count(*) AS n_dias FROM g GROUP BY id_persona, salario, grp)
SELECT id_persona, salario, desde, (lead(desde) OVER (PARTITION BY id_persona ORDER BY desde) - 1)::DATE AS hasta, n_dias FROM r
"""


def credit_risk_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of the reported company above the report's least amount that reach none of the
    three reports, with the first reason that applies."""
    whole = feed(spark, root)
    company = companies_of(whole).where(company_rule() & (F.col("nombre_empresa") == REPORT_COMPANY)).select("id_empresa").distinct()
    taken = transactions_of(whole).where(F.col("monto") > MIN_AMOUNT).select("id_empresa", "id_persona", "monto", "fecha")
    persons = (persons_of(whole).where(person_rule()).withColumn("segment", segment_of(F.col("edad"), F.col("salario")))
               .groupBy("id_persona").agg(F.lit(True).alias("valid"), F.max("segment").alias("segment")))
    scored = risk(spark, root).where(risk_rule()).select(F.col("id_cliente").alias("id_persona"), F.lit(True).alias("scored")).distinct()
    reason = (F.when(F.col("id_persona").isNull() | (F.col("monto") > 1_000_000), "transaccion")
              .when(F.col("valid").isNull(), "persona").when(F.col("scored").isNull(), "riesgo").when(F.col("segment").isNull(), "segmento"))
    return (taken.join(company, "id_empresa", "left_semi").distinct().join(persons, "id_persona", "left").join(scored, "id_persona", "left")
            .select("id_empresa", "id_persona", "monto", "fecha", reason.alias("motivo")).where("motivo IS NOT NULL"))


CREDIT_RISK_EXCLUSIONS_SQL = """
WITH t AS (SELECT DISTINCT empresa.id_empresa AS id_empresa, persona.id_persona AS id_persona, transaccion.monto AS monto,
                  transaccion.fecha AS fecha FROM txn_feed
           WHERE transaccion.monto > 500 AND empresa.id_empresa IN (
             SELECT empresa.id_empresa FROM txn_feed WHERE empresa.nombre_empresa = 'Andina Retail')),
p AS (SELECT persona.id_persona AS id, bool_or(persona.edad BETWEEN 30 AND 39 AND persona.salario BETWEEN 1000 AND 5000
             OR persona.edad BETWEEN 40 AND 49 AND persona.salario BETWEEN 2500 AND 7000
             OR persona.edad BETWEEN 50 AND 60 AND persona.salario BETWEEN 3500 AND 10000) AS inside
      FROM txn_feed WHERE persona.edad BETWEEN 0 AND 60 AND persona.salario BETWEEN 0 AND 1000000 GROUP BY 1),
r AS (SELECT DISTINCT id_cliente AS id FROM risk_scores WHERE riesgo_central_1 BETWEEN 0 AND 1
      AND riesgo_central_2 BETWEEN 0 AND 1 AND riesgo_central_3 BETWEEN 0 AND 1)
SELECT * FROM (SELECT t.*, CASE WHEN id_persona IS NULL OR monto > 1000000 THEN 'transaccion' WHEN p.id IS NULL THEN 'persona'
                                WHEN r.id IS NULL THEN 'riesgo' WHEN NOT inside THEN 'segmento' END AS motivo
               FROM t LEFT JOIN p ON p.id = t.id_persona LEFT JOIN r ON r.id = t.id_persona) WHERE motivo IS NOT NULL
"""
