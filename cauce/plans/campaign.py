"""Bank-marketing campaign jobs: profiling, cleaning and encoding of the call table.

Each job takes the folder holding ``campaign_calls.parquet`` (or a DataFrame) and returns a
DataFrame. ``clean_campaign`` is the cleaning pipeline every model job starts from;
``prepare_campaign_job`` runs it from the semicolon CSV the calls arrive as and writes the result.
SQL stating the expected result (DuckDB dialect, over a view named ``campaign_calls``) sits beside the jobs whose
output it states exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators import cleaning, features, profiling
from cauce.operators.relational import bucketize
from cauce.sources.files import read_csv_inferred, read_table, write_parquet
from cauce.sources.schemas import CAMPAIGN_CALLS, cast_to

TABLE = "campaign_calls"
NUMERIC = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
TEXT = ["job", "marital", "education", "default", "housing", "loan", "contact", "month", "poutcome", "y"]
YES_NO = ["default", "housing", "loan", "y"]
IMPUTED = ["job", "education", "contact"]
OUTLIER_ORDER = ["balance", "age", "duration", "campaign"]
ONE_HOT = ["job", "marital", "education", "contact", "poutcome"]
# Age bands of the cleaned table, closed on the right.
AGE_EDGES = [18, 30, 45, 60]
AGE_LABELS = ["[18 <]", "[19-30]", "[31-45]", "[46-60]", "[60 >]"]


def calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def _long_sql(cols: list[str], cast: str = "DOUBLE") -> str:
    parts = [f"SELECT '{c}' AS columna, CAST(\"{c}\" AS {cast}) AS v FROM campaign_calls" for c in cols]
    return "\nUNION ALL ".join(parts)


# --- profiling ---------------------------------------------------------------------------------------

def campaign_describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, interpolated quartiles and maximum per numeric column."""
    return profiling.describe_numeric(calls(spark, root), NUMERIC)


CAMPAIGN_DESCRIBE_NUMERIC_SQL = f"""
WITH long AS ({_long_sql(NUMERIC)})
SELECT columna, count(v) AS n, avg(v) AS media, stddev_samp(v) AS desv, min(v) AS minimo,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS mediana, quantile_cont(v, 0.75) AS q3,
       max(v) AS maximo
FROM long GROUP BY columna
"""


def campaign_describe_categorical(spark: SparkSession, root: str) -> DataFrame:
    """Non-null count, distinct count, mode and its count per text column."""
    return profiling.describe_categorical(calls(spark, root), TEXT)


CAMPAIGN_DESCRIBE_CATEGORICAL_SQL = f"""
WITH long AS ({_long_sql(TEXT, 'VARCHAR')}),
c AS (SELECT columna, v, count(*) AS cnt FROM long GROUP BY columna, v),
m AS (SELECT columna, v, cnt, row_number() OVER (PARTITION BY columna ORDER BY cnt DESC, v) AS rn
      FROM c WHERE v IS NOT NULL)
SELECT c.columna,
       CAST(coalesce(sum(cnt) FILTER (WHERE v IS NOT NULL), 0) AS BIGINT) AS n,
       CAST(count(v) AS BIGINT) AS distintos,
       (SELECT m.v FROM m WHERE m.columna = c.columna AND rn = 1) AS moda,
       CAST(coalesce((SELECT m.cnt FROM m WHERE m.columna = c.columna AND rn = 1), 0) AS BIGINT) AS n_moda
FROM c GROUP BY c.columna
"""


def campaign_value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Rows and percent per value; every value of text columns, the top five of numeric ones."""
    return profiling.value_frequencies(calls(spark, root), TEXT, NUMERIC, top=5)


CAMPAIGN_VALUE_FREQUENCIES_SQL = f"""
WITH total AS (SELECT count(*) AS rows FROM campaign_calls),
t AS (SELECT columna, v AS valor, count(*) AS cantidad FROM ({_long_sql(TEXT, 'VARCHAR')}) GROUP BY columna, v),
nl AS (SELECT columna, v, count(*) AS cantidad FROM ({_long_sql(NUMERIC, 'BIGINT')}) GROUP BY columna, v),
n AS (SELECT columna, CAST(v AS VARCHAR) AS valor, cantidad FROM (
        SELECT *, row_number() OVER (PARTITION BY columna ORDER BY cantidad DESC, v ASC NULLS LAST) AS rn FROM nl)
      WHERE rn <= 5)
SELECT columna, valor, cantidad,
       CAST(round(CAST(100 * cantidad AS DECIMAL(38, 18)) / (SELECT rows FROM total), 2) AS DOUBLE) AS porcentaje
FROM (SELECT * FROM t UNION ALL SELECT * FROM n)
"""


def campaign_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Label counts and shares of the campaign outcome."""
    return profiling.class_balance(calls(spark, root), "y")


CAMPAIGN_CLASS_BALANCE_SQL = """
SELECT y, count(*) AS cantidad,
       CAST(round(CAST(100 * count(*) AS DECIMAL(38, 18)) / (SELECT count(*) FROM campaign_calls), 2) AS DOUBLE) AS share
FROM campaign_calls GROUP BY y
"""


def campaign_dominant_columns(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Per column (except the id): most frequent value as text, its share and a dominance flag."""
    df = calls(spark, root)
    return profiling.dominant_columns(df, [c for c in df.columns if c != "call_id"], threshold)


CAMPAIGN_DOMINANT_COLUMNS_SQL = (
    "WITH long AS ("
    + "\nUNION ALL ".join(f"SELECT '{c}' AS columna, CAST(\"{c}\" AS VARCHAR) AS v FROM campaign_calls"
                          for c in [f.name for f in CAMPAIGN_CALLS.fields if f.name != "call_id"])
    + """),
c AS (SELECT columna, v, count(*) AS cnt FROM long GROUP BY columna, v),
r AS (SELECT *, row_number() OVER (PARTITION BY columna ORDER BY cnt DESC, v ASC NULLS LAST) AS rn,
             sum(cnt) OVER (PARTITION BY columna) AS rows FROM c)
SELECT columna, v AS valor, cnt / rows AS cuota, cnt / rows >= 0.8 AS dominante FROM r WHERE rn = 1
""")


def campaign_duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and repeats over all columns."""
    return profiling.duplicate_count(calls(spark, root))


CAMPAIGN_DUPLICATE_COUNT_SQL = """
SELECT count(*) AS filas, (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_calls)) AS distintas,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_calls)) AS duplicados
FROM campaign_calls
"""


def campaign_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """Mean, range, sample variance, deviation and coefficient of variation per numeric column."""
    return profiling.dispersion(calls(spark, root), NUMERIC)


CAMPAIGN_DISPERSION_SQL = f"""
WITH long AS ({_long_sql(NUMERIC)})
SELECT columna, avg(v) AS media, min(v) AS minimo, max(v) AS maximo, var_samp(v) AS varianza,
       stddev_samp(v) AS desv, CASE WHEN avg(v) <> 0 THEN stddev_samp(v) / avg(v) END AS cv
FROM long GROUP BY columna
"""


def campaign_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count and percent per column, with a flag for any NULL."""
    return profiling.null_profile(calls(spark, root))


CAMPAIGN_NULL_PROFILE_SQL = (
    "WITH long AS ("
    + "\nUNION ALL ".join(f"SELECT '{f.name}' AS columna, \"{f.name}\" IS NULL AS nul FROM campaign_calls"
                          for f in CAMPAIGN_CALLS.fields)
    + """)
SELECT columna, CAST(count(*) FILTER (WHERE nul) AS BIGINT) AS nulos,
       CAST(round(CAST(100 * count(*) FILTER (WHERE nul) AS DECIMAL(38, 18)) / count(*), 4) AS DOUBLE) AS pct,
       count(*) FILTER (WHERE nul) > 0 AS con_nulos
FROM long GROUP BY columna
""")


def campaign_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the numeric columns, each an actual value, within rank error 0.01."""
    return profiling.quantiles_approx(calls(spark, root), NUMERIC, [0.25, 0.5, 0.75], rel_error=0.01)


def campaign_normality_test(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """Kolmogorov–Smirnov test of each numeric column against a normal fitted to it."""
    return profiling.normality_test(calls(spark, root), NUMERIC, alpha)


def campaign_outlier_report(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Values outside the three-IQR fences per numeric column, each column judged on its own."""
    return profiling.outlier_report(calls(spark, root), NUMERIC, k)


_FENCES_SQL = f"""
long AS ({_long_sql(NUMERIC)}),
ranked AS (SELECT columna, v, row_number() OVER (PARTITION BY columna ORDER BY v) AS rn,
                  count(*) OVER (PARTITION BY columna) AS n FROM long WHERE v IS NOT NULL),
q AS (SELECT columna, max(v) FILTER (WHERE rn = greatest(ceil(0.25 * n), 1)) AS q1,
             max(v) FILTER (WHERE rn = greatest(ceil(0.75 * n), 1)) AS q3 FROM ranked GROUP BY columna),
f AS (SELECT columna, q1, q3, q1 - 3 * (q3 - q1) AS inferior, q3 + 3 * (q3 - q1) AS superior FROM q)
"""

CAMPAIGN_OUTLIER_REPORT_SQL = f"""
WITH {_FENCES_SQL}
SELECT f.columna, f.q1, f.q3, f.inferior, f.superior,
       CAST(count(*) FILTER (WHERE l.v < f.inferior OR l.v > f.superior) AS BIGINT) AS atipicos,
       CAST(count(*) FILTER (WHERE l.v IS NULL) AS BIGINT) AS nulos,
       CAST(round(CAST(100 * count(*) FILTER (WHERE l.v < f.inferior OR l.v > f.superior) AS DECIMAL(38, 18))
                  / count(*), 2) AS DOUBLE) AS pct
FROM f JOIN long l ON l.columna = f.columna
GROUP BY f.columna, f.q1, f.q3, f.inferior, f.superior
"""


def campaign_box_summary(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot figures for balance, age, duration and campaign, before and after outlier removal."""
    return profiling.box_summary(calls(spark, root), OUTLIER_ORDER, k=3.0, whisker=1.5)


CAMPAIGN_BOX_SUMMARY_SQL = f"""
WITH {_FENCES_SQL.replace(_long_sql(NUMERIC), _long_sql(OUTLIER_ORDER))},
staged AS (SELECT l.columna, 'antes' AS etapa, l.v FROM long l WHERE l.v IS NOT NULL
           UNION ALL
           SELECT l.columna, 'despues', l.v FROM long l JOIN f USING (columna)
           WHERE l.v BETWEEN f.inferior AND f.superior),
qs AS (SELECT columna, etapa, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS mediana,
              quantile_cont(v, 0.75) AS q3 FROM staged GROUP BY columna, etapa)
SELECT qs.columna, qs.etapa, CAST(qs.n AS BIGINT) AS n, qs.q1, qs.mediana, qs.q3,
       min(s.v) FILTER (WHERE s.v >= qs.q1 - 1.5 * (qs.q3 - qs.q1)) AS bigote_inf,
       max(s.v) FILTER (WHERE s.v <= qs.q3 + 1.5 * (qs.q3 - qs.q1)) AS bigote_sup
FROM qs JOIN staged s USING (columna, etapa)
GROUP BY qs.columna, qs.etapa, qs.n, qs.q1, qs.mediana, qs.q3
"""


def campaign_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each pair of numeric columns."""
    return profiling.correlation_pairs(calls(spark, root), NUMERIC)


def _pairs_sql() -> str:
    parts = []
    for i, a in enumerate(NUMERIC):
        for b in NUMERIC[i + 1:]:
            x, y = f'CAST("{a}" AS DOUBLE)', f'CAST("{b}" AS DOUBLE)'
            both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CAST(count(*) FILTER (WHERE {both}) AS BIGINT) AS n, "
                f"CASE WHEN min({x}) FILTER (WHERE {both}) < max({x}) FILTER (WHERE {both}) "
                f"AND min({y}) FILTER (WHERE {both}) < max({y}) FILTER (WHERE {both}) "
                f"THEN greatest(-1.0, least(1.0, corr({x}, {y}))) END AS r FROM campaign_calls")
    return "\nUNION ALL ".join(parts)


CAMPAIGN_CORRELATION_MATRIX_SQL = _pairs_sql()


def campaign_rank_correlations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most positive and ten most negative correlations among numeric columns."""
    return profiling.rank_correlations(profiling.correlation_pairs(calls(spark, root), NUMERIC), NUMERIC, k)


CAMPAIGN_RANK_CORRELATIONS_SQL = (
    "WITH p AS (" + _pairs_sql() + "),\npos AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS c, {i} AS i" for i, c in enumerate(NUMERIC))
    + """),
q AS (SELECT p.*, pa.i AS ia, pb.i AS ib FROM p JOIN pos pa ON pa.c = p.col_a JOIN pos pb ON pb.c = p.col_b
      WHERE r IS NOT NULL)
SELECT * FROM (
  SELECT 'alta' AS extremo, CAST(row_number() OVER (ORDER BY r DESC, ia, ib) AS INTEGER) AS puesto, col_a, col_b, r FROM q
  UNION ALL
  SELECT 'baja', CAST(row_number() OVER (ORDER BY r ASC, ia, ib) AS INTEGER), col_a, col_b, r FROM q)
WHERE puesto <= 10
""")


# --- cleaning ----------------------------------------------------------------------------------------

def impute_unknowns(df: DataFrame) -> DataFrame:
    """'unknown' becomes NULL in every text column, then job, education and contact take their mode."""
    nulled = cleaning.sentinels_to_null(df, ["unknown"])
    return cleaning.impute_mode(nulled, IMPUTED)


def campaign_impute_unknowns(spark: SparkSession, root: str) -> DataFrame:
    """The call table with the sentinel nulled and three columns imputed with their mode."""
    return impute_unknowns(calls(spark, root))


def _mode_sql(col: str) -> str:
    return (f"(SELECT v FROM (SELECT NULLIF(\"{col}\", 'unknown') AS v, count(*) AS c FROM campaign_calls "
            f"WHERE NULLIF(\"{col}\", 'unknown') IS NOT NULL GROUP BY 1 ORDER BY c DESC, v LIMIT 1))")


CAMPAIGN_IMPUTE_UNKNOWNS_SQL = "SELECT " + ", ".join(
    (f"coalesce(NULLIF(\"{f.name}\", 'unknown'), {_mode_sql(f.name)}) AS \"{f.name}\"" if f.name in IMPUTED
     else f"NULLIF(\"{f.name}\", 'unknown') AS \"{f.name}\"" if f.name in TEXT
     else f"\"{f.name}\"")
    for f in CAMPAIGN_CALLS.fields) + " FROM campaign_calls"


def campaign_binary_recode(spark: SparkSession, root: str) -> DataFrame:
    """yes/no columns and the previous outcome as 0/1 integers."""
    df = calls(spark, root)
    return df.select("call_id", *[cleaning.yes_no_of(c).alias(c) for c in ["default", "housing", "loan"]],
                     cleaning.outcome_of("poutcome").alias("poutcome"), cleaning.yes_no_of("y").alias("y"))


CAMPAIGN_BINARY_RECODE_SQL = """
SELECT call_id,
  CAST(CASE "default" WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS "default",
  CAST(CASE housing WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS housing,
  CAST(CASE loan WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS loan,
  CAST(CASE WHEN poutcome = 'success' THEN 1
            WHEN poutcome IN ('failure', 'other', 'unknown', 'null') OR poutcome IS NULL THEN 0 END AS INTEGER) AS poutcome,
  CAST(CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS INTEGER) AS y
FROM campaign_calls
"""


def campaign_job_groups_and_months(spark: SparkSession, root: str) -> DataFrame:
    """Jobs collapsed into working or not, and month names as numbers."""
    df = calls(spark, root)
    return df.select("call_id", cleaning.job_group_of("job").alias("job_v2"),
                     cleaning.month_number_of("month").alias("mes"))


_MONTH_CASE = "CASE month " + " ".join(
    f"WHEN '{m}' THEN {i + 1}" for i, m in enumerate(cleaning.MONTHS)) + " END"

CAMPAIGN_JOB_GROUPS_AND_MONTHS_SQL = f"""
SELECT call_id,
  CASE WHEN job IN ('retired', 'student', 'unemployed') THEN 'No trabaja' ELSE 'Trabaja' END AS job_v2,
  CAST({_MONTH_CASE} AS INTEGER) AS mes
FROM campaign_calls
"""


def campaign_complete_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows without any NULL (or NaN)."""
    return cleaning.drop_incomplete(calls(spark, root))


CAMPAIGN_COMPLETE_ROWS_SQL = "SELECT * FROM campaign_calls WHERE " + " AND ".join(
    f"\"{f.name}\" IS NOT NULL" for f in CAMPAIGN_CALLS.fields)


def campaign_remove_outliers(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Rows surviving three-IQR outlier removal on balance, age, duration and campaign, in order."""
    return cleaning.remove_outliers_sequential(calls(spark, root), OUTLIER_ORDER, k)


def clean_campaign(df: DataFrame, k: float = 3.0) -> DataFrame:
    """The cleaning pipeline for modelling, in order: sentinels to NULL and mode imputation;
    previous outcome as 0/1; sequential outlier removal; job groups and month numbers; complete rows
    only; age bands."""
    step = impute_unknowns(df)
    step = step.withColumn("poutcome", cleaning.outcome_of("poutcome"))
    step = cleaning.remove_outliers_sequential(step, OUTLIER_ORDER, k)
    step = step.withColumns({"job_v2": cleaning.job_group_of("job"),
                             "month": cleaning.month_number_of("month")})
    step = cleaning.drop_incomplete(step)
    return step.withColumn("range_age", bucketize("age", AGE_EDGES, AGE_LABELS))


def prepare_campaign(spark: SparkSession, root: str) -> DataFrame:
    """:func:`clean_campaign` over the Parquet call table."""
    return clean_campaign(calls(spark, root))


def prepare_campaign_job(spark: SparkSession, calls_csv: str, out_path: str, mode: str = "errorifexists") -> DataFrame:
    """Read the calls as semicolon CSV with inferred types, clean them and write Parquet.

    Inferred types are cast to the table's declared ones before cleaning. Returns the written table.
    """
    raw = cast_to(read_csv_inferred(spark, calls_csv, sep=";"), CAMPAIGN_CALLS)
    write_parquet(clean_campaign(raw), out_path, mode)
    return spark.read.parquet(out_path)


def campaign_class_balance_stages(spark: SparkSession, root: str) -> DataFrame:
    """Label counts and shares before ('original') and after ('limpio') cleaning."""
    raw = calls(spark, root)
    staged = (raw.select(F.lit("original").alias("etapa"), "y")
              .unionByName(clean_campaign(raw).select(F.lit("limpio").alias("etapa"), "y")))
    return profiling.class_balance(staged, "y", by=["etapa"])


# --- encoding ----------------------------------------------------------------------------------------

def campaign_category_index(spark: SparkSession, root: str) -> DataFrame:
    """Frequency index of every level of the text columns (0 = most frequent, ties alphabetical)."""
    return features.category_index(calls(spark, root), TEXT)


CAMPAIGN_CATEGORY_INDEX_SQL = f"""
WITH c AS (SELECT columna, v AS valor, count(*) AS cantidad FROM ({_long_sql(TEXT, 'VARCHAR')})
           WHERE v IS NOT NULL GROUP BY columna, v)
SELECT columna, valor, cantidad,
       CAST(row_number() OVER (PARTITION BY columna ORDER BY cantidad DESC, valor) - 1 AS INTEGER) AS indice
FROM c
"""


def campaign_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Per call and category column, the indicator array of its frequency index, last level dropped."""
    return features.one_hot_long(calls(spark, root), ONE_HOT, "call_id")


def campaign_dummy_columns(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 column per level of the cleaned table's text columns, in frequency order, sources kept."""
    clean = clean_campaign(calls(spark, root))
    cols = ["job", "marital", "education", "default", "housing", "loan", "contact", "y", "job_v2", "range_age"]
    return features.dummy_columns(clean, cols)


def campaign_dummies_drop_first(spark: SparkSession, root: str) -> DataFrame:
    """Indicators in sorted level order without the first level, replacing the cleaned table's text
    columns; the outcome becomes ``y_yes``. All columns are numeric, ready for correlation."""
    clean = clean_campaign(calls(spark, root))
    cols = ["job", "marital", "education", "default", "housing", "loan", "contact", "y", "job_v2", "range_age"]
    return features.dummy_columns_drop_first(clean, cols)


def campaign_train_test_split(spark: SparkSession, root: str, train_share: float = 0.7,
                              seed: int = 42) -> DataFrame:
    """Each call marked 'train' or 'test' by a seeded hash of its id."""
    df = calls(spark, root)
    return df.select("call_id", features.split_label_of("call_id", train_share, seed).alias("conjunto"))


def campaign_pca(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Raw numeric columns projected on the top three principal axes of their sample covariance."""
    df = cleaning.drop_incomplete(calls(spark, root), NUMERIC)
    axes = features.fit_pca(df, NUMERIC, k)
    names = [f"pc{i + 1}" for i in range(k)]
    return features.pca_project(df.select("call_id", *NUMERIC), NUMERIC, axes, names).select("call_id", *names)


def _sequential_fences_sql(source: str, cols: list[str], k: float = 3.0) -> tuple[str, str]:
    """CTEs removing each column's k·IQR outliers in turn; returns (ctes, name of the last step)."""
    ctes, prev = [], source
    for i, c in enumerate(cols):
        q = f"q{i}"
        ctes.append(
            f"{q} AS (SELECT max(v) FILTER (WHERE rn = greatest(ceil(0.25 * n), 1)) AS q1, "
            f"max(v) FILTER (WHERE rn = greatest(ceil(0.75 * n), 1)) AS q3 FROM ("
            f"SELECT CAST(\"{c}\" AS DOUBLE) AS v, row_number() OVER (ORDER BY \"{c}\") AS rn, count(*) OVER () AS n "
            f"FROM {prev} WHERE \"{c}\" IS NOT NULL))")
        ctes.append(f"s{i} AS (SELECT {prev}.* FROM {prev}, {q} "
                    f"WHERE CAST(\"{c}\" AS DOUBLE) BETWEEN q1 - {k} * (q3 - q1) AND q3 + {k} * (q3 - q1))")
        prev = f"s{i}"
    return ",\n".join(ctes), prev


_RAW_COLS = [f.name for f in CAMPAIGN_CALLS.fields]
_REMOVE_CTES, _REMOVE_LAST = _sequential_fences_sql("campaign_calls", OUTLIER_ORDER)

CAMPAIGN_REMOVE_OUTLIERS_SQL = f"WITH {_REMOVE_CTES}\nSELECT * FROM {_REMOVE_LAST}"

_CLEAN_SELECT = ", ".join(
    (f"coalesce(NULLIF(\"{c}\", 'unknown'), {_mode_sql(c)}) AS \"{c}\"" if c in IMPUTED
     else "CAST(CASE WHEN poutcome = 'success' THEN 1 WHEN poutcome IN ('failure', 'other', 'unknown', 'null') "
          "OR poutcome IS NULL THEN 0 END AS INTEGER) AS poutcome" if c == "poutcome"
     else f"NULLIF(\"{c}\", 'unknown') AS \"{c}\"" if c in TEXT
     else f"\"{c}\"")
    for c in _RAW_COLS)
_PREP_CTES, _PREP_LAST = _sequential_fences_sql("imputed", OUTLIER_ORDER)
_FINAL_COLS = [c if c != "month" else f"CAST({_MONTH_CASE} AS INTEGER) AS month" for c in _RAW_COLS]

PREPARE_CAMPAIGN_SQL = f"""
WITH imputed AS (SELECT {_CLEAN_SELECT} FROM campaign_calls),
{_PREP_CTES},
mapped AS (SELECT {", ".join(f'"{c}"' if not c.startswith("CAST") else c for c in _FINAL_COLS)},
                  CASE WHEN job IN ('retired', 'student', 'unemployed') THEN 'No trabaja' ELSE 'Trabaja' END AS job_v2
           FROM {_PREP_LAST})
SELECT *, CASE WHEN age <= 18 THEN '[18 <]' WHEN age <= 30 THEN '[19-30]' WHEN age <= 45 THEN '[31-45]'
               WHEN age <= 60 THEN '[46-60]' ELSE '[60 >]' END AS range_age
FROM mapped WHERE {" AND ".join(f'"{c}" IS NOT NULL' for c in _RAW_COLS)}
"""

CAMPAIGN_CLASS_BALANCE_STAGES_SQL = f"""
WITH staged AS (SELECT 'original' AS etapa, y FROM campaign_calls
                UNION ALL SELECT 'limpio' AS etapa, y FROM ({PREPARE_CAMPAIGN_SQL}))
SELECT etapa, y, count(*) AS cantidad,
       CAST(round(CAST(100 * count(*) AS DECIMAL(38, 18)) / sum(count(*)) OVER (PARTITION BY etapa), 2) AS DOUBLE) AS share
FROM staged GROUP BY etapa, y
"""

CAMPAIGN_ONE_HOT_SQL = f"""
WITH idx AS (SELECT columna, valor, row_number() OVER (PARTITION BY columna ORDER BY cnt DESC, valor) - 1 AS indice
             FROM (SELECT columna, v AS valor, count(*) AS cnt FROM ({_long_sql(ONE_HOT, 'VARCHAR')})
                   WHERE v IS NOT NULL GROUP BY columna, v)),
levels AS (SELECT columna, count(*) AS l FROM idx GROUP BY columna),
rows AS ({" UNION ALL ".join(f"SELECT call_id, '{c}' AS columna, \"{c}\" AS v FROM campaign_calls" for c in ONE_HOT)})
SELECT r.call_id, r.columna,
       list_transform(range(levels.l - 1), lambda i: CASE WHEN idx.indice = i THEN 1.0 ELSE 0.0 END) AS indicador
FROM rows r JOIN levels USING (columna) LEFT JOIN idx ON idx.columna = r.columna AND idx.valor = r.v
"""


SEGMENT_TRAITS = ["job_v2", "marital", "education", "range_age"]


def campaign_conversion_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Share of calls that end in a deposit for every client segment, with subtotals at every level
    (a trait outside the level is NULL)."""
    return (prepare_campaign(spark, root).groupBy(*SEGMENT_TRAITS, "y").agg(F.count(F.lit(1)).alias("n"))
            .cube(*SEGMENT_TRAITS)
            .agg(F.sum("n").alias("llamadas"), F.sum(F.when(F.col("y") == "yes", F.col("n")).otherwise(0)).alias("contratos"))
            .withColumn("tasa", F.col("contratos") / F.col("llamadas")))


CAMPAIGN_CONVERSION_BY_SEGMENT_SQL = f"""
SELECT {", ".join(SEGMENT_TRAITS)}, count(*) AS llamadas, count(*) FILTER (y = 'yes') AS contratos,
       count(*) FILTER (y = 'yes') / count(*) AS tasa
FROM ({PREPARE_CAMPAIGN_SQL}) GROUP BY CUBE ({", ".join(SEGMENT_TRAITS)})
"""
