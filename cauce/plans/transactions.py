"""Flat-transaction jobs: global amount statistics, top amounts with ties, exact duplicates,
per-person amount lists and partition resizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cauce.functions import columns as fc
from cauce.operators.layout import resize_partitions
from cauce.operators.profiling import global_aggregates
from cauce.operators.relational import distinct_with_copies, top_with_ties
from cauce.sources.files import read_table

def flat(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "txn_flat")


def amount_global_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, non-null amounts, and their mean, sum, minimum and maximum over the whole table."""
    return global_aggregates(flat(spark, root), "monto")


AMOUNT_GLOBAL_STATS_SQL = """
SELECT count(*) AS filas, count(monto) AS n, avg(monto) AS media, sum(monto) AS suma, min(monto) AS minimo,
       max(monto) AS maximo FROM txn_flat
"""


def top_transactions(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """Rows with the ``k`` largest amounts, ties at the boundary included, ranked."""
    return top_with_ties(flat(spark, root), "monto", k)


TOP_TRANSACTIONS_SQL = """
SELECT * FROM (SELECT id_persona, id_empresa, monto, fecha, rank() OVER (ORDER BY monto DESC) AS rank
               FROM txn_flat WHERE monto IS NOT NULL) WHERE rank <= 100
"""


def distinct_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct row once, with how many input rows equal it."""
    return distinct_with_copies(flat(spark, root))


DISTINCT_TRANSACTIONS_SQL = """
SELECT id_persona, id_empresa, monto, fecha, count(*) AS copias FROM txn_flat GROUP BY ALL
"""


def amount_stats(df: DataFrame, key: str, value: str, threshold: float = 1_000.0) -> DataFrame:
    """Per ``key``: number of non-null ``value``s, their sum (0 without any), mean (NULL without any),
    how many exceed ``threshold``, and the sum of the doubled values.

    One partial aggregate: a key that holds a third of the rows still sends one row per task.
    """
    amount = F.col(value)
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(amount).cast("int").alias("n_montos"), F.coalesce(F.sum(amount), F.lit(0.0)).alias("suma"),
        F.avg(amount).alias("media"), F.count_if(amount > threshold).cast("int").alias("n_mayor_1000"),
        F.coalesce(F.sum(amount * 2), F.lit(0.0)).alias("suma_doble"))


def person_amount_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per person id: number of amounts, sum, mean, count above 1,000 and doubled sum."""
    return amount_stats(flat(spark, root), "id_persona", "monto")


PERSON_AMOUNT_LISTS_SQL = """
SELECT id_persona, CAST(count(monto) AS INTEGER) AS n_montos, coalesce(sum(monto), 0.0) AS suma, avg(monto) AS media,
       CAST(count(*) FILTER (WHERE monto > 1000) AS INTEGER) AS n_mayor_1000, coalesce(sum(monto * 2), 0.0) AS suma_doble
FROM txn_flat WHERE id_persona IS NOT NULL GROUP BY id_persona
"""


def resize_transaction_partitions(spark: SparkSession, root: str, rows_per_partition: int = 100_000) -> DataFrame:
    """The flat transactions in max(1, ceil(rows / 100,000)) partitions, rows unchanged."""
    return resize_partitions(flat(spark, root), rows_per_partition)


RESIZE_TRANSACTION_PARTITIONS_SQL = "SELECT * FROM txn_flat"


def feed_late_arrivals(spark: SparkSession, root: str, dias: int = 90) -> DataFrame:
    """Deliveries dated more than ``dias`` days before a date that had arrived earlier.

    The latest date so far is carried from day to day of arrival, then from file to file within a
    day, so no window holds more than one day's files or one row per day.
    """
    rows = read_table(spark, root, "feed_deliveries").withColumn("fecha_dia", fc.iso_date_of("fecha")).where("fecha_dia IS NOT NULL")
    files = rows.groupBy("arrived_s").agg(F.max("fecha_dia").alias("latest")).withColumn("day", F.floor(F.col("arrived_s") / 86_400))
    days = files.groupBy("day").agg(F.max("latest").alias("latest"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("day", F.max("latest").over(earlier).alias("days_before"))
    same_day = Window.partitionBy("day").orderBy("arrived_s").rowsBetween(Window.unboundedPreceding, -1)
    seen = files.withColumn("files_before", F.max("latest").over(same_day)).join(before, "day").select(
        "arrived_s", F.greatest("days_before", "files_before").alias("ultima_fecha"))
    return (rows.join(seen, "arrived_s").withColumn("dias_atraso", F.datediff("ultima_fecha", "fecha_dia")).where(F.col("dias_atraso") > dias)
            .select("delivery_id", "arrived_s", "id_empresa", "id_persona", "monto", "fecha_dia", "ultima_fecha", "dias_atraso"))


FEED_LATE_ARRIVALS_SQL = """
WITH d AS (SELECT *, CASE WHEN regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN try_strptime(fecha, '%Y-%m-%d')::DATE END AS fecha_dia FROM feed_deliveries),
s AS (SELECT *, max(fecha_dia) OVER (ORDER BY arrived_s RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ultima_fecha
      FROM d WHERE fecha_dia IS NOT NULL)
SELECT delivery_id, arrived_s, id_empresa, id_persona, monto, fecha_dia, ultima_fecha, (ultima_fecha - fecha_dia)::INT AS dias_atraso
FROM s WHERE ultima_fecha - fecha_dia > 90
"""
