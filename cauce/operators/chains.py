"""Chains in a table whose rows name another row as their parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.operators.layout import materialize


def trace_origins(df: DataFrame, key: str, parent: str) -> DataFrame:
    """(key, origin, generation) for every row: where its chain of parents begins, and how many steps away.

    A row without a parent in the table is an origin of generation 0. Rows on a cycle, and those whose
    chain leads into one, have neither origin nor generation. ``key`` must be unique and not NULL.

    Pointer doubling: every open row knows a row some steps up its chain, and takes over how far that one
    has come. The known distance doubles with each join, so a chain of n rows takes log2(n) of them, and
    only open rows take part. As long as any open row leads to an origin, the next ones reach it each
    time; once no further row does, the rest are cycles.
    """
    rows = df.select(F.col(key).alias("id"), F.col(parent).alias("up"))
    known = rows.select(F.col("id").alias("up"), F.lit(True).alias("found"))
    state = materialize(
        rows.join(known, "up", "left")
        .select("id", F.when(F.col("found"), F.col("up")).otherwise(F.col("id")).alias("at"),
                F.when(F.col("found"), 1).otherwise(0).cast("long").alias("steps"), F.col("found").isNull().alias("ended")))
    settled = [state.where("ended")]
    reached = settled[0]
    waiting, left = state.where("NOT ended"), None
    while (count := waiting.count()) and count != left:
        left = count
        # The rows reached in earlier rounds answer for their whole part of the chain.
        above = reached.unionByName(waiting).select(
            F.col("id").alias("at"), F.col("at").alias("next"), F.col("steps").alias("more"), "ended")
        moved = materialize(waiting.drop("ended").join(above, "at").select(
            "id", F.col("next").alias("at"), (F.col("steps") + F.col("more")).alias("steps"), "ended"))
        settled.append(moved.where("ended"))
        reached = reached.unionByName(settled[-1])
        waiting = moved.where("NOT ended")
    lost = waiting.select("id", F.lit(None).cast(df.schema[key].dataType).alias("at"), F.lit(None).cast("long").alias("steps"))
    return reached.select("id", "at", "steps").unionByName(lost).toDF(key, "origin", "generation")


def chain_figures(df: DataFrame, key: str, parent: str) -> DataFrame:
    """:func:`trace_origins` with ``children`` (rows naming this one as parent) and ``chain_size`` (rows
    of the same origin, itself included; NULL without an origin).

    Both are partial aggregates joined back, so one origin with a third of all rows is split like any
    other skewed key of a join.
    """
    traced = materialize(trace_origins(df, key, parent))
    children = df.where(F.col(parent).isNotNull()).groupBy(F.col(parent).alias(key)).agg(F.count(F.lit(1)).alias("children"))
    sizes = traced.where("origin IS NOT NULL").groupBy("origin").agg(F.count(F.lit(1)).alias("chain_size"))
    return (traced.join(children, key, "left").join(sizes, "origin", "left")
            .select(key, "origin", "generation", F.coalesce("children", F.lit(0)).alias("children"), "chain_size"))
