"""Exact order statistics without a global sort in one task.

Exact quantiles, outlier fences, ROC points and the Kolmogorov–Smirnov distance all need, for each
distinct value, how many values lie at or below it. The approach here:

1. pre-aggregate to ``(key, value, count)`` (map-side partial aggregation, so a value held by a
   third of the rows is one row after the first stage);
2. sort those rows into ranges, one per partition, with Spark's range partitioning;
3. total each range (a few rows per partition), turn those totals into offsets with a small window,
   and add a running sum inside each range.

Quantiles need the running sum only in the ranges that hold a wanted rank. No task ever sees all
values of a key that has many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce.operators.layout import materialize


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key column."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


def percent(part: Column, whole: Column, decimals: int) -> Column:
    """100 · part / whole rounded half up to ``decimals``, computed in decimal arithmetic.

    Doubles cannot hold most halves exactly, so the division is done on decimals and only the
    rounded result becomes a double. NULL when ``whole`` is 0.
    """
    num = (part.cast("decimal(20,0)") * F.lit(100)).cast("decimal(22,0)")
    den = whole.cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), decimals).cast("double")


def long_values(df: DataFrame, cols: list[str], key: str = "columna", value: str = "valor",
                value_type: str = "double") -> DataFrame:
    """Unpivot ``cols`` into rows of ``(key, value)``, values cast to ``value_type``."""
    cast = df.select(*[F.col(f"`{c}`").cast(value_type).alias(c) for c in cols])
    return cast.unpivot([], cols, key, value)


def value_counts(df: DataFrame, cols: list[str], key: str = "columna", value: str = "valor",
                 value_type: str = "double", count: str = "cnt") -> DataFrame:
    """``(key, value, count)`` for every column and value, NULL being a value."""
    return (long_values(df, cols, key, value, value_type)
            .groupBy(key, value).agg(F.count(F.lit(1)).alias(count)))


def value_ranges(counts: DataFrame, keys: list[str], value: str, measures: list[str],
                 ranges: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Sort ``counts`` into ranges of (keys, value), one per partition, and sum what lies before each.

    Returns the written rows with ``__range``, and per keys and range each measure's total ``__t_<m>`` and
    the total ``__o_<m>`` of the ranges before. Rows with a NULL value are kept, but count in neither. A key
    with many values takes several ranges, and a range may hold several keys.
    """
    by = [F.col(c) for c in [*keys, value]]
    dealt = counts.repartitionByRange(ranges, *by) if ranges else counts.repartitionByRange(*by)
    # Written, so that every use sees the same ranges.
    rows = materialize(dealt.withColumn("__range", F.spark_partition_id()))
    totals = rows.where(F.col(value).isNotNull()).groupBy(*keys, "__range").agg(*[F.sum(m).alias(f"__t_{m}") for m in measures])
    before = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    return rows, totals.withColumns({f"__o_{m}": F.coalesce(F.sum(f"__t_{m}").over(before), F.lit(0)) for m in measures})


def _totals_inside(rows: DataFrame, offsets: DataFrame, keys: list[str], value: str, measures: list[str]) -> DataFrame:
    """``cum_<m>`` for the rows of the ranges in ``offsets``."""
    inside = (Window.partitionBy(*keys, "__range").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = offsets.select(*keys, "__range", *[f"__o_{m}" for m in measures])
    joined = join_null_safe(rows.where(F.col(value).isNotNull()), before, [*keys, "__range"])
    return joined.select(
        *[c for c in rows.columns if c != "__range"],
        *[(F.col(f"__o_{m}") + F.sum(m).over(inside)).alias(f"cum_{m}") for m in measures])


def running_totals(counts: DataFrame, keys: list[str], value: str, measures: list[str],
                   ranges: int | None = None) -> DataFrame:
    """Add ``cum_<m>``: the sum of measure ``m`` over rows of the same keys with value <= this one.

    ``counts`` must hold one row per distinct (keys, value); rows with a NULL value are dropped. No window
    sees more than one range of a key, and ``ranges`` is their number (default: Spark's own choice).
    """
    return _totals_inside(*value_ranges(counts, keys, value, measures, ranges), keys, value, measures)


def _targets(totals: DataFrame, keys: list[str], n_col: str, probs: list[float], method: str) -> DataFrame:
    """One row per key, probability and needed rank (1-based), with the interpolation weight."""
    t = totals.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
    n = F.col(n_col)
    if method == "lower":
        # Smallest v with at least ceil(p·n) values <= v.
        rank = F.greatest(F.ceil(F.col("p") * n), F.lit(1)).cast("long")
        return t.select(*keys, "p", n_col, F.lit(0).alias("slot"), rank.alias("rank"),
                        F.lit(0.0).alias("frac"))
    if method == "linear":
        # Position p·(n − 1) between the sorted values, 0-based.
        pos = F.col("p") * (n - F.lit(1))
        lo = F.floor(pos).cast("long")
        t = t.withColumn("__pos", pos).withColumn("__lo", lo)
        first = t.select(*keys, "p", n_col, F.lit(0).alias("slot"), (F.col("__lo") + 1).alias("rank"),
                         (F.col("__pos") - F.col("__lo")).alias("frac"))
        second = t.select(*keys, "p", n_col, F.lit(1).alias("slot"),
                          F.least(F.col("__lo") + 2, n).alias("rank"),
                          (F.col("__pos") - F.col("__lo")).alias("frac"))
        return first.unionByName(second)
    raise ValueError(f"unknown quantile method {method!r}")


def exact_quantiles(counts: DataFrame, keys: list[str], value: str, count: str, probs: list[float],
                    method: str = "linear", cum: DataFrame | None = None) -> DataFrame:
    """Exact quantiles per key from a ``(keys, value, count)`` table.

    ``method="lower"``: the smallest value with at least ceil(p·n) values at or below it (SQL
    ``percentile_disc``). ``method="linear"``: linear interpolation between the sorted values at
    0-based position p·(n − 1) (SQL ``percentile_cont``). Returns ``(keys, p, n, q)``; q is NULL when
    a key has no non-null value. Pass ``cum`` to reuse a :func:`running_totals` result.
    """
    if not keys:
        keyed = counts.withColumn("__k", F.lit(0))
        cum = cum.withColumn("__k", F.lit(0)) if cum is not None else None
        return exact_quantiles(keyed, ["__k"], value, count, probs, method, cum).drop("__k")
    offsets = None
    if cum is None:
        counts, offsets = value_ranges(counts, keys, value, [count])
    totals = (counts.groupBy(*keys)
              .agg(F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col(count))), F.lit(0)).alias("n")))
    targets = _targets(totals.where(F.col("n") > 0), keys, "n", probs, method)
    if offsets is not None:
        # Only the ranges that hold a wanted rank are summed value by value.
        before, held = F.col(f"__o_{count}"), F.col(f"__t_{count}")
        near = (join_null_safe(offsets, targets.select(*keys, "rank"), keys)
                .where((F.col("rank") > before) & (F.col("rank") <= before + held)).select(*offsets.columns).distinct())
        cum = _totals_inside(counts, near, keys, value, [count])
    cum_r = cum.select(*[F.col(k).alias(f"__c_{k}") for k in keys], F.col(value).alias("__v"),
                       F.col(count).alias("__cnt"), F.col(f"cum_{count}").alias("__cum"))
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__c_{k}"))
        cond = term if cond is None else cond & term
    cond = cond & (F.col("__cum") >= F.col("rank")) & (F.col("__cum") - F.col("__cnt") < F.col("rank"))
    picked = targets.join(cum_r, cond, "inner")
    q = (picked.groupBy(*keys, "p", "n")
         .agg(F.min(F.when(F.col("slot") == 0, F.col("__v"))).alias("__v0"),
              F.min(F.when(F.col("slot") == 1, F.col("__v"))).alias("__v1"),
              F.first("frac").alias("__frac")))
    if method == "linear":
        q = q.withColumn("q", F.when(F.col("__frac") == 0, F.col("__v0")).otherwise(
            F.col("__v0") + F.col("__frac") * (F.col("__v1") - F.col("__v0"))))
    else:
        q = q.withColumn("q", F.col("__v0"))
    q = q.select(*keys, "p", "n", "q")
    empty = (totals.where(F.col("n") == 0)
             .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
             .select(*keys, "p", "n", F.lit(None).cast("double").alias("q")))
    return q.unionByName(empty)


def quantiles_wide(counts: DataFrame, keys: list[str], value: str, count: str,
                   named_probs: dict[str, float], method: str, cum: DataFrame | None = None) -> DataFrame:
    """As :func:`exact_quantiles`, with one column per named probability instead of one row."""
    long = exact_quantiles(counts, keys, value, count, list(named_probs.values()), method, cum)
    aggs = [F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(name) for name, p in named_probs.items()]
    return long.groupBy(*keys).agg(F.max("n").alias("n"), *aggs)
