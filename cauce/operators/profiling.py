"""Table profiles: shape, summaries, frequencies, NULLs, dispersion, quantiles, outliers,
normality and correlation. Each returns a small long-form table (one row per column or pair).

Statistics over several columns share one scan: wide aggregates are computed in a single ``agg``
and value counts in a single unpivot-and-group, whatever the number of columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.operators.layout import materialize
from cauce.operators.stats import (
    exact_quantiles,
    join_null_safe,
    percent,
    quantiles_wide,
    running_totals,
    value_counts,
)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("filas")).withColumn("columnas", F.lit(len(df.columns)))


def global_aggregates(df: DataFrame, col: str) -> DataFrame:
    """One row: rows, non-null count, mean, sum, minimum and maximum of ``col``."""
    c = F.col(col)
    return df.agg(F.count(F.lit(1)).alias("filas"), F.count(c).alias("n"), F.avg(c).alias("media"),
                  F.sum(c).alias("suma"), F.min(c).alias("minimo"), F.max(c).alias("maximo"))


def _wide_to_long(row_df: DataFrame, cols: list[str], stats: list[str], key: str = "columna") -> DataFrame:
    """Turn a one-row table with columns ``{col}__{stat}`` into one row per column."""
    structs = [F.struct(F.lit(c).alias(key), *[F.col(f"`{c}__{s}`").alias(s) for s in stats]) for c in cols]
    return row_df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def describe_numeric(df: DataFrame, cols: list[str], approximate: bool = False, rel_error: float = 0.001) -> DataFrame:
    """Per column: n, mean, sample deviation, minimum, interpolated quartiles and maximum.

    Exact quartiles come from a value-count table with running counts. With ``approximate`` the
    quartiles come from a mergeable sketch (data values within ``rel_error``·n in rank) computed in
    the same single aggregate as the moments: one pass over the data for very large inputs.
    """
    aggs = []
    for c in cols:
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__media"),
                 F.stddev_samp(x).alias(f"{c}__desv"), F.min(x).alias(f"{c}__minimo"),
                 F.max(x).alias(f"{c}__maximo")]
        if approximate:
            qs = F.percentile_approx(x, [0.25, 0.5, 0.75], max(100, int(math.ceil(10.0 / rel_error))))
            aggs += [qs[i].alias(f"{c}__{name}") for i, name in enumerate(["q1", "mediana", "q3"])]
    if approximate:
        out = _wide_to_long(df.agg(*aggs), cols, ["n", "media", "desv", "minimo", "q1", "mediana", "q3", "maximo"])
        return out.select("columna", "n", "media", "desv", "minimo", "q1", "mediana", "q3", "maximo")
    moments = _wide_to_long(df.agg(*aggs), cols, ["n", "media", "desv", "minimo", "maximo"])
    counts = value_counts(df, cols)
    quart = quantiles_wide(counts, ["columna"], "valor", "cnt",
                           {"q1": 0.25, "mediana": 0.5, "q3": 0.75}, "linear").drop("n")
    out = join_null_safe(moments, quart, ["columna"], "left")
    return out.select("columna", "n", "media", "desv", "minimo", "q1", "mediana", "q3", "maximo")


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: non-null count, distinct non-null values, mode (ties to the smallest) and its count."""
    counts = value_counts(df, cols, value_type="string")
    nn = F.col("valor").isNotNull()
    best = F.min(F.when(nn, F.struct((-F.col("cnt")).alias("neg"), F.col("valor").alias("v"))))
    out = counts.groupBy("columna").agg(
        F.coalesce(F.sum(F.when(nn, F.col("cnt"))), F.lit(0)).cast("long").alias("n"),
        F.count(F.when(nn, F.lit(1))).cast("long").alias("distintos"),
        best.alias("__best"))
    return out.select("columna", "n", "distintos", F.col("__best.v").alias("moda"),
                      F.coalesce(-F.col("__best.neg"), F.lit(0)).cast("long").alias("n_moda"))


def value_frequencies(df: DataFrame, text_cols: list[str], numeric_cols: list[str], top: int = 5,
                      decimals: int = 2) -> DataFrame:
    """Rows and percent per value; every value of text columns, the ``top`` values of numeric ones.

    Numeric values are ranked by count descending, then value ascending with NULL last, and shown as
    plain integers. The per-column top-k is a ``row_number`` filter, which Spark pre-limits on the
    map side, so no task ranks all distinct values of a column.
    """
    frames = []
    if text_cols:
        frames.append(value_counts(df, text_cols, value_type="string"))
    if numeric_cols:
        num = value_counts(df, numeric_cols, value_type="long")
        order = Window.partitionBy("columna").orderBy(F.col("cnt").desc(), F.col("valor").asc_nulls_last())
        num = (num.withColumn("__rn", F.row_number().over(order)).where(F.col("__rn") <= top)
               .select("columna", F.col("valor").cast("string").alias("valor"), "cnt"))
        frames.append(num)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    rows = df.agg(F.count(F.lit(1)).alias("__rows")).first()["__rows"]
    return out.select("columna", "valor", F.col("cnt").alias("cantidad"),
                      percent(F.col("cnt"), F.lit(rows), decimals).alias("porcentaje"))


def class_balance(df: DataFrame, label: str, by: list[str] | None = None, decimals: int = 2) -> DataFrame:
    """Rows and share per label value (NULL being a value), optionally within groups ``by``."""
    by = by or []
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("cantidad"))
    # The window runs over the grouped counts (labels × groups), never over raw rows.
    whole = F.sum("cantidad").over(Window.partitionBy(*by))
    return counts.select(*by, F.col(label).cast("string").alias(label), "cantidad",
                         percent(F.col("cantidad"), whole, decimals).alias("share"))


def dominant_columns(df: DataFrame, cols: list[str], threshold: float = 0.8) -> DataFrame:
    """Per column: its most frequent value as text (NULL a value, ties to the smallest text, NULL
    last), that value's share of all rows, and whether the share reaches ``threshold``."""
    counts = value_counts(df, cols, value_type="string")
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("valor").isNull().alias("isnull"),
                          F.col("valor").alias("v")))
    out = counts.groupBy("columna").agg(best.alias("__b"), F.sum("cnt").alias("__rows"))
    share = (-F.col("__b.neg")) / F.col("__rows")
    return out.select("columna", F.col("__b.v").alias("valor"), share.alias("cuota"),
                      (share >= F.lit(threshold)).alias("dominante"))


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: rows, distinct rows (NULL equal to NULL) and their difference."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    out = groups.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("filas"),
                     F.count(F.lit(1)).cast("long").alias("distintas"))
    return out.withColumn("duplicados", F.col("filas") - F.col("distintas"))


def dispersion(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: mean, minimum, maximum, sample variance, deviation and deviation / mean."""
    aggs = []
    for c in cols:
        x = F.col(f"`{c}`").cast("double")
        aggs += [F.avg(x).alias(f"{c}__media"), F.min(x).alias(f"{c}__minimo"),
                 F.max(x).alias(f"{c}__maximo"), F.var_samp(x).alias(f"{c}__varianza"),
                 F.stddev_samp(x).alias(f"{c}__desv")]
    out = _wide_to_long(df.agg(*aggs), cols, ["media", "minimo", "maximo", "varianza", "desv"])
    cv = F.when(F.col("media") != 0, F.try_divide(F.col("desv"), F.col("media")))
    return out.withColumn("cv", cv)


def null_profile(df: DataFrame, decimals: int = 4) -> DataFrame:
    """Per column: NULL rows, their percent of all rows, and whether there is any."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"{c}__nulos") for c in cols]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("columna"), F.col(f"`{c}__nulos`").alias("nulos")) for c in cols]
    out = wide.select("__rows", F.explode(F.array(*structs)).alias("r")).select("__rows", "r.*")
    return out.select("columna", "nulos", percent(F.col("nulos"), F.col("__rows"), decimals).alias("pct"),
                      (F.col("nulos") > 0).alias("con_nulos"))


def quantiles_approx(df: DataFrame, cols: list[str], probs: list[float], rel_error: float = 0.01) -> DataFrame:
    """Per column and probability, a data value whose rank is within ``rel_error``·n of p·n.

    One sketch per column in one aggregate; the sketch is mergeable, so it runs as a partial
    aggregate with bounded memory. Accuracy is set ten times finer than asked.
    """
    accuracy = max(100, int(math.ceil(10.0 / rel_error)))
    aggs = [F.percentile_approx(F.col(f"`{c}`").cast("double"), probs, accuracy).alias(c) for c in cols]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("columna"), F.lit(float(p)).alias("p"),
                        F.element_at(F.col(f"`{c}`"), i + 1).alias("valor"))
               for c in cols for i, p in enumerate(probs)]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def quantiles(df: DataFrame, cols: list[str], probs: list[float], rel_error: float = 0.01) -> DataFrame:
    """Per column and probability, a quantile that is an actual data value: exact (the smallest
    value with at least ceil(p·n) values at or below it) when ``rel_error`` is 0, otherwise from a
    mergeable sketch whose rank error is within ``rel_error``·n."""
    if rel_error == 0:
        exact = exact_quantile_table(df, cols, probs, "lower")
        return exact.select("columna", "p", F.col("q").alias("valor"))
    return quantiles_approx(df, cols, probs, rel_error)


def iqr_fences(counts: DataFrame, k: float = 3.0) -> dict[str, dict[str, float | None]]:
    """Per column of a value-count table: exact lower quartiles (the smallest v with at least
    ceil(p·n) values <= v), and the fences q1 − k·IQR and q3 + k·IQR.

    The result has one entry per column, so it is collected: later steps apply the fences as
    literals instead of re-running the quantile plan in every branch that needs them.
    """
    q = quantiles_wide(counts, ["columna"], "valor", "cnt", {"q1": 0.25, "q3": 0.75}, "lower").collect()
    out = {}
    for r in q:
        q1, q3 = r["q1"], r["q3"]
        ok = q1 is not None and q3 is not None
        out[r["columna"]] = {"q1": q1, "q3": q3, "inferior": q1 - k * (q3 - q1) if ok else None,
                             "superior": q3 + k * (q3 - q1) if ok else None}
    return out


def _per_column(values: dict[str, dict], field: str) -> Column:
    """The value of ``field`` for the row's ``columna``, from a small driver-side table."""
    pairs = []
    for col, entry in values.items():
        pairs += [F.lit(col), F.lit(entry[field]).cast("double")]
    if not pairs:
        return F.lit(None).cast("double")
    return F.create_map(*pairs)[F.col("columna")]


def outlier_report(df: DataFrame, cols: list[str], k: float = 3.0, decimals: int = 2) -> DataFrame:
    """Per column: quartiles, fences, values outside them, NULLs, and outliers as percent of rows.

    Everything is read from one value-count table, so the data is scanned once for all columns.
    """
    counts = materialize(value_counts(df, cols))
    fences = iqr_fences(counts, k)
    lo, hi = _per_column(fences, "inferior"), _per_column(fences, "superior")
    v = F.col("valor")
    outside = v.isNotNull() & ((v < lo) | (v > hi))
    agg = counts.groupBy("columna").agg(
        F.coalesce(F.sum(F.when(outside, F.col("cnt"))), F.lit(0)).cast("long").alias("atipicos"),
        F.coalesce(F.sum(F.when(v.isNull(), F.col("cnt"))), F.lit(0)).cast("long").alias("nulos"),
        F.sum("cnt").alias("__rows"))
    return agg.select("columna", _per_column(fences, "q1").alias("q1"), _per_column(fences, "q3").alias("q3"),
                      lo.alias("inferior"), hi.alias("superior"), "atipicos", "nulos",
                      percent(F.col("atipicos"), F.col("__rows"), decimals).alias("pct"))


def box_summary(df: DataFrame, cols: list[str], k: float = 3.0, whisker: float = 1.5) -> DataFrame:
    """Box-plot figures per column, before and after removing that column's k·IQR outliers.

    'antes' uses every non-null value; 'despues' keeps values within the exact lower-quartile fences.
    In each stage the quartiles interpolate linearly, and the whiskers are the most extreme values
    within ``whisker``·IQR of them. Fences and quartiles are a few numbers per column and stage;
    they come back to the driver between the passes over the value-count table.
    """
    counts = materialize(value_counts(df, cols)).where(F.col("valor").isNotNull())
    fences = iqr_fences(counts, k)
    before = counts.withColumn("etapa", F.lit("antes"))
    after = (counts.where(F.col("valor").between(_per_column(fences, "inferior"), _per_column(fences, "superior")))
             .withColumn("etapa", F.lit("despues")))
    staged = before.unionByName(after)
    keys = ["columna", "etapa"]
    q = quantiles_wide(staged, keys, "valor", "cnt", {"q1": 0.25, "mediana": 0.5, "q3": 0.75}, "linear").collect()
    figures = {(r["columna"], r["etapa"]): r.asDict() for r in q}
    lo_pairs, hi_pairs = [], []
    for (col, stage), r in figures.items():
        iqr = None if r["q1"] is None else r["q3"] - r["q1"]
        lo_pairs += [F.lit(f"{col}\u0000{stage}"), F.lit(None if iqr is None else r["q1"] - whisker * iqr).cast("double")]
        hi_pairs += [F.lit(f"{col}\u0000{stage}"), F.lit(None if iqr is None else r["q3"] + whisker * iqr).cast("double")]
    tag = F.concat_ws("\u0000", "columna", "etapa")
    lo = F.create_map(*lo_pairs)[tag] if lo_pairs else F.lit(None).cast("double")
    hi = F.create_map(*hi_pairs)[tag] if hi_pairs else F.lit(None).cast("double")
    whiskers = staged.groupBy(*keys).agg(
        F.min(F.when(F.col("valor") >= lo, F.col("valor"))).alias("bigote_inf"),
        F.max(F.when(F.col("valor") <= hi, F.col("valor"))).alias("bigote_sup"))
    # Every column has both stages, also one without any value.
    none = {"n": 0, "q1": None, "mediana": None, "q3": None}
    wanted = [(col, stage, figures.get((col, stage), none)) for col in cols for stage in ("antes", "despues")]
    rows = [(col, stage, int(r["n"]), r["q1"], r["mediana"], r["q3"]) for col, stage, r in wanted]
    spark = df.sparkSession
    quart = spark.createDataFrame(rows, "columna string, etapa string, n long, q1 double, mediana double, q3 double")
    out = join_null_safe(quart, whiskers, keys, "left")
    return out.select("columna", "etapa", "n", "q1", "mediana", "q3", "bigote_inf", "bigote_sup")


def _scaled_tail(t: np.ndarray) -> np.ndarray:
    return np.array([math.log(math.erfc(z) / u) + z * z for u, z in zip(t, 2 / t - 2, strict=True)])


# erfc(z) = t·exp(P(t) − z²) with t = 2/(2 + z): P is smooth, so a short Chebyshev series gives it for
# 0 <= z <= 26. Beyond that erfc is below 1e-295.
LARGEST_Z = 26.0
TAIL_SERIES = np.polynomial.Chebyshev.interpolate(_scaled_tail, 30, domain=[2 / (2 + LARGEST_Z), 1])


def normal_cdf_values(z: np.ndarray) -> np.ndarray:
    """Standard normal distribution function Φ(z) = erfc(−z/√2)/2, within 1e-12; NaN stays NaN."""
    x = np.minimum(np.abs(z) / math.sqrt(2.0), LARGEST_Z)
    t = 2 / (2 + x)
    tail = 0.5 * t * np.exp(TAIL_SERIES(t) - x * x)
    return np.where(z > 0, 1 - tail, tail)


@F.pandas_udf(T.DoubleType())
def normal_cdf(z: pd.Series) -> pd.Series:
    return pd.Series(normal_cdf_values(z.to_numpy(dtype=float)))


def kolmogorov_tail(lam: Column, terms: int = 12) -> Column:
    """Asymptotic two-sided Kolmogorov tail P(K > λ) as a native expression.

    For λ >= 1.18 the alternating series 2 Σ (−1)^(k−1) exp(−2k²λ²) converges in a few terms; below
    it the equivalent form 1 − (√(2π)/λ) Σ exp(−(2k−1)²π²/(8λ²)) does. λ = 0 gives 1.
    """
    big = None
    small = None
    for k in range(1, terms + 1):
        t1 = F.lit(2.0 * (-1) ** (k - 1)) * F.exp(F.lit(-2.0 * k * k) * lam * lam)
        big = t1 if big is None else big + t1
        t2 = F.exp(F.lit(-((2 * k - 1) ** 2) * math.pi ** 2 / 8.0) / (lam * lam))
        small = t2 if small is None else small + t2
    small_form = F.lit(1.0) - F.lit(math.sqrt(2 * math.pi)) / lam * small
    p = F.when(lam <= 0, F.lit(1.0)).when(lam < 1.18, small_form).otherwise(big)
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def normality_test(df: DataFrame, cols: list[str], alpha: float = 0.05) -> DataFrame:
    """Two-sided Kolmogorov–Smirnov test of each column against a normal with its own mean and
    sample deviation; normal when the asymptotic p-value is at least ``alpha``.

    Estimating the parameters from the sample makes the p-value conservative (Lilliefors), as
    intended. A constant or empty column gives NULL. The statistic is exact: the empirical
    distribution is evaluated just below and at every distinct value, from running counts.
    """
    counts = value_counts(df, cols)
    cum = running_totals(counts, ["columna"], "valor", ["cnt"])
    moments = (df.agg(*[F.struct(F.count(F.col(f"`{c}`")).alias("n"),
                                 F.avg(F.col(f"`{c}`").cast("double")).alias("mu"),
                                 F.stddev_samp(F.col(f"`{c}`").cast("double")).alias("sd"),
                                 (F.min(F.col(f"`{c}`")) < F.max(F.col(f"`{c}`"))).alias("varies")).alias(c)
                        for c in cols]))
    moments = moments.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(f"`{c}`.n").alias("n"), F.col(f"`{c}`.mu").alias("mu"),
                 F.when(F.col(f"`{c}`.varies"), F.col(f"`{c}`.sd")).alias("sd")) for c in cols])).alias("r")).select("r.*")
    j = join_null_safe(cum, moments, ["columna"])
    phi = normal_cdf((F.col("valor") - F.col("mu")) / F.col("sd"))
    j = j.withColumn("__phi", phi)
    gap = F.greatest(F.col("cum_cnt") / F.col("n") - F.col("__phi"),
                     F.col("__phi") - (F.col("cum_cnt") - F.col("cnt")) / F.col("n"))
    stat = j.where(F.col("sd") > 0).groupBy("columna").agg(F.max(gap).alias("estadistico"))
    out = join_null_safe(moments, stat, ["columna"], "left")
    d = F.when(F.col("sd") > 0, F.col("estadistico"))
    p = F.when(d.isNotNull(), kolmogorov_tail(F.sqrt(F.col("n").cast("double")) * d))
    return out.select("columna", d.alias("estadistico"), p.alias("p_valor"),
                      (p >= F.lit(alpha)).alias("es_normal"))


#: Figures of a pair of columns over the rows that hold both, and how those of two row sets merge.
PAIR_SUMS = ("n", "sx", "sy", "sxx", "syy", "sxy", "odd")
PAIR_RANGE = {"min_x": F.min, "max_x": F.max, "min_y": F.min, "max_y": F.max}


def pair_figures(x: np.ndarray, shift: np.ndarray) -> dict[str, np.ndarray]:
    """The figures of every pair of columns of ``x`` (NaN: missing, infinite: no number), as square matrices.

    Sums are taken of the distances to ``shift``. Products of the masked columns give them for all
    pairs at once, each over the rows in which both columns are present.
    """
    present = ~np.isnan(x)
    finite = np.isfinite(x)
    there, odd = present.astype(float), (present & ~finite).astype(float)
    z = np.where(finite, x - shift, 0.0)
    low, high = np.where(present, x, np.inf), np.where(present, x, -np.inf)
    sx, sxx = z.T @ there, (z * z).T @ there
    least = np.stack([low[present[:, j]].min(axis=0, initial=np.inf) for j in range(x.shape[1])], axis=1)
    most = np.stack([high[present[:, j]].max(axis=0, initial=-np.inf) for j in range(x.shape[1])], axis=1)
    return {"n": there.T @ there, "sx": sx, "sy": sx.T, "sxx": sxx, "syy": sxx.T, "sxy": z.T @ z,
            "odd": odd.T @ there + there.T @ odd, "min_x": least, "max_x": most, "min_y": least.T, "max_y": most.T}


def correlation_pairs(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of each pair (col_a before col_b) over rows where both are non-null.

    Each task multiplies its rows' columns as a masked matrix and sends on one row of sums per pair,
    so rows are neither repeated per pair nor shuffled. Sums are taken around the columns' means, found
    by an aggregate before, to keep large values from cancelling. r is NULL with fewer than two rows,
    when either column is constant on them (tested as minimum = maximum, since sums leave rounding
    noise) or when one holds NaN or an infinite value there.
    """
    names = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    usual = [F.avg(F.when(F.abs(c) < np.inf, c)) for c in map(F.col, values.columns)]
    shift = np.array([m if m is not None and math.isfinite(m) else 0.0 for m in values.agg(*usual).first()])
    upper = np.triu_indices(len(cols), 1)
    figures = [*PAIR_SUMS, *PAIR_RANGE]

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A NaN of the data is a value, though no number: it counts as infinite, only NULL as missing.
            columns = [np.where(np.isnan(v := c.to_numpy(zero_copy_only=False)) & c.is_valid().to_numpy(zero_copy_only=False), np.inf, v)
                       for c in batch.columns]
            found = pair_figures(np.stack(columns, axis=1).astype(float), shift)
            yield pa.RecordBatch.from_arrays([pa.array(upper[0]), pa.array(upper[1]), *[pa.array(found[f][upper]) for f in figures]],
                                             ["a", "b", *figures])

    parts = values.mapInArrow(partial, "a long, b long, " + ", ".join(f"{f} double" for f in figures))
    whole = parts.groupBy("a", "b").agg(*[F.sum(f).alias(f) for f in PAIR_SUMS], *[fn(f).alias(f) for f, fn in PAIR_RANGE.items()])
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    spread = F.sqrt(F.col("sxx") - F.try_divide(sx * sx, n)) * F.sqrt(F.col("syy") - F.try_divide(sy * sy, n))
    raw = F.try_divide(F.col("sxy") - F.try_divide(sx * sy, n), spread)
    defined = (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y")) & (F.col("odd") == 0) & ~F.isnan(raw)
    # greatest/least skip NULLs, so clip only inside the branch where r is defined.
    r = F.when(defined & raw.isNotNull(), F.least(F.greatest(raw, F.lit(-1.0)), F.lit(1.0)))
    # Every pair gets a row, even for an empty table; the pair list is fixed by the column list.
    every = df.sparkSession.createDataFrame([(a, b, cols.index(a), cols.index(b)) for a, b in names],
                                            "col_a string, col_b string, a long, b long")
    out = every.join(whole.select("a", "b", "n", r.alias("r")), ["a", "b"], "left")
    return out.select("col_a", "col_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "r")


def rank_correlations(pairs: DataFrame, cols: list[str], k: int = 10) -> DataFrame:
    """The ``k`` largest and ``k`` smallest correlations, ties by column order of col_a then col_b.

    ``pairs`` is the bounded output of :func:`correlation_pairs` (one row per pair of columns).
    """
    pos = F.create_map(*[x for i, c in enumerate(cols) for x in (F.lit(c), F.lit(i))])
    base = pairs.where(F.col("r").isNotNull()).withColumn("__ia", pos[F.col("col_a")]).withColumn(
        "__ib", pos[F.col("col_b")])
    hi = Window.orderBy(F.col("r").desc(), "__ia", "__ib")
    lo = Window.orderBy(F.col("r").asc(), "__ia", "__ib")
    alta = base.withColumn("puesto", F.row_number().over(hi)).where(F.col("puesto") <= k).withColumn(
        "extremo", F.lit("alta"))
    baja = base.withColumn("puesto", F.row_number().over(lo)).where(F.col("puesto") <= k).withColumn(
        "extremo", F.lit("baja"))
    return alta.unionByName(baja).select("extremo", F.col("puesto").cast("int"), "col_a", "col_b", "r")


def exact_quantile_table(df: DataFrame, cols: list[str], probs: list[float], method: str) -> DataFrame:
    """Exact quantiles per column: ``(columna, p, n, q)``; see :func:`cauce.operators.stats.exact_quantiles`."""
    return exact_quantiles(value_counts(df, cols), ["columna"], "valor", "cnt", probs, method)
