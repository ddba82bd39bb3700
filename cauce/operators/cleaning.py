"""Cleaning and validation: sentinels, imputation, recoding, outlier removal, complete rows, rules.

Fitted values (modes, quartiles) are computed by one aggregate and come back to the driver as a
handful of literals; applying them is a plain projection or filter that reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.operators.relational import text_columns
from cauce.operators.stats import exact_quantiles, value_counts

# Lower-case English month abbreviations, January to December.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def sentinels_to_null(df: DataFrame, values: list[str], cols: list[str] | None = None) -> DataFrame:
    """Turn the exact texts in ``values`` into NULL in ``cols`` (default: every string column)."""
    cols = cols if cols is not None else text_columns(df)
    return df.withColumns({c: F.when(~F.col(f"`{c}`").isin(*values), F.col(f"`{c}`")) for c in cols})


def fit_modes(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per column, ties to the smallest; None for an all-NULL column.

    One unpivot-and-count for all columns; only one value per column reaches the driver.
    """
    counts = value_counts(df, cols, value_type="string").where(F.col("valor").isNotNull())
    best = counts.groupBy("columna").agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("valor").alias("v"))).alias("b"))
    found = {r["columna"]: r["b"]["v"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def impute_mode(df: DataFrame, cols: list[str], modes: dict[str, str | None] | None = None) -> DataFrame:
    """Fill NULLs in ``cols`` with each column's mode (fitted here unless ``modes`` is given)."""
    modes = modes if modes is not None else fit_modes(df, cols)
    return df.withColumns({c: F.coalesce(F.col(f"`{c}`"), F.lit(modes[c]).cast(df.schema[c].dataType))
                           for c in cols if modes.get(c) is not None})


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Fill NULLs with a literal per column."""
    return df.fillna(values)


def yes_no_of(col: str | Column) -> Column:
    """1 for exactly 'yes', 0 for exactly 'no', NULL otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "yes", F.lit(1)).when(c == "no", F.lit(0)).cast("int")


def recode_binary(col: str | Column, positive: list[str], negative: list[str],
                  null_is_negative: bool = True) -> Column:
    """1 for a ``positive`` text, 0 for a ``negative`` text (and NULL if ``null_is_negative``),
    NULL for anything else. Integer-typed in every branch."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isin(*positive), F.lit(1)).when(c.isin(*negative), F.lit(0))
    if null_is_negative:
        expr = expr.when(c.isNull(), F.lit(0))
    return expr.cast("int")


def outcome_of(col: str | Column) -> Column:
    """Previous-campaign outcome: 'success' 1; 'failure', 'other', 'unknown', 'null' or NULL 0."""
    return recode_binary(col, ["success"], ["failure", "other", "unknown", "null"])


def collapse_categories(col: str | Column, members: list[str], inside: str, outside: str) -> Column:
    """``inside`` for the listed values and ``outside`` for every other value, NULL included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*members), F.lit(inside)).otherwise(F.lit(outside))


def job_group_of(col: str | Column) -> Column:
    """'No trabaja' for retired, student and unemployed; 'Trabaja' otherwise."""
    return collapse_categories(col, ["retired", "student", "unemployed"], "No trabaja", "Trabaja")


def month_number_of(col: str | Column) -> Column:
    """1..12 for exactly 'jan'..'dec'; any other text or NULL gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[x for i, m in enumerate(MONTHS) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(lookup, c).cast("int")


def drop_incomplete(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Keep rows with no NULL, and no NaN in floating columns, among ``cols`` (default: all)."""
    cols = cols if cols is not None else df.columns
    cond = F.lit(True)
    for c in cols:
        x = F.col(f"`{c}`")
        cond = cond & x.isNotNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(x)
    return df.filter(cond)


def fit_fences(df: DataFrame, col: str, k: float = 3.0) -> tuple[float, float] | None:
    """Exact fences (q1 − k·IQR, q3 + k·IQR) of ``col``'s non-null values, or None if there are none.

    q1 and q3 are the smallest values with at least ceil(0.25·n) and ceil(0.75·n) values at or below
    them. Only the two quartiles reach the driver.
    """
    q = exact_quantiles(value_counts(df, [col]), ["columna"], "valor", "cnt", [0.25, 0.75], "lower")
    got = {r["p"]: r["q"] for r in q.collect()}
    q1, q3 = got.get(0.25), got.get(0.75)
    if q1 is None or q3 is None:
        return None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def remove_outliers(df: DataFrame, col: str, k: float = 3.0,
                    fences: tuple[float, float] | None = None) -> DataFrame:
    """Keep rows whose ``col`` lies within the k·IQR fences, inclusive; NULL rows are dropped."""
    fences = fences if fences is not None else fit_fences(df, col, k)
    if fences is None:
        return df.where(F.lit(False))
    lo, hi = fences
    return df.where(F.col(f"`{col}`").cast("double").between(F.lit(lo), F.lit(hi)))


def remove_outliers_sequential(df: DataFrame, cols: list[str], k: float = 3.0) -> DataFrame:
    """:func:`remove_outliers` on each column in order, each on the survivors of the previous step.

    The order changes the result and is kept. Each step adds one filter with literal bounds, so the
    plan stays one scan with a conjunction of range filters, pushed down to the files.
    """
    out = df
    for c in cols:
        out = remove_outliers(out, c, k)
    return out


def validate_rows(df: DataFrame, not_null: list[str], ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Rows with every ``not_null`` column present and every ranged column within its inclusive
    bounds; NULL fails a range."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(f"`{c}`").isNotNull()
    for c, (lo, hi) in ranges.items():
        cond = cond & F.col(f"`{c}`").between(F.lit(lo), F.lit(hi))
    return df.filter(cond)


def rule_check(not_null: list[str], ranges: dict[str, tuple[float, float]]) -> Column:
    """The condition of :func:`validate_rows` as a boolean column that is never NULL."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(f"`{c}`").isNotNull()
    for c, (lo, hi) in ranges.items():
        cond = cond & F.coalesce(F.col(f"`{c}`").between(F.lit(lo), F.lit(hi)), F.lit(False))
    return cond
