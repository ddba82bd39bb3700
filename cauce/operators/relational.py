"""Relational operators: filters, joins, grouping, deduplication, top-k, set operations, bands.

Single Spark calls (``select``, ``drop``, ``withColumnsRenamed``) are used directly by the jobs;
the helpers here add a rule the bare call does not have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cauce.functions.columns import iso_date_of

_OPS = {
    ">=": lambda c, v: c >= v,
    ">": lambda c, v: c > v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    "=": lambda c, v: c == v,
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
}


def compare(col: str | Column, op: str, value) -> Column:
    """``col <op> value``; NULL never passes a filter built from it."""
    c = F.col(col) if isinstance(col, str) else col
    return _OPS[op](c, F.lit(value) if not isinstance(value, Column) else value)


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    return df.filter(compare(col, op, value))


def filter_all(df: DataFrame, predicates: list[Column]) -> DataFrame:
    """Rows meeting every predicate (one conjunction, so it is pushed to the scan as a whole)."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & p
    return df.filter(cond)


def filter_between(df: DataFrame, bounds: dict[str, tuple]) -> DataFrame:
    """Rows with every column within its inclusive (low, high) range; NULL fails."""
    return filter_all(df, [F.col(c).between(lo, hi) for c, (lo, hi) in bounds.items()])


def filter_present(df: DataFrame, col: str, present: bool = True) -> DataFrame:
    return df.filter(F.col(col).isNotNull() if present else F.col(col).isNull())


def filter_parity(df: DataFrame, col: str, even: bool = True) -> DataFrame:
    return df.filter(F.pmod(F.col(col), F.lit(2)) == (0 if even else 1))


def filter_date(df: DataFrame, col: str, op: str, day: str) -> DataFrame:
    """Compare an ISO ``YYYY-MM-DD`` text column with a day; other formats never pass."""
    return df.filter(compare(iso_date_of(col), op, F.to_date(F.lit(day))))


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns, turning text that does not parse into NULL instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Names of the string columns, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """All numeric (``kind="numeric"``, every numeric type) or all text (``"text"``) columns."""
    cols = numeric_columns(df) if kind == "numeric" else text_columns(df) if kind == "text" else None
    if cols is None:
        raise ValueError(f"unknown column kind {kind!r}")
    return df.select(*[F.col(f"`{c}`") for c in cols])


def join_inner(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               cols: list[str] | None = None) -> DataFrame:
    """Inner equi-join on differently named keys; duplicates multiply and NULL keys never match."""
    out = left.join(right, left[left_key] == right[right_key], "inner")
    return out.select(*cols) if cols else out


def group_count(df: DataFrame, keys: list[str], name: str = "cantidad") -> DataFrame:
    """Rows per key; NULL forms a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def bucketize(col: str | Column, edges: list[float], labels: list[str]) -> Column:
    """Label bands closed on the right: ``labels[i]`` for edges[i-1] < x <= edges[i].

    ``labels`` has one more entry than ``edges``; the last band is x > edges[-1]. NULL stays NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label more than edges")
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels[:-1], strict=True):
        expr = expr.when(c <= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def bucket_counts(df: DataFrame, col: str, edges: list[float], labels: list[str],
                  band: str = "banda", name: str = "cantidad") -> DataFrame:
    """Rows per labelled band of ``col`` (bands closed on the right); NULL forms a band."""
    return df.groupBy(bucketize(col, edges, labels).alias(band)).agg(F.count(F.lit(1)).alias(name))


def distinct_with_copies(df: DataFrame, name: str = "copias") -> DataFrame:
    """One row per distinct row (NULL equal to NULL) with the number of input rows equal to it."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(name))


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the smallest row by ``order`` then by every other column in table order.

    The choice is a ``min`` over a struct, so it runs as a partial aggregate: a key holding a large
    share of the rows is reduced on the map side instead of being sorted in one task. Struct
    comparison puts NULL first, so NULL sorts before any value in every tie-breaker.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      *[F.col(f"`{c}`").alias(c) for c in others])
    best = df.groupBy(key).agg(F.min(packed).alias("__best"))
    return best.select(key, *[F.col(f"__best.`{c}`").alias(c) for c in others]).select(*df.columns)


def top_with_ties(df: DataFrame, col: str, k: int, rank: str = "rank") -> DataFrame:
    """Rows whose ``col`` ranks within the ``k`` largest, ties at the boundary included.

    rank = 1 + the number of rows with a strictly larger value. The k-th largest value is found with
    a bounded top-k (each task keeps k values), then a filter on it reaches the scan; only the at
    most ``k`` distinct values above it are ranked.
    """
    nn = df.where(F.col(col).isNotNull())
    # A top-level ordered limit runs as TakeOrderedAndProject: k values per task, k to the driver.
    top = nn.select(col).orderBy(F.col(col).desc()).limit(k).collect()
    if not top:
        return df.where(F.lit(False)).withColumn(rank, F.lit(None).cast("long"))
    cut = nn.where(F.col(col) >= F.lit(top[-1][0]))
    per_value = cut.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    above = Window.orderBy(F.col(col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    # At most k distinct values reach this window, so one task is enough.
    ranks = per_value.select(col, (F.lit(1) + F.coalesce(F.sum("__n").over(above), F.lit(0)))
                             .cast("long").alias(rank))
    return cut.join(F.broadcast(ranks), col).select(*df.columns, rank).orderBy(rank)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of either table, each distinct row once."""
    return a.unionByName(b).distinct()


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both tables."""
    return a.intersect(b)


def membership(sources: dict[str, DataFrame], key: str) -> DataFrame:
    """Distinct non-null ``key`` values over several one-column tables, with one flag per source.

    One union and one grouped aggregate (partial on the map side), instead of chained outer joins.
    """
    names = list(sources)
    parts = []
    for name, frame in sources.items():
        parts.append(frame.where(F.col(key).isNotNull())
                     .select(key, *[F.lit(n == name).alias(n) for n in names]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy(key).agg(*[F.bool_or(n).alias(n) for n in names])


def group_summary(df: DataFrame, keys: list[str], measures: dict[str, Column]) -> DataFrame:
    """One row per key with named aggregate columns, in one grouped aggregate."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def group_having(df: DataFrame, keys: list[str], measures: dict[str, Column], predicates: list[Column]) -> DataFrame:
    """:func:`group_summary` keeping the groups that meet every predicate.

    Predicates on grouping keys are moved below the aggregate by the optimizer, so they reach the
    scan; predicates on aggregates filter the grouped rows.
    """
    return filter_all(group_summary(df, keys, measures), predicates)


def first_rows(df: DataFrame, n: int, order: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows, after an ordering when given (a bounded top-n per task)."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_groups(df: DataFrame, keys: list[str], measure: str, k: int, exclude: dict[str, list] | None = None,
               name: str | None = None) -> DataFrame:
    """The ``k`` groups with the largest total of ``measure`` (NULL values count as 0), ties broken
    by the keys ascending, leaving out rows whose key is one of the ``exclude`` placeholders."""
    rows = df
    for col, values in (exclude or {}).items():
        rows = rows.where(~F.col(col).isin(*values))
    total = F.coalesce(F.sum(measure), F.lit(0)).cast("long").alias(name or measure)
    sums = rows.groupBy(*keys).agg(total)
    return sums.orderBy(F.col(name or measure).desc(), *[F.col(k_) for k_ in keys]).limit(k)
