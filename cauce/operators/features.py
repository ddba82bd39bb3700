"""Feature engineering: bands, category vocabularies and indicators, vectors, splits, PCA.

Indicator arrays come from a join with the category index, whatever the number of levels. Indicator
columns need the levels on the driver, one column for each, so callers choose columns with few.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cauce.operators.stats import value_counts

def category_index(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column and non-null value: its row count and index, 0 for the most frequent, ties by
    binary text order.

    The window ranks the distinct values of one column, after counting (levels, not rows).
    """
    counts = value_counts(df, cols, value_type="string").where(F.col("valor").isNotNull())
    order = Window.partitionBy("columna").orderBy(F.col("cnt").desc(), F.col("valor").asc())
    return counts.select("columna", "valor", F.col("cnt").alias("cantidad"),
                         (F.row_number().over(order) - 1).cast("int").alias("indice"))


def fit_vocabulary(df: DataFrame, cols: list[str], order: str = "frequency") -> dict[str, list[str]]:
    """Levels of each column: by count descending then text (``frequency``), or sorted (``alpha``)."""
    counts = value_counts(df, cols, value_type="string").where(F.col("valor").isNotNull())
    vocab: dict[str, list[tuple]] = {c: [] for c in cols}
    for r in counts.collect():
        vocab[r["columna"]].append((r["cnt"], r["valor"]))
    if order == "frequency":
        return {c: [v for _, v in sorted(lv, key=lambda t: (-t[0], t[1].encode()))] for c, lv in vocab.items()}
    return {c: sorted((v for _, v in lv), key=lambda s: s.encode()) for c, lv in vocab.items()}


def one_hot_long(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """One row per input row and column: ``(id, columna, indicador)``, the 0/1 array of the value's
    frequency index without the last level. NULL gives all zeros.

    The array is made from the index and the number of levels, so a column may have any number.
    """
    index = category_index(df, cols)
    levels = index.groupBy("columna").agg(F.count("*").cast("int").alias("__levels"))
    long = df.select(id_col, *[F.col(f"`{c}`").cast("string").alias(c) for c in cols]).unpivot([id_col], cols, "columna", "valor")
    placed = long.join(index.select("columna", "valor", "indice"), ["columna", "valor"], "left").join(F.broadcast(levels), "columna", "left")
    size = F.greatest(F.col("__levels") - 1, F.lit(0))
    marked = F.concat(F.array_repeat(F.lit(0.0), F.col("indice")), F.array(F.lit(1.0)),
                      F.array_repeat(F.lit(0.0), size - F.col("indice") - 1))
    return placed.select(id_col, "columna", F.when(F.col("indice") < size, marked)
                         .otherwise(F.array_repeat(F.lit(0.0), F.coalesce(size, F.lit(0)))).alias("indicador"))


def _safe_name(text: str) -> str:
    return re.sub(r"\W", "_", text)


def dummy_names(col: str, levels: list[str], taken: set[str] | None = None) -> list[str]:
    """Column names ``col_level`` with non-word characters as ``_``.

    A name equal to an earlier one or to one in ``taken`` (lower-cased names, which the new ones join),
    case aside as Spark compares them, gets the first free of ``_2``, ``_3`` and so on.
    """
    taken = set() if taken is None else taken
    names = []
    for lv in levels:
        base = name = f"{col}_{_safe_name(lv)}"
        number = 1
        while name.lower() in taken:
            number += 1
            name = f"{base}_{number}"
        taken.add(name.lower())
        names.append(name)
    return names


def dummy_columns(df: DataFrame, cols: list[str], vocab: dict[str, list[str]] | None = None,
                  drop_source: bool = False, drop_first: bool = False) -> DataFrame:
    """One double 0/1 column per level, in vocabulary order, in one projection.

    NULL and levels outside the vocabulary give zeros in every indicator of that column.
    """
    vocab = vocab if vocab is not None else fit_vocabulary(df, cols)
    new, taken = {}, {c.lower() for c in df.columns}
    for c in cols:
        levels = vocab[c][1:] if drop_first else vocab[c]
        for name, lv in zip(dummy_names(c, levels, taken), levels, strict=True):
            new[name] = F.when(F.col(f"`{c}`") == F.lit(lv), F.lit(1.0)).otherwise(F.lit(0.0))
    out = df.withColumns(new)
    return out.drop(*cols) if drop_source else out


def dummy_columns_drop_first(df: DataFrame, cols: list[str]) -> DataFrame:
    """Indicators in sorted level order without the first level, replacing the source columns."""
    vocab = fit_vocabulary(df, cols, order="alpha")
    return dummy_columns(df, cols, vocab, drop_source=True, drop_first=True)


def expand_vector(df: DataFrame, col: str, names: list[str]) -> DataFrame:
    """Replace a vector column (dense or sparse) by one double column per slot, named ``names``."""
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(F.col(col))
    return df.withColumns({n: arr[i] for i, n in enumerate(names)}).drop(col)


def assemble_features(df: DataFrame, cols: list[str], output: str = "features") -> DataFrame:
    """Concatenate numeric and vector columns, in order, into one vector column."""
    return VectorAssembler(inputCols=cols, outputCol=output, handleInvalid="error").transform(df)


def split_fraction_of(key: str | Column, seed: int) -> Column:
    """A number in [0, 1) fixed by the key and the seed: a 64-bit hash of both, scaled.

    It depends on nothing else, so a split on it is the same on every run and partitioning, and all
    rows with one key fall on the same side.
    """
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(F.lit(seed), c), F.lit(1 << 30)).cast("double") / float(1 << 30)


def split_label_of(key: str | Column, train_share: float, seed: int,
                   names: tuple[str, str] = ("train", "test")) -> Column:
    """``names[0]`` for the ``train_share`` of keys, ``names[1]`` for the rest."""
    return F.when(split_fraction_of(key, seed) < F.lit(train_share), F.lit(names[0])).otherwise(F.lit(names[1]))


def split_train_test(df: DataFrame, weights: tuple[float, float], seed: int,
                     key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Seeded split; keyed by hash when ``key`` is given (partition-independent), else ``randomSplit``."""
    if key is None:
        a, b = df.randomSplit(list(weights), seed)
        return a, b
    share = weights[0] / float(sum(weights))
    frac = split_fraction_of(key, seed)
    return df.where(frac < F.lit(share)), df.where(frac >= F.lit(share))


def fit_pca(df: DataFrame, cols: list[str], k: int = 3) -> np.ndarray:
    """Top-``k`` principal axes of ``cols`` (a len(cols) × k matrix), from the sample covariance.

    MLlib computes the covariance in one distributed pass and decomposes the small matrix on the
    driver. Each axis is signed so that its largest-magnitude coefficient is positive.
    """
    vec = VectorAssembler(inputCols=cols, outputCol="__v").transform(df.select(*cols))
    model = PCA(k=k, inputCol="__v", outputCol="__p").fit(vec)
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return pc


def pca_project(df: DataFrame, cols: list[str], axes: np.ndarray, names: list[str]) -> DataFrame:
    """Add one column per axis: the dot product of the raw (not centred) values with it."""
    exprs = {}
    for j, name in enumerate(names):
        total = None
        for i, c in enumerate(cols):
            term = F.col(f"`{c}`").cast("double") * F.lit(float(axes[i, j]))
            total = term if total is None else total + term
        exprs[name] = total
    return df.withColumns(exprs)
