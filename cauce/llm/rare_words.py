"""Joins of long texts with short ones through their rarest words, in DataFrame operations only.

A short text can only occur in a long one where its rarest word does. So the long texts meet the
short ones on few, rare words, and the match is checked in place on the long text's word array.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.operators.layout import materialize

#: Rows of the short side that one pass over the long texts takes in memory.
BLOCK = 50_000


def words(text: Column) -> Column:
    """Runs of ASCII letters, digits and all non-ASCII characters, with A-Z in lower case; null has none."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def with_frequencies(long_words: DataFrame, short_words: DataFrame) -> DataFrame:
    """``short_words`` (word) with ``frequency``, how often each occurs in ``long_words`` (words array).

    The vocabulary goes to every task in blocks of bounded size.
    """
    counted = [
        long_words.select(F.explode("words").alias("word")).join(F.broadcast(part), "word", "left_semi").groupBy("word").count()
        for part in blocks(short_words.select("word").distinct())
    ]
    found = reduce(DataFrame.unionByName, counted)
    return materialize(short_words.join(found, "word", "left").select(short_words["*"], F.coalesce("count", F.lit(0)).alias("frequency")))


def blocks(rows: DataFrame) -> list[DataFrame]:
    """The rows in parts of about ``BLOCK``; one part, maybe empty, at least."""
    rows = materialize(rows)
    parts = -(-rows.count() // BLOCK) or 1
    if parts == 1:
        return [rows]
    return [rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(parts)) == i) for i in range(parts)]


def meet(long_words: DataFrame, short: DataFrame, match: Column, **measures: Column) -> DataFrame:
    """Where rows of ``short`` match texts: ``long_words`` has (row_id, words), ``short`` a ``word``
    and what ``match`` and the caller need.

    ``match`` is checked at every place ``pos`` of the word in ``words``. The result has row_id,
    n_words, pos and the columns of ``short``, which are null in a row that a text
    without a match at its first word has besides. ``measures`` are computed at the place, too.
    """
    parts = []
    for part in blocks(short):
        places = long_words.select("row_id", "words", F.posexplode_outer("words").alias("pos", "own"))
        found = places.join(F.broadcast(part), (F.col("own") == F.col("word")) & match, "left")
        parts.append(found.where("word IS NOT NULL OR coalesce(pos, 0) = 0").select("row_id", F.size("words").cast("long").alias("n_words"), "pos", *part.columns, *(m.alias(c) for c, m in measures.items())))
    return reduce(DataFrame.unionByName, parts)
