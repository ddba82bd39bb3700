"""Benchmark passages in a corpus, found by a prefix-filtered join of word windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cauce.operators.layout import materialize

from .frames import quoted, repeated
from .rare_words import meet, with_frequencies, words


def benchmark_matches(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", width: int = 13
) -> DataFrame:
    """How much of each document lies inside passages of ``width`` consecutive words of a benchmark item.

    An item with fewer words is one window of all of them. A window occurs where all its words stand
    in order, so the words that a match must hold, from the rarest in the corpus on, are down to one:
    documents meet windows on it, at its place in the window, and the other words are compared there.

    Returns the id, ``n_words``, ``n_hit`` (words inside any occurrence), ``n_items``, ``items``
    (ids of the items with occurring windows, sorted as text) and ``contaminated`` (a hit, and 5% of
    the words or more). Null and empty texts have no words; items without words match nothing; items
    with a null id count for hits only. Every row is kept, repeats included.
    """
    text = F.col(quoted(text_col)).cast("string")
    texts = docs.select(F.xxhash64(F.col(quoted(id_col)), text).alias("row_id"), words(text).alias("words"))
    own = items.select(F.col(quoted(item_col)).cast("string").alias("item"), words(F.col(quoted(item_text_col))).alias("words")).where("size(words) > 0")
    windows = own.select("item", F.explode(F.expr(f"transform(sequence(1, greatest(1, size(words) - {width - 1})), i -> slice(words, i, {width}))")).alias("window"))
    named = materialize(windows.groupBy("window").agg(F.collect_set("item").alias("items")).withColumn("window_id", F.monotonically_increasing_id()))
    spread = named.select("window_id", F.posexplode("window").alias("place", "word"))
    rarest = with_frequencies(texts, spread).groupBy("window_id").agg(F.min(F.struct("frequency", "word", "place")).alias("rarest"))
    short = named.join(rarest, "window_id").select("window_id", "window", "rarest.word", "rarest.place")
    match = F.expr("pos >= place AND pos - place + size(window) <= size(words) AND slice(words, greatest(pos - place, 0) + 1, size(window)) = window")
    found = materialize(
        meet(texts, short, match).select("row_id", "n_words", "window_id", (F.col("pos") - F.col("place")).alias("a"), F.expr("pos - place + size(window)").alias("b"))
    )
    before = F.max("b").over(Window.partitionBy("row_id").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1))
    hits = (
        found.withColumn("fresh", F.col("b") - F.greatest("a", F.coalesce(before, F.lit(0))))
        .groupBy("row_id").agg(F.max("n_words").alias("n_words"), F.sum(F.greatest("fresh", F.lit(0))).alias("n_hit"))
    )
    matched = (
        found.where("window_id IS NOT NULL").select("row_id", "window_id").distinct().join(named.select("window_id", F.explode("items").alias("item")), "window_id")
        .groupBy("row_id").agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    ids = docs.groupBy(F.col(quoted(id_col)).alias(id_col), F.xxhash64(F.col(quoted(id_col)), text).alias("row_id")).agg(F.count("*").cast("int").alias("copies"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items_ = F.coalesce("items", F.array().cast("array<string>"))
    return (
        repeated(ids.join(hits, "row_id"), "copies").join(matched, "row_id", "left")
        .select(id_col, "n_words", n_hit.alias("n_hit"), F.size(items_).cast("long").alias("n_items"), items_.alias("items"), ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))
    )
