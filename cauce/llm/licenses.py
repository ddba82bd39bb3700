"""Licence mentions in texts: exact phrases, and notices by exact set containment."""

from __future__ import annotations

import math
import re
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cauce.operators.layout import materialize

from .frames import quoted, repeated
from .rare_words import meet, with_frequencies, words

#: Phrases that name a licence, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Sentences of common licence notices, and their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
}


def marks(notice: list[str], others: list[list[str]], need: int) -> str:
    """A regular expression for what tells ``notice`` from related ones: pairs of neighbouring words that a text must hold.

    These are its version numbers with the word before, and the pairs that another licence's notice
    lacks although it holds ``need`` of the words. A final zero is no part of a version.
    """
    pairs = list(pairwise(notice))
    wanted = [(a, b) for a, b in pairs if b.isdigit() and b != "0"]
    for other in others:
        if len({*notice} & {*other}) >= need:
            wanted += [pair for pair in pairs if pair not in set(pairwise(other))]
    return "^" + "".join(f"(?=.* {re.escape(a)} {re.escape(b)} )" for a, b in dict.fromkeys(wanted))


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None, threshold: float = 0.8
) -> DataFrame:
    """Label the licences that each text mentions.

    A phrase counts where its words stand one after the other. A notice counts where a block of text
    holds ``threshold`` or more of its distinct words; a block reaches from a word of the notice as
    far to both sides as the notice is long. The block must also hold the version and the other words
    that tell the notice from those of related licences. With the words of a notice ordered from the rarest in the
    corpus on, such a block must hold one of the first few, so texts and notices meet only there;
    blocks too short to reach the threshold are passed over, and the rest are compared exactly.

    Returns the id, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word``
    (smallest and largest start), ``base_labels`` and ``labels`` (distinct, sorted, comma-joined;
    empty if none) and ``score`` (1 for a phrase, else the largest containment that counted, or 0).
    Null and empty texts mention nothing. Every row is kept, repeats included.
    """
    spark: SparkSession = docs.sparkSession
    text = F.col(quoted(text_col)).cast("string")
    texts = docs.select(F.xxhash64(F.col(quoted(id_col)), text).alias("row_id"), words(text).alias("words"))
    stated = [(p.split(), label, True) for p, label in (PHRASES if phrases is None else phrases).items()]
    stated += [(n.split(), label, False) for n, label in (NOTICES if notices is None else notices).items()]
    rows = [
        (i, tokens, label, exact, len(tokens) if exact else math.ceil(threshold * len(set(tokens)) - 1e-9), len(tokens) if exact else len(set(tokens)))
        for i, (tokens, label, exact) in enumerate(stated)
    ]
    rows = [
        (*row, "" if row[3] else marks(row[1], [tokens for tokens, label, exact in stated if not exact and label != row[2]], row[4])) for row in rows
    ]
    wanted = spark.createDataFrame(rows, "wanted_id int, tokens array<string>, label string, exact boolean, need int, size int, marks string")
    first = wanted.select("wanted_id", F.posexplode("tokens").alias("place", "word")).groupBy("wanted_id", "word").agg(F.min("place").alias("place"))
    ordered = with_frequencies(texts, first).groupBy("wanted_id").agg(F.array_sort(F.collect_list(F.struct("frequency", "word", "place"))).alias("order"))
    # A phrase needs all its words, so one must do; a notice may lack ``size - need`` of them.
    prefix = wanted.join(ordered, "wanted_id").select(
        *wanted.columns, F.explode(F.expr("slice(order, 1, if(exact, 1, size - need + 1))")).alias("rare")
    ).select(*wanted.columns, "rare.word", "rare.place")
    around = "slice(words, greatest(pos - size(tokens) + 2, 1), 2 * size(tokens) - 1)"
    match = F.expr(
        f"""if(exact, pos >= place AND slice(words, greatest(pos - place, 0) + 1, size(tokens)) = tokens,
               size(words) >= need AND size(array_intersect({around}, tokens)) >= need AND concat(' ', array_join({around}, ' '), ' ') RLIKE marks)"""
    )
    held = F.expr(f"if(exact, 1D, size(array_intersect({around}, tokens)) / size)")
    found = meet(texts, prefix, match, held=held)
    phrase = F.expr("if(exact, pos - place, null)")
    labels = lambda column: F.concat_ws(",", F.array_sort(F.collect_set(column)))
    scored = found.groupBy("row_id").agg(
        F.max("n_words").alias("n_words"), F.count(phrase).alias("n_base"), F.min(phrase).cast("long").alias("first_word"), F.max(phrase).cast("long").alias("last_word"),
        labels(F.expr("if(exact, label, null)")).alias("base_labels"), labels("label").alias("labels"), F.coalesce(F.max("held"), F.lit(0.0)).alias("score"),
    )
    ids = docs.groupBy(F.col(quoted(id_col)).alias(id_col), F.xxhash64(F.col(quoted(id_col)), text).alias("row_id")).agg(F.count("*").cast("int").alias("copies"))
    # Each copy of a row brought its places into the count.
    joined = ids.join(materialize(scored), "row_id").withColumn("n_base", F.expr("n_base DIV copies"))
    return repeated(joined, "copies").drop("row_id")
