"""Carrying a caller's other columns through an operator, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def repeated(frame: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column."""
    kept = [F.col(quoted(c)) for c in frame.columns if c != times]
    return frame.select(*kept, F.explode(F.array_repeat(F.lit(True), F.col(quoted(times)))).alias(times)).drop(times)


class Carried:
    """A table reduced to (row_id, text, rest) for an operator's own work.

    ``row_id`` is a hash of the whole key and text, so rows with a null or repeated id stay apart
    unless they are equal, and equal rows get equal results. ``rest`` holds all columns but the text.
    :meth:`restore` gives the columns back under their names; where an operator adds a column whose
    name the table already has, the added one stays. ``kind`` is the type of the text column, which
    may hold vectors instead.
    """

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, kind: str = "string"):
        self.names = [c for c in docs.columns if c != text_col]
        rest = F.struct(F.lit(True).alias("row"), *(F.col(quoted(c)).alias(f"c{i}") for i, c in enumerate(self.names)))
        text = F.col(quoted(text_col)).cast(kind)
        key = F.xxhash64(F.col(quoted(id_col)), text, text.isNull())
        self.frame = docs.select(key.alias("row_id"), text.alias("text"), rest.alias("rest"))
        self.texts = docs.select(key.alias("row_id"), text.alias("text"))

    def restore(self, frame: DataFrame, **added: Column) -> DataFrame:
        new = {c.lower() for c in added}
        kept = [F.col(f"rest.c{i}").alias(c) for i, c in enumerate(self.names) if c.lower() not in new]
        return frame.select(*kept, *(column.alias(c) for c, column in added.items()))
