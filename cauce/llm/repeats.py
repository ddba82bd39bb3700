"""Stretches of a fixed length that occur more than once in a corpus.

Every window of ``width`` units (bytes or words) is filed under an *anchor*, a short piece inside it
that only the window's own content determines, so equal windows have equal anchors at equal places.
Neighbouring windows with one anchor form a *stretch*. Three steps decide all windows:

1. Anchors that occur once are dropped; their windows occur once.
2. Stretches that are equal as a whole are repeated from end to end.
3. For the other stretches under a shared anchor, one of each kind is cut out of the texts and its
   windows are compared with those of the others.

All windows of a stretch hold its anchor, so the repeated ones cover one span without a gap, from
the first repeated window to the last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.operators.layout import materialize

from .arrays import signed

STRETCH_SCHEMA = "row_id long, start long, n int, place int, anchor long, body long, known boolean"


def stretches(
    row_ids: np.ndarray, first_unit: np.ndarray, window: np.ndarray, anchor_at: np.ndarray,
    anchor: np.ndarray, body_hash: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int,
) -> pa.RecordBatch:
    """Rows of ``STRETCH_SCHEMA`` for one batch.

    ``window`` holds the start unit of each window in ascending order, ``anchor_at`` and ``anchor``
    the place and name of its anchor; ``body_hash(start, end)`` hashes units. Stretches that the
    batch repeats are marked ``known`` and leave one copy for the rest of the corpus to meet.
    """
    if len(window):
        new = np.ones(len(window), bool)
        new[1:] = (anchor_at[1:] != anchor_at[:-1]) | (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)
        first = np.flatnonzero(new)
        n = np.diff(np.append(first, len(window)))
    else:
        first = n = np.zeros(0, np.int64)
    start, at, name = window[first], anchor_at[first], anchor[first]
    body = body_hash(start, start + n - 1 + width) + (at - start).astype(np.uint64)
    row = np.searchsorted(first_unit, start, "right") - 1
    order = np.lexsort((body, name))
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (body[order][1:] == body[order][:-1]) & (name[order][1:] == name[order][:-1])
    known, repeat = np.zeros(len(order), bool), np.zeros(len(order), bool)
    known[order] = same[1:] | same[:-1]
    repeat[order] = same[:-1]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(row_ids[row]), pa.array(start - first_unit[row]), pa.array(n.astype(np.int32)),
            pa.array((at - start).astype(np.int32)), pa.array(signed(name), mask=repeat),
            pa.array(signed(body)), pa.array(known),
        ],
        ["row_id", "start", "n", "place", "anchor", "body", "known"],
    )


def with_shared_anchor(found: DataFrame) -> DataFrame:
    """The stretches whose anchor occurs more than once. Most occur once, so dropping the others first leaves
    little for the later joins to shuffle."""
    often = found.where("anchor IS NOT NULL").groupBy("anchor").count().where("count > 1").select("anchor")
    return found.join(often, "anchor", "left_semi")


def repeated_spans(
    texts: DataFrame, width: int, scan: Callable, cut: Callable, piece_type: str, compare: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """(row_id, spans array<struct<a, b>>): for each row with repeated windows, the units [a, b) they cover.

    ``texts`` has columns row_id (unique) and text. ``scan`` and ``cut`` are functions for
    ``mapInArrow``; ``cut`` turns (text, parts) into rows (row_id, start, n, place, anchor, known,
    piece). ``compare`` takes those rows and returns (row_id, a, b).
    """
    found = materialize(texts.mapInArrow(scan, STRETCH_SCHEMA))
    met = materialize(with_shared_anchor(found))
    # Counts are summed before they are shuffled and joined back, so that no task gathers the stretches of
    # a passage that much of the corpus shares.
    bodies = met.groupBy("anchor", "body").agg(F.count("*").alias("in_body"), F.min(F.struct("row_id", "start")).alias("first"))
    anchors = bodies.groupBy("anchor").agg(F.sum("in_body").alias("in_anchor")).where("in_anchor > 1")
    common = bodies.join(anchors, "anchor")
    shared = materialize(
        met.join(common, ["anchor", "body"])
        .withColumn("new", F.expr("NOT known AND in_body > 1"))
        .withColumn("open", F.expr("first = struct(row_id, start) AND in_anchor > in_body"))
        .select("row_id", "start", "n", "place", "anchor", F.expr("known OR in_body > 1").alias("known"), "new", "open")
    )
    # Copies that one batch holds are known from the start, and all but one of them carry no anchor.
    copies = found.where("known").select("row_id", "start", "n").unionByName(shared.where("new").select("row_id", "start", "n"))
    whole = copies.select("row_id", F.col("start").alias("a"), F.expr(f"start + n - 1 + {width}").alias("b"))
    parts = shared.where("open").groupBy("row_id").agg(F.collect_set(F.struct("start", "n", "place", "anchor", "known")).alias("parts"))
    pieces = texts.join(parts, "row_id").mapInArrow(
        cut, f"row_id long, start long, n int, place int, anchor long, known boolean, piece {piece_type}"
    )
    return (
        whole.unionByName(compare(pieces))
        .groupBy("row_id")
        .agg(F.array_sort(F.collect_set(F.struct("a", "b"))).alias("spans"))
    )


def by_window_name(pieces: DataFrame, width: int, names: Callable) -> DataFrame:
    """Compare windows by a shuffle on their names. ``names`` is a ``mapInArrow`` function that
    yields (row_id, start, window, anchor, name, known) for each window of each piece."""
    windows = materialize(pieces.mapInArrow(names, "row_id long, start long, window long, anchor long, name long, known boolean"))
    twice = windows.groupBy("anchor", "name").agg(F.count("*").alias("times")).where("times > 1")
    return (
        windows.where("NOT known")
        .join(twice, ["anchor", "name"], "left_semi")
        .groupBy("row_id", "start")
        .agg(F.min("window").alias("a"), (F.max("window") + width).alias("b"))
        .select("row_id", "a", "b")
    )


def parts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(row_id, text as bytes, parts) of each row that ``cut`` receives."""
    for batch in batches:
        for row_id, text, parts in zip(*(batch.column(batch.schema.get_field_index(c)) for c in ("row_id", "text", "parts")), strict=True):
            yield row_id.as_py(), (text.as_py() or "").encode(), parts.as_py()


def union_spans(spans: list) -> list[tuple[int, int]]:
    """Sorted, disjoint spans with the same union; touching spans become one."""
    out: list[list[int]] = []
    for a, b in spans:
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]
