"""Removal of long byte strings that a corpus repeats, by sorting suffixes.

Suffixes are compared through their longest common extension, which binary search finds on prefix
hashes, so one comparison takes a logarithmic number of steps however long the texts agree. A merge
sort puts equal strings side by side, and the bytes of each match that decides a span are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.operators.layout import materialize

from .arrays import PrefixHash, U64, mix, signed, text_bytes
from .frames import Carried
from .repeats import by_window_name, parts_of, repeated_spans, stretches, union_spans

#: Bytes hashed at a time; windows across the border are seen from their first byte's side.
CHUNK = 1 << 21
#: Pieces under one anchor that one task sorts; windows of larger groups are compared by a shuffle.
GROUP = 4096


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values."""
    n, span = len(values) - width + 1, 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span : width - span + n])


def anchored_windows(width: int):
    """``scan`` step: a window's anchor is the string of half its length with the smallest hash in it."""
    gram = max(1, width // 2)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(batch.schema.get_field_index("text")))
            ids = batch.column(batch.schema.get_field_index("row_id")).to_numpy()
            for low in range(0, len(data) - width + 1, CHUNK):
                part = data[low : low + CHUNK + width - 1]
                hashes = PrefixHash(part)
                place = np.arange(len(part) - gram + 1)
                names = mix(hashes.of(place, place + gram))
                low_bits = U64((1 << 22) - 1)
                least = sliding_minimum((names & ~low_bits) | place.astype(U64), width - gram + 1)
                inside = np.ones(len(least), bool)
                near = offsets[np.searchsorted(offsets, low, "right") : np.searchsorted(offsets, low + len(part), "left")]
                for end in near - low:
                    inside[max(0, end - width + 1) : end] = False
                window = np.flatnonzero(inside)
                at = (least[window] & low_bits).astype(np.int64)
                yield stretches(ids, offsets[:-1] - low, window, at, names[at], hashes.of, width)

    return scan


def cut_pieces(width: int):
    """``cut`` step: the bytes under all windows of each stretch."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from piece_batches((row_id, p, text[p["start"] : p["start"] + p["n"] - 1 + width]) for row_id, text, parts in parts_of(batches) for p in parts)

    return cut


PIECE_SCHEMA = pa.schema(
    [("row_id", pa.int64()), ("start", pa.int64()), ("n", pa.int32()), ("place", pa.int32()), ("anchor", pa.int64()), ("known", pa.bool_()), ("piece", pa.binary())]
)


def piece_batches(pieces: Iterator[tuple[int, dict, bytes]], most: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows of ``PIECE_SCHEMA`` from (row_id, part, piece)."""
    while rows := list(islice(pieces, most)):
        yield pa.RecordBatch.from_pylist([{"row_id": row_id, **part, "piece": piece} for row_id, part, piece in rows], schema=PIECE_SCHEMA)


def common_extension(hashes: PrefixHash, x: np.ndarray, y: np.ndarray, width: int) -> np.ndarray:
    """Length, up to ``width``, on which the suffixes at x and y agree."""
    agreed = np.zeros(len(x), np.int64)
    step = 1 << (width.bit_length() - 1)
    while step:
        longer = np.minimum(agreed + step, width)
        agreed = np.where(hashes.of(x + agreed, x + longer) == hashes.of(y + agreed, y + longer), longer, agreed)
        step >>= 1
    return agreed


def sort_suffixes(data: np.ndarray, hashes: PrefixHash, at: np.ndarray, group: np.ndarray, width: int) -> np.ndarray:
    """Order that sorts the suffixes ``at`` by their first ``width`` bytes within each group.

    ``group`` is ascending. Merge sort from runs of one upwards: all groups merge their runs at the
    same time, and each suffix finds its place in the neighbouring run by binary search.
    """
    order = np.arange(len(at))
    first = np.searchsorted(group, group, "left")
    last = np.searchsorted(group, group, "right")
    rank = order - first
    run = 1
    while run < (last - first).max(initial=0):
        own = rank // run
        low = first + (own ^ 1) * run
        moved = np.flatnonzero(low < last)
        low, mine = low[moved], at[order[moved]]
        high = np.minimum(low + run, last[moved])
        begin, right = low.copy(), (own[moved] & 1).astype(bool)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            other, this = at[order[middle]], mine[open_]
            same = common_extension(hashes, other, this, width)
            differ = same < width
            before = right[open_].copy()  # of equal suffixes, those of the left run come first
            before[differ] = data[other[differ] + same[differ]] < data[this[differ] + same[differ]]
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        target = first[moved] + (own[moved] // 2) * 2 * run + rank[moved] % run + low - begin
        merged = order.copy()
        merged[target] = order[moved]
        order, run = merged, run * 2
    return order


def repeated_windows(pieces: pa.Table, width: int, seed: int = 1) -> pa.Table:
    """(row_id, a, b) for each piece not yet known that shares a string of ``width`` bytes with
    another piece of its anchor."""
    data, offsets = text_bytes(pieces["piece"].combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
    n = pieces["n"].to_numpy().astype(np.int64)
    piece = np.repeat(np.arange(len(n)), n)
    step = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
    at = offsets[piece] + step
    _, anchor = np.unique(pieces["anchor"].to_numpy(), return_inverse=True)
    # Equal windows hold their anchor at the same place, so only those are compared.
    group = anchor[piece] * (width + 1) + pieces["place"].to_numpy()[piece] - step
    order = np.argsort(group, kind="stable")
    piece, step, at, group = piece[order], step[order], at[order], group[order]
    hashes = PrefixHash(data, seed)
    order = sort_suffixes(data, hashes, at, group, width)
    piece, step, at = piece[order], step[order], at[order]
    pair = np.flatnonzero(group[1:] == group[:-1])
    pair = pair[hashes.of(at[pair], at[pair] + width) == hashes.of(at[pair + 1], at[pair + 1] + width)]
    twin = np.full(len(at), -1)
    twin[pair + 1], twin[pair] = pair, pair + 1
    new = ~pieces["known"].to_numpy(zero_copy_only=False)
    found = np.flatnonzero((twin >= 0) & new[piece])
    found = found[np.lexsort((step[found], piece[found]))]
    edge = piece[found][1:] != piece[found][:-1]
    low, high = found[np.append(True, edge)[: len(found)]], found[np.append(edge, True)[: len(found)]]
    raw = memoryview(np.ascontiguousarray(data))
    for i in np.concatenate((low, high)):
        x, y = at[i], at[twin[i]]
        if raw[x : x + width] != raw[y : y + width]:  # a hash collision: sort again by other hashes
            return repeated_windows(pieces, width, seed + 1)
    start = pieces["start"].to_numpy()[piece[low]]
    return pa.table({"row_id": pieces["row_id"].to_numpy()[piece[low]], "a": start + step[low], "b": start + step[high] + width})


def sorted_groups(width: int, most: int = 1 << 20):
    """``mapInArrow`` step over pieces sorted by anchor: whole groups together, about ``most`` bytes at a time."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for low in range(0, batch.num_rows, 1024):
                held.append(batch.slice(low, 1024))
                if sum(x.nbytes for x in held) >= most:
                    table = pa.Table.from_batches(held)
                    anchor = table["anchor"].to_numpy()
                    whole = int(np.searchsorted(anchor, anchor[-1], "left"))
                    if whole:
                        yield from repeated_windows(table.slice(0, whole), width).to_batches()
                        held = table.slice(whole).to_batches()
        if held:
            yield from repeated_windows(pa.Table.from_batches(held), width).to_batches()

    return sort


def window_names(width: int, unit: type = np.uint8):
    """Names of all windows of each piece, which is an array of ``unit``."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, 2048):
                batch = whole.slice(low, 2048)
                n = batch["n"].to_numpy().astype(np.int64)
                pieces = [np.frombuffer(p.as_buffer(), unit) for p in batch["piece"]]
                length = np.array([len(p) for p in pieces])
                piece = np.repeat(np.arange(len(n)), n)
                step = np.arange(len(piece)) - np.repeat(np.cumsum(n) - n, n)
                at = (np.cumsum(length) - length)[piece] + step
                start = batch["start"].to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch[c].take(pa.array(piece)) for c in ("row_id", "start")), pa.array(start[piece] + step), batch["anchor"].take(pa.array(piece)),
                        pa.array(signed(PrefixHash(np.concatenate(pieces)).of(at, at + width))), batch["known"].take(pa.array(piece)),
                    ],
                    ["row_id", "start", "window", "anchor", "name", "known"],
                )

    return names


def compare_pieces(width: int, group: int = GROUP):
    def compare(pieces: DataFrame) -> DataFrame:
        pieces = materialize(pieces)
        large = pieces.groupBy("anchor").count().where(F.col("count") > group).select("anchor")
        small = pieces.join(large, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
        return small.mapInArrow(sorted_groups(width), "row_id long, a long, b long").unionByName(
            by_window_name(pieces.join(large, "anchor", "left_semi"), width, window_names(width))
        )

    return compare


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 400, group: int = GROUP) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts anywhere else.

    Texts are compared as UTF-8; matches stay inside a row, and all are judged on the input. Returns
    the columns with the text cut, ``kept`` (binary: the remaining bytes joined), ``n_bytes``,
    ``n_removed`` and ``spans`` (the maximal removed runs, as array<struct<a, b>>). Characters
    that a cut splits are left out of the text. A null text is empty; texts under ``width`` bytes keep
    everything; rows that repeat a longer text lose it in every copy; an empty table gives an empty
    result.
    """
    carried = Carried(docs, id_col, text_col)
    spans = repeated_spans(carried.texts, width, anchored_windows(width), cut_pieces(width), "binary", compare_pieces(width, group))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, texts, sizes, removed, runs = [], [], [], [], []
            for text, found in zip(batch["text"], batch["spans"], strict=True):
                raw, spans = (text.as_py() or "").encode(), union_spans([(s["a"], s["b"]) for s in found.as_py() or []])
                edges = [0, *(x for span in spans for x in span), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)) if spans else raw)
                texts.append(kept[-1].decode(errors="ignore"))
                sizes.append(len(raw))
                removed.append(len(raw) - len(kept[-1]))
                runs.append([{"a": a, "b": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch["rest"], pa.array(texts, pa.string()), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, RUNS)],
                ["rest", "text", "kept", "n_bytes", "n_removed", "spans"],
            )

    joined = carried.frame.join(spans, "row_id", "left").select("rest", "text", "spans")
    schema = f"rest {joined.schema['rest'].dataType.simpleString()}, text string, kept binary, n_bytes long, n_removed long, spans array<struct<a:long,b:long>>"
    out = joined.mapInArrow(strip, schema)
    return carried.restore(out, **{text_col: F.col("text")}, **{c: F.col(c) for c in ("kept", "n_bytes", "n_removed", "spans")})


RUNS = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
