"""Removal of long word sequences that a corpus repeats, by recompression.

Words are named by hashes. A round names every run of one symbol and then every pair of a left and
a right symbol, where a bit of the symbol's own name says on which side it stands. The names depend
on content alone, so they are global without a shared dictionary: equal word sequences get the same
symbols everywhere but near their ends. Each window of words is filed under high-level symbols from
its interior; Spark brings equal ones together, which reveals the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import PrefixHash, U64, mix, slices, text_bytes, word_spans
from .frames import Carried
from .repeats import by_window_name, parts_of, repeated_spans, stretches, union_spans
from .suffix_dedup import RUNS, piece_batches, window_names

ROUNDS = 2
#: Neighbouring symbols that name a window together.
SYMBOLS = 3
#: Words handled at a time.
CHUNK = 1 << 16
_LOW = U64((1 << 20) - 1)


def word_names(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit name for each word."""
    out = np.zeros(len(starts), U64)
    for low in range(0, len(starts), CHUNK):
        a, b = starts[low : low + CHUNK], ends[low : low + CHUNK]
        out[low : low + CHUNK] = mix(PrefixHash(data[a[0] : b[-1]]).of(a - a[0], b - a[0]) + (b - a).astype(U64))
    return out


def compress_runs(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names after runs of one symbol became one, the first old symbol of each, and old to new places."""
    new = np.ones(len(names), bool)
    new[1:] = names[1:] != names[:-1]
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(names))).astype(U64)
    named = names[first]
    return np.where(length > 1, mix(named + length * U64(0x632BE59BD9B4E019)), named), first, np.cumsum(new) - 1


def compress_pairs(names: np.ndarray, round_: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`compress_runs` for pairs of a left and a right symbol; also which symbols are left ones."""
    left = (mix(names + U64(round_ + 1)) >> U64(63)).astype(bool)
    second = np.zeros(len(names), bool)
    second[1:] = left[:-1] & ~left[1:]
    first = np.flatnonzero(~second)
    named = names[first]
    paired = np.flatnonzero(np.append(second[1:], False)[first])
    named[paired] = mix(named[paired] * U64(0xD1342543DE82EF95) + names[first[paired] + 1])
    return named, first, np.cumsum(~second) - 1, left


def range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Minimum of values[low..high], both ends included."""
    out = np.empty(len(low), values.dtype)
    length, span = high - low + 1, 1
    while True:
        own = np.flatnonzero((length >= span) & (length < 2 * span))
        out[own] = np.minimum(values[low[own]], values[high[own] - span + 1])
        span *= 2
        if span > length.max(initial=0):
            return out
        values = np.minimum(values[: -span // 2], values[span // 2 :])


def interior_symbols(names: np.ndarray, window: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``width`` words, the first word and the name of the symbols it is filed under.

    ``low`` and ``high`` bound the symbols that the window's own words determine. What stands at
    either end may be joined to words outside, so each round gives up the outermost run, and the
    outermost symbol where it could pair with one beyond.
    """
    low, high = window, window + width - 1
    begins = np.arange(len(names))
    need = min(SYMBOLS, width)
    at, anchor = np.zeros(len(window), np.int64), np.zeros(len(window), U64)
    levels = [(names, begins, low, high)]
    for round_ in range(ROUNDS):
        names, first, place = compress_runs(names)
        begins = begins[first]
        low, high = place[low] + 1, place[high] - 1
        empty = high < low
        low, high = np.where(empty, 0, low), np.where(empty, 0, high)
        names, first, place, left = compress_pairs(names, round_)
        begins = begins[first]
        low, high = place[low] + ~left[low], place[high] - left[high]
        high = np.where(empty, -1, high)
        levels.append((names, begins, low, high))
        low, high = np.clip(low, 0, len(names) - 1), np.clip(high, 0, len(names) - 1)
    todo = np.arange(len(window))
    for level, (names, begins, low, high) in reversed(list(enumerate(levels))):
        own = todo[high[todo] - low[todo] + 1 >= need]
        todo = todo[high[todo] - low[todo] + 1 < need]
        if len(own):
            joined = np.full(len(names) - need + 1, U64(level))
            for k in range(need):
                joined = mix(joined + names[k : k + len(joined)])
            least = range_minimum((joined & ~_LOW) | np.arange(len(joined), dtype=U64), low[own], high[own] - need + 1)
            symbol = (least & _LOW).astype(np.int64)
            at[own], anchor[own] = begins[symbol], joined[symbol]
    return at, anchor


def compressed_windows(width: int):
    """``scan`` step: files the word windows of each text under their interior symbols."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            ids = batch["row_id"].to_numpy()
            for first, last in slices(offsets, 1 << 20):
                part = data[offsets[first] : offsets[last]]
                starts, ends, rows = word_spans(part, offsets[first : last + 1] - offsets[first])
                names = word_names(part, starts, ends)
                for low in range(0, len(names) - width + 1, CHUNK):
                    chunk = names[low : low + CHUNK + width - 1]
                    inside = np.ones(len(chunk) - width + 1, bool)
                    for end in rows[np.searchsorted(rows, low, "right") : np.searchsorted(rows, low + len(chunk), "left")] - low:
                        inside[max(0, end - width + 1) : end] = False
                    window = np.flatnonzero(inside)
                    if len(window):
                        at, anchor = interior_symbols(chunk, window, width)
                        yield stretches(ids[first:last], rows[:-1] - low, window, at, anchor, PrefixHash(chunk).of, width)

    return scan


def cut_words(width: int):
    """``cut`` step: the names of the words under all windows of each stretch."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict, bytes]]:
        for row_id, text, parts in parts_of(batches):
            data = np.frombuffer(text, np.uint8)
            names = word_names(data, *word_spans(data, np.array([0, len(data)]))[:2])
            for p in parts:
                yield row_id, p, names[p["start"] : p["start"] + p["n"] - 1 + width].tobytes()

    return lambda batches: piece_batches(named(batches))


def drop_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 35) -> DataFrame:
    """Remove every word covered by ``width`` consecutive words whose sequence also starts anywhere else.

    Words are separated by ASCII white space and compared unchanged; windows stay inside a row and
    are judged on the input. Returns the other columns with ``kept`` (the remaining words joined by
    one blank), ``n_words``, ``n_removed`` and ``spans`` (maximal removed runs of words, as
    array<struct<a, b>>). A null text has no words; texts under ``width`` words keep all of them;
    rows that repeat a longer text lose it in every copy; an empty table gives an empty result.
    """
    carried = Carried(docs, id_col, text_col)
    spans = repeated_spans(
        carried.texts, width, compressed_windows(width), cut_words(width), "binary",
        lambda pieces: by_window_name(pieces, width, window_names(width, np.uint64)),
    )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, runs = [], [], [], []
            for text, found in zip(batch["text"], batch["spans"], strict=True):
                words, spans = (text.as_py() or "").encode().split(), union_spans([(s["a"], s["b"]) for s in found.as_py() or []])
                sizes.append(len(words))
                for a, b in reversed(spans):
                    del words[a:b]
                kept.append(b" ".join(words).decode())
                removed.append(sizes[-1] - len(words))
                runs.append([{"a": a, "b": b} for a, b in spans])
            yield pa.RecordBatch.from_arrays(
                [batch["rest"], pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, RUNS)],
                ["rest", "kept", "n_words", "n_removed", "spans"],
            )

    joined = carried.frame.join(spans, "row_id", "left").select("rest", "text", "spans")
    schema = f"rest {joined.schema['rest'].dataType.simpleString()}, kept string, n_words long, n_removed long, spans array<struct<a:long,b:long>>"
    out = joined.mapInArrow(strip, schema)
    return carried.restore(out, **{c: F.col(c) for c in ("kept", "n_words", "n_removed", "spans")})
