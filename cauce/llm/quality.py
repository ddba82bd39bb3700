"""Quality rules from tokeniser fertility.

Public vocabularies were built from ordinary text, so they cut ordinary text into few, varied tokens. Each
document is measured by its characters per token, the share of bytes without a token of their own and the
entropy of its tokens. All documents of a language, or of a script where none is stated, give the bands within
which these are ordinary; documents outside are rejected. Plain counts of words, symbols and repeats are added.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.operators.layout import materialize

from .arrays import PrefixHash, U64, mix, slices, text_bytes, word_spans
from .frames import Carried
from .recompression import word_names
from .word_tokens import Vocabulary, WordTokens, tokenizer_file, word_tokens

#: Words of the windows that are counted as repeats.
WINDOW = 8
#: Different words whose tokens a task remembers.
REMEMBERED = 1_000_000
#: New words that are encoded together.
TOGETHER = 100
_OTHER_SPACE = re.compile("[\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Languages up to which their bands are sent to every task.
LANGUAGES = 10_000
#: First bytes of the UTF-8 characters of each script, both ends included. Blanks, digits and marks belong to none.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xC9)], "greek": [(0xCE, 0xCF)], "cyrillic": [(0xD0, 0xD3)], "armenian": [(0xD4, 0xD5)],
    "hebrew": [(0xD6, 0xD7)], "arabic": [(0xD8, 0xDB)], "indic": [(0xE0, 0xE0)], "han": [(0xE3, 0xE9)], "hangul": [(0xEA, 0xED)],
}
_SCRIPT = np.zeros(256, np.int64)
for _i, _ranges in enumerate(SCRIPTS.values(), 1):
    for _low, _high in _ranges:
        _SCRIPT[_low : _high + 1] = _i
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_CHARACTER = (np.arange(256) & 0xC0) != 0x80

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    "n_tokens long, chars_per_token double, chars_per_piece double, byte_share double, entropy double"
)


def repeated_words(names: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row, its words inside windows of ``WINDOW`` words that the row holds twice or more."""
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    at = np.arange(max(0, len(names) - WINDOW + 1))
    at = at[row[at] == row[at + WINDOW - 1]]
    name = PrefixHash(names).of(at, at + WINDOW) + mix(row[at].astype(U64) + U64(1))
    _, own, times = np.unique(name, return_inverse=True, return_counts=True)
    at = at[times[own] > 1]
    steps = np.bincount(at, minlength=len(names) + 1) - np.bincount(at + WINDOW, minlength=len(names) + 1)
    covered = np.append(0, np.cumsum(np.cumsum(steps)[:-1] > 0))
    return covered[rows[1:]] - covered[rows[:-1]]


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def plain_counts(data: np.ndarray, offsets: np.ndarray, rows: np.ndarray, names: np.ndarray) -> dict[str, np.ndarray]:
    """Counts over the bytes of texts laid end to end, and over the names of their words."""

    def per_row(marks: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(marks))
        return total[offsets[1:]] - total[offsets[:-1]]

    blank = (data == 32) | (data >= 9) & (data <= 13)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    scripts = np.bincount(row * (len(SCRIPTS) + 1) + _SCRIPT[data], minlength=(len(offsets) - 1) * (len(SCRIPTS) + 1)).reshape(-1, len(SCRIPTS) + 1)[:, 1:]
    return {
        "n_words": np.diff(rows), "word_chars": per_row(_CHARACTER[data] & ~blank), "n_symbols": per_row(_SYMBOL[data]),
        "n_repeat_words": repeated_words(names, rows),
        "script": np.where(scripts.any(1), np.array(list(SCRIPTS))[scripts.argmax(1)], "none"), "chars": per_row(_CHARACTER[data]),
    }


def ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``size`` of them, end to end."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


class TokenTable:
    """Tokens of many texts at once, put together from those of their words, which are known by 64-bit names.

    Of the first vocabulary it keeps how many tokens a word has, of the second their ids.
    """

    def __init__(self, words: WordTokens):
        self.words = words
        self.pools = []
        for v in words.vocabularies:
            self.pools.append((np.frombuffer(b"".join(v.tokens), np.uint8), np.cumsum(v.lengths) - v.lengths, np.array([t[:1] == b" " or t == b"\n" for t in v.tokens])))
        self.forget()

    def forget(self) -> None:
        self.names, self.place = np.zeros(0, U64), np.zeros(0, np.int64)
        self.count, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, self.words.kind)

    def encoded(self, vocabulary: int, parts: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of the words of all parts and how many each word has; None if they do not spell the parts."""
        v: Vocabulary = self.words.vocabularies[vocabulary]
        letters, begin, first = self.pools[vocabulary]
        ids = np.fromiter(chain.from_iterable(v.many(parts)), np.int64)
        if letters[ranges(begin[ids], v.lengths[ids])].tobytes() != "".join(" " + part for part in parts).encode():
            return None
        return ids, np.diff(np.append(np.flatnonzero(first[ids]), len(ids)))

    def learn(self, words: list[bytes]) -> None:
        """Add words, each with the blank or line break before it. One that its tokens do not spell gets a count of -1."""
        # Pieces write a blank as this letter, so it has no token itself.
        texts = [word.decode().replace("▁", "_") for word in words]
        parts = ["a" + "".join(texts[low : low + TOGETHER]) for low in range(0, len(texts), TOGETHER)]
        found = [self.encoded(i, parts) for i in range(2)]
        if None in found:
            each = [self.words.ids(text[1:], text[0] == "\n") for text in texts]
            a, b = ([np.frombuffer(t[i] if t else b"", self.words.kind) for t in each] for i in range(2))
            count, size = np.array([len(x) or -1 for x in a]), np.array([len(x) for x in b])
            ids = np.concatenate(b)
        else:
            (_, count), (ids, size) = found
            own = np.arange(len(size)) % (TOGETHER + 1) > 0  # but for the letter that begins each part
            ids, count, size = ids[np.repeat(own, size)], count[own], size[own]
        self.count, self.size = np.append(self.count, count), np.append(self.size, size)
        self.ids = np.append(self.ids, ids.astype(self.words.kind))

    def places(self, names: np.ndarray, spell: Callable[[np.ndarray], list[bytes]]) -> np.ndarray:
        """Where the table holds each word; ``spell`` gives those at some places of ``names``."""
        if len(self.names) > REMEMBERED:
            self.forget()
        name, first, own = np.unique(names, return_index=True, return_inverse=True)
        at = np.searchsorted(self.names, name)
        new = np.searchsorted(self.names, name, "right") == at
        if new.any():
            place = len(self.count) + np.arange(new.sum())
            self.learn(spell(first[new]))
            self.names, self.place = np.insert(self.names, at[new], name[new]), np.insert(self.place, at[new], place)
        return self.place[np.searchsorted(self.names, name)][own]

    def of_rows(
        self, texts: list[str], data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, names: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's number of tokens by the first vocabulary; the ids by the second, row by row or not, and the row of each.

        Rows that their tokens do not spell have none.
        """
        n, letters = np.diff(rows), np.append(0, np.cumsum(ends - starts))
        # Single blanks or line breaks between words, and no other white space.
        plain = (n > 0) & (np.diff(offsets) == letters[rows[1:]] - letters[rows[:-1]] + n - 1) & self.words.by_word
        plain &= np.array([_OTHER_SPACE.search(text) is None for text in texts], bool)
        row = np.repeat(np.arange(len(n)), n)
        word = np.flatnonzero(plain[row])
        row = row[word]
        broken = (data[starts[word] - 1] == 10) & (word > rows[row])

        def spell(chosen: np.ndarray) -> list[bytes]:
            own, whole = word[chosen], data.tobytes()
            return [(b"\n" if b else b" ") + whole[i:j] for b, i, j in zip(broken[chosen].tolist(), starts[own].tolist(), ends[own].tolist(), strict=True)]

        place = self.places(names[word] + broken, spell)
        strange = np.zeros(len(n), bool)
        strange[row[self.count[place] < 0]] = True
        row, place = row[~strange[row]], place[~strange[row]]
        count, size = np.bincount(row, self.count[place], len(n)).astype(np.int64), self.size[place]
        ids, row = [self.ids[ranges((np.cumsum(self.size) - self.size)[place], size)]], [np.repeat(row, size)]
        for i in np.flatnonzero(~plain):
            if texts[i] and (found := self.words.ids(texts[i].replace("▁", "_"))):
                own = np.frombuffer(found[1], self.words.kind)
                count[i] = len(found[0]) // own.itemsize
                ids.append(own)
                row.append(np.full(len(own), i))
        return count, np.concatenate(ids).astype(np.int64), np.concatenate(row)


@lru_cache(maxsize=1)
def token_table(byte_path: str, piece_path: str) -> TokenTable:
    """Kept by the Python worker from task to task, with the words that it knows."""
    return TokenTable(word_tokens(byte_path, piece_path))


def token_entropy(ids: np.ndarray, row: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Bits per token of each row's own distribution of tokens, given the row of each token and the tokens of each row."""
    key, times = np.unique(row << 32 | ids, return_counts=True)
    share = times / size[key >> 32]
    return np.bincount(key >> 32, -share * np.log2(share), len(size))


def measure(byte_vocabulary: str, piece_vocabulary: str):
    """``mapInArrow`` step from (rest, text) to (rest, ``MEASURES``)."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_table(byte_vocabulary, piece_vocabulary)
        pieces = table.words.vocabularies[1]
        strange = pieces.fallback & np.array([bool(t.strip()) for t in pieces.tokens])
        for whole in batches:
            _, bounds = text_bytes(whole["text"])
            for first, last in slices(bounds, 1 << 20):
                batch = whole.slice(first, last - first)
                data, offsets = text_bytes(batch["text"])
                texts = [t or "" for t in batch["text"].to_pylist()]
                starts, ends, rows = word_spans(data, offsets)
                names = word_names(data, starts, ends)
                found = plain_counts(data, offsets, rows, names)
                n_bytes, ids, row = table.of_rows(texts, data, offsets, starts, ends, rows, names)
                n, unknown = np.bincount(row, minlength=len(texts)), np.bincount(row[strange[ids]], minlength=len(texts))
                with np.errstate(invalid="ignore", divide="ignore"):
                    values = {
                        **found, "n_dup_lines": np.array([repeated_lines(t) for t in texts], np.int64), "n_tokens": n,
                        "chars_per_token": found["chars"] / n_bytes, "chars_per_piece": found["chars"] / n,
                        "byte_share": unknown / n, "entropy": token_entropy(ids, row, n),
                    }
                added = [c.split()[0] for c in MEASURES.split(", ")]
                columns = [pa.array(values[c], mask=(n == 0) if c in ("chars_per_token", "chars_per_piece", "byte_share", "entropy") else None) for c in added]
                yield pa.RecordBatch.from_arrays([batch["rest"], *columns], ["rest", *added])

    return step


def judge_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str | None = "lang",
    byte_vocabulary: str | None = None, piece_vocabulary: str | None = None, spread: float = 2.0, least_entropy: float = 0.8,
) -> DataFrame:
    """The other columns with the counts of ``MEASURES``, ``base_failed``, ``rejected_by`` and ``kept``.

    Vocabularies are files on every executor: a byte-level one (JSON) and one of pieces with byte fallback; by
    default those in the folder that TOKENIZER_DIR names. The bands of a language reach ``spread`` times the
    distance between its quartiles beyond them, and further for short texts, whose figures vary more:

    - ``fertility``: characters per token lie outside the band by both vocabularies;
    - ``bytes``: the share of bytes without a token lies above the band;
    - ``entropy``: the tokens vary less than ``least_entropy`` times the language's median, or, in a text too
      short for that, than as many different tokens would.

    ``base_failed`` marks texts under 20 words and those of which repeated windows of eight words make up over
    30%. A null or empty text has no tokens, so only that rule judges it. Repeated rows are judged alike; an
    empty table gives an empty result. Without ``lang_col``, or where it is null, the script decides.
    """
    carried = Carried(docs, id_col, text_col)
    frame = carried.frame.select("rest", "text")
    step = measure(byte_vocabulary or tokenizer_file("byte_bpe_50k.json"), piece_vocabulary or tokenizer_file("piece_bpe_32k.model"))
    measured = frame.mapInArrow(step, f"rest {frame.schema['rest'].dataType.simpleString()}, {MEASURES}")
    stated = F.lower(F.col(f"rest.c{carried.names.index(lang_col)}").cast("string")) if lang_col in carried.names else F.lit(None)
    measured = materialize(measured.withColumn("language", F.coalesce(stated, "script")))

    figures = ("chars_per_token", "chars_per_piece", "byte_share", "entropy")
    bands = measured.where("n_tokens > 0").groupBy("language").agg(
        *(F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(f"{c}_band") for c in figures)
    )
    bands = materialize(bands)
    if bands.count() <= LANGUAGES:  # documents of one language then need not meet in one task
        bands = F.broadcast(bands)
    chance = 1 / F.sqrt("n_tokens")

    def outside(c: str) -> Column:
        low, middle, high = (F.col(f"{c}_band")[i] for i in range(3))
        room = F.greatest(spread * (high - low), 0.05 * middle) + middle * chance
        return ~F.col(c).between(low - room, high + room)

    low, high = F.col("byte_share_band")[0], F.col("byte_share_band")[2]
    rules = {
        "fertility": outside("chars_per_token") & outside("chars_per_piece"),
        "bytes": F.col("byte_share") > high + F.greatest(spread * (high - low), F.lit(0.02)) + chance,
        "entropy": F.col("entropy") < least_entropy * F.least(F.col("entropy_band")[1], F.log2("n_tokens")),
    }
    judged = (
        measured.join(bands, "language", "left")
        .withColumn("base_failed", F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words"))
        .withColumn("rejected_by", F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in rules.items()))))
        .withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
    )
    added = [c.split()[0] for c in MEASURES.split(", ")] + ["base_failed", "rejected_by", "kept"]
    return carried.restore(judged, **{c: F.col(c) for c in added})
