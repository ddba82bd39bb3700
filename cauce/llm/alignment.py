"""Alignment of the tokens that two vocabularies make of one text.

Where a token of each ends at the same byte, the text is cut into groups. In most groups one token of either
vocabulary spells the same bytes. An array from each id of the first to the id of the second with its bytes
recognises those, and they are counted in vectors as long as the vocabulary; only the pairs of other groups are
counted by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.operators.layout import materialize

from .frames import Carried
from .word_tokens import WordTokens, tokenizer_file, word_tokens

#: Most frequent irregular pairs whose counts every task knows; those of the others are joined.
FREQUENT = 1 << 16
#: Rows with other pairs up to which their sums are sent to every task.
FEW = 200_000
#: Rows whose tokens are laid end to end at a time.
ROWS = 256


def same_bytes(words: WordTokens) -> np.ndarray:
    """For each id of the first vocabulary, the id of the second with the same bytes, or -1."""
    first, second = words.vocabularies
    ids = {token: i for i, token in enumerate(second.tokens) if second.fallback[i]}
    ids |= {token: i for i, token in enumerate(second.tokens) if not second.fallback[i]}
    return np.array([ids.get(token, -1) if token else -1 for token in first.tokens], np.int64)


@dataclass
class Groups:
    """The groups of a few texts. ``a`` and ``b`` are all ids, ``last_a`` and ``last_b`` the place of each
    group's last token, ``rows`` the first group of each text; ``plain`` marks groups of two equal tokens."""

    a: np.ndarray
    b: np.ndarray
    last_a: np.ndarray
    last_b: np.ndarray
    rows: np.ndarray
    plain: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, words: WordTokens, same: np.ndarray) -> Groups:
        (a, size), (b, _) = (words.numbers(batch[c].to_pylist()) for c in ("a", "b"))
        # Both spell the same bytes, so the ends of texts coincide as well.
        end_a, end_b = (np.cumsum(v.lengths[ids]) for v, ids in zip(words.vocabularies, (a, b), strict=True))
        at = np.searchsorted(end_b, end_a)
        last_a = np.flatnonzero(end_b[at] == end_a) if len(a) else at
        last_b = at[last_a]
        alone = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
        return cls(a, b, last_a, last_b, np.searchsorted(last_a, size), alone & (same[a[last_a]] == b[last_b]))

    def pairs(self) -> np.ndarray:
        """The linked ids of each group as one number."""
        return self.a[self.last_a] << 32 | self.b[self.last_b]

    def texts(self) -> pa.Array:
        """Each text's groups, as in ``a1,a2|b1;a3|b2,b3``."""
        ids = np.concatenate((self.a, self.b))
        # A group's tokens of the first vocabulary come before those of the second.
        group = np.concatenate([2 * np.repeat(np.arange(len(last)), np.diff(last, prepend=-1)) + k for k, last in enumerate((self.last_a, self.last_b))])
        order = np.argsort(group, kind="stable")
        ids, group = ids[order], group[order]
        mark = np.where(np.diff(group, prepend=-1) == 0, 0, 1 + group % 2)
        ends = np.append(0, self.last_a + self.last_b + 2)[self.rows]
        mark[ends[:-1][ends[1:] > ends[:-1]]] = 3
        parts = pc.binary_join_element_wise(pa.array([",", ";", "|", ""]).take(pa.array(mark)), pa.array(ids).cast(pa.string()), "")
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts), "")


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, ROWS):
            yield batch.slice(low, ROWS)


def align_tokens(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", byte_vocabulary: str | None = None, piece_vocabulary: str | None = None,
) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) with those of one of pieces (B) over a blank and each text.

    Vocabularies are files on every executor, by default those in the folder that TOKENIZER_DIR names. A link
    joins the last tokens of a group, and its count is how often the corpus links their ids. Returns the other
    columns with ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose count no other A id reaches
    with that B id), ``count_sum`` (over the links) and ``groups``. Texts that are null, empty or not spelled by
    their tokens have none. Every copy of a repeated row counts; an empty table gives an empty result.
    """
    paths = byte_vocabulary or tokenizer_file("byte_bpe_50k.json"), piece_vocabulary or tokenizer_file("piece_bpe_32k.model")
    carried = Carried(docs, id_col, text_col)
    frame = carried.frame.select("rest", "text")
    rest = f"rest {frame.schema['rest'].dataType.simpleString()}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [ids or (b"", b"") for ids in word_tokens(*paths).of_all(batch["text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["rest"], *(pa.array([f[k] for f in found], pa.binary()) for k in (0, 1))], ["rest", "a", "b"])

    # The written rows keep their number, so copies stay apart when irregular links are joined.
    tokens = materialize(frame.mapInArrow(encode, f"{rest}, a binary, b binary").withColumn("row", F.monotonically_increasing_id()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(*paths)
        same = same_bytes(words)
        vector = np.zeros(len(same), np.int64)
        for batch in small_batches(batches):
            groups = Groups.of(batch, words, same)
            vector += np.bincount(groups.a[groups.last_a[groups.plain]], minlength=len(same))
            pair, times = np.unique(groups.pairs()[~groups.plain], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(times), pa.array(np.zeros(len(pair), bool))], ["pair", "times", "plain"])
        used = np.flatnonzero(vector)
        yield pa.RecordBatch.from_arrays([pa.array(used << 32 | same[used]), pa.array(vector[used]), pa.array(np.ones(len(used), bool))], ["pair", "times", "plain"])

    counts = materialize(
        tokens.select("a", "b").mapInArrow(count, "pair long, times long, plain boolean")
        .groupBy("pair").agg(F.sum("times").alias("times"), F.max("plain").alias("plain")).withColumn("b", F.expr("pair & 4294967295"))
    )
    # No more rows than the vocabularies have ids, and FREQUENT more.
    most = counts.groupBy("b").agg(F.max("times").alias("times")).toArrow()
    plain = counts.where("plain").select("pair", "times").toArrow()
    often = counts.where("NOT plain").orderBy(F.desc("times"), "pair").limit(FREQUENT).select("pair", "times").toArrow()
    highest = np.zeros(int(max(most["b"].to_pylist(), default=0)) + 1, np.int64)
    highest[most["b"].to_numpy()] = most["times"].to_numpy()
    known, times = (np.concatenate((plain[c].to_numpy(), often[c].to_numpy(), [-1] if c == "pair" else [0])) for c in ("pair", "times"))
    known, times = known[order := np.argsort(known)], times[order]
    shared = tokens.sparkSession.sparkContext.broadcast((known, times, highest))

    def look_up(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, 0 where it has to be joined, and whether it is its B id's highest."""
        known, times, highest = shared.value
        at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
        found = np.where(known[at] == pairs, times[at], 0)
        return found, (found > 0) & (found == highest[pairs & 0xFFFFFFFF])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(*paths)
        same = same_bytes(words)
        for batch in small_batches(batches):
            groups = Groups.of(batch, words, same)
            pairs = groups.pairs()
            own = np.flatnonzero(look_up(pairs)[0] == 0)
            row = batch["row"].to_numpy()[np.searchsorted(groups.rows, own, "right") - 1]
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(pairs[own])], ["row", "pair"])

    highest_of = counts.groupBy("b").agg(F.max("times").alias("highest"))
    joined = materialize(
        tokens.select("row", "a", "b").mapInArrow(rare, "row long, pair long")
        .join(counts.where("NOT plain").join(F.broadcast(highest_of), "b"), "pair")
        .groupBy("row").agg(F.sum("times").alias("more"), F.sum(F.expr("int(times = highest)")).alias("more_best"))
    )

    if joined.count() <= FEW:  # the tokens then stay where they are
        joined = F.broadcast(joined)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(*paths)
        same = same_bytes(words)
        for batch in small_batches(batches):
            groups = Groups.of(batch, words, same)
            found, best = look_up(groups.pairs())
            sums = [np.diff(np.append(0, np.cumsum(x))[groups.rows]) for x in (best, found)]
            more = [batch[c].fill_null(0).to_numpy() for c in ("more_best", "more")]
            n = [np.diff(words.numbers(batch[c].to_pylist())[1]) for c in ("a", "b")]
            columns = [*n, np.diff(groups.rows), np.diff(groups.rows), sums[0] + more[0], sums[1] + more[1]]
            yield pa.RecordBatch.from_arrays([batch["rest"], *map(pa.array, columns), groups.texts()], ["rest", *added])

    added = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    schema = ", ".join([rest, *(f"{c} long" for c in added[:-1]), "groups string"])
    return carried.restore(tokens.join(joined, "row", "left").drop("row").mapInArrow(score, schema), **{c: F.col(c) for c in added})
