"""Packing of tokenized documents into training sequences by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.operators.layout import materialize

from .frames import Carried

#: Pieces that one task packs together.
GROUP = 100_000
#: Words whose tokens a task remembers.
REMEMBERED = 1_500_000


#: How byte-level tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Byte-level tokens as bytes: printable Latin-1 letters stand for themselves, and the others, in
    order, for the bytes left over."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    return {bytes(letters[c] for c in token): rank for token, rank in vocabulary.items()}


class TokenBytes(dict):
    """Token ids, as little-endian 32-bit bytes, of texts put together from words seen before.

    A blank or line break between two other characters always starts a new token of a byte-level
    tokenizer, so such words can be encoded apart. Texts with other white space are encoded whole.
    The merges run in ``tiktoken``, which gives the same ids sooner; texts that may hold one of the
    tokenizer's special tokens go to ``tokenizers``.
    """

    def __init__(self, path: str):
        import json

        import tiktoken
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        if stated["normalizer"] or (stated["pre_tokenizer"] or {}).get("type") != "ByteLevel" or stated["pre_tokenizer"].get("add_prefix_space"):
            raise ValueError("a byte-level tokenizer without normalizer or added blank is needed")
        self.special = [t["content"] for t in stated["added_tokens"]]
        words = {t: i for t, i in stated["model"]["vocab"].items() if t not in self.special}
        self.encode = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=byte_ranks(words), special_tokens={}).encode_ordinary

    def ids(self, text: str) -> bytes:
        return np.array(self.encode(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.ids(word if word[:1] == "\n" else " " + word)
        return ids

    def of(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        flat = text.replace("\n", " ")
        if not text or " ".join(flat.split()) != flat:
            return self.ids(text)
        if len(self) > REMEMBERED:
            self.clear()
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.ids(first) + b"".join(map(self.__getitem__, rest))


def token_pieces(path: str, capacity: int, end_id: int, with_ids: bool):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = TokenBytes(path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for i, text in enumerate(batch["text"]):
                ids = tokens.of(text.as_py() or "") + end
                total, start = len(ids) // 4, 0
                stop = total % capacity or capacity
                while start < total:
                    part = ids[4 * start : 4 * stop]
                    rows.append((i, len(rows), start, stop - start, zlib.crc32(part), part if with_ids else None))
                    start, stop = stop, stop + capacity
            source, _, start, length, crc, part = zip(*rows, strict=True) if rows else [()] * 6
            source = np.array(source, np.int64)
            piece = np.arange(len(source)) - np.searchsorted(source, source)
            yield pa.RecordBatch.from_arrays(
                [batch["rest"].take(pa.array(source)), pa.array(piece.astype(np.int32)), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()), pa.array(part, pa.binary())],
                ["rest", "piece", "start", "length", "ids_crc32", "ids"],
            )

    return step


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each piece.

    A piece goes where the sum over all gaps of (open bins with that gap) squared becomes smallest;
    of equal choices, into the fullest bin. Long pieces come first, which leaves the short ones to
    close the gaps.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_ = np.zeros(capacity + 1, np.int64)  # open bins by gap
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    made = 0
    for i in order:
        size = int(lengths[i])
        # Twice the change of the sum, less 2: a used gap g loses 2 open[g] - 1, a new gap gains 2 open[g] + 1.
        gain = open_[: capacity + 1 - size] - open_[size:]
        gain[0] -= 1 + open_[0]
        gain[open_[size:] == 0] = len(lengths) + 1
        gain[-1] = open_[capacity - size] + 1 if size < capacity else 0  # a bin of its own
        gap = size + int(np.argmin(gain))
        if gap == capacity:
            bin_, made = made, made + 1
        else:
            bin_ = waiting[gap].pop()
            open_[gap] -= 1
        bins[i], offsets[i] = bin_, capacity - gap
        if gap > size:
            waiting[gap - size].append(bin_)
            open_[gap - size] += 1
    return bins, offsets


def pack_group(capacity: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            bins, offsets = sum_of_squares(table["length"].to_numpy(), capacity)
            sequence = (TaskContext.get().partitionId() << 32) + bins
            yield from table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets)).to_batches()

    return step


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenize every text, close it with ``end_id`` and pack all into sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file on every executor. Only longer
    documents are cut, into full pieces after a first one that holds the remainder. Returns the other
    columns for each piece, with ``piece``, ``start``, ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit numbers), ``sequence_id``, ``offset`` and, if asked for, ``ids`` as those
    bytes. A null or empty text is the end token alone; repeated rows are packed each; an empty table
    gives an empty result. Tasks pack about ``GROUP`` pieces each, so a group wastes at most the few
    sequences it leaves open.
    """
    carried = Carried(docs, id_col, text_col)
    frame = carried.frame.select("rest", "text")
    schema = f"rest {frame.schema['rest'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, ids binary"
    pieces = materialize(frame.mapInArrow(token_pieces(tokenizer, capacity, end_id, with_ids), schema))
    groups = -(-pieces.count() // GROUP) or 1
    packed = pieces.repartition(groups).mapInArrow(pack_group(capacity), schema + ", sequence_id long, offset long")
    names = ("piece", "start", "length", "ids_crc32", "sequence_id", "offset", *(["ids"] if with_ids else []))
    return carried.restore(packed, **{c: F.col(c) for c in names})
