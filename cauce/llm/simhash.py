"""Near duplicates by SimHash fingerprints, compared bit plane by bit plane."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.operators.layout import materialize

from .arrays import U64
from .buckets import Forest, compared, largest_first
from .components import smallest_ids
from .frames import Carried

#: Rows of one bucket that a block compares at most with each other.
BUCKET = 4096
ALL = U64(2**64 - 1)


def majority_bits(hashes: np.ndarray) -> int:
    """64 bits, each set if it is set in more than half of ``hashes``."""
    total = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[low : low + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str | None, size: int) -> int:
    """SimHash of all ``size``-word shingles, repeats included; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[: max(0, len(words) - size)] + 1).tolist()]
    digest, ends = xxhash.xxh64_intdigest, ends[min(size, len(words)) - 1 :].tolist()
    return majority_bits(np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends, strict=True)), U64, len(ends)))


def fingerprints(size: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), size) for t in batch["text"]), U64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["rest"], batch["id"], pa.array(values.view(np.int64))], ["rest", "id", "bits"])

    return step


class BitPlanes:
    """64-bit values stored vertically: word w of plane b holds bit b of the values 64w to 64w+63."""

    def __init__(self, values: np.ndarray):
        words = -(-len(values) // 64)
        bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        padded = np.zeros((64, (words + 2) * 64), np.uint8)
        padded[:, : len(values)] = bits.T
        self.planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")

    def near(self, shift: int, lanes: np.ndarray, radius: int) -> np.ndarray:
        """The lanes i, among those marked, whose value differs from value i + shift in ``radius`` bits at most.

        Each lane counts its differing bits in a few counter planes. The counters start so high that
        the first bit beyond the radius carries out of the top one; a word of 64 lanes is abandoned
        once all of them have.
        """
        live = np.packbits(lanes, bitorder="little")
        live = np.append(live, np.zeros(-len(live) % 8, np.uint8)).view("<u8").copy()
        word = np.flatnonzero(live)
        live = live[word]
        digits = max(1, radius.bit_length())
        bias = 2**digits - 1 - radius
        counters = [np.full(len(word), ALL if bias >> k & 1 else U64(0)) for k in range(digits)]
        jump, bit = divmod(shift, 64)
        last = self.planes.shape[1] - 1
        for b, plane in enumerate(self.planes):
            other = plane[np.minimum(word + jump, last)]
            if bit:
                other = (other >> U64(bit)) | (plane[np.minimum(word + jump + 1, last)] << U64(64 - bit))
            carry = plane[word] ^ other
            for k, counter in enumerate(counters):
                counters[k], carry = counter ^ carry, counter & carry
            live &= ~carry
            if b % 8 == 7:
                left = np.flatnonzero(live)
                if not len(left):
                    return left
                word, live, counters = word[left], live[left], [c[left] for c in counters]
        row, lane = np.nonzero(np.unpackbits(live.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        return word[row] * 64 + lane


def near_in_blocks(radius: int):
    """``compare`` step: a spanning forest of the links in each block; a row's ``node`` is its fingerprint."""

    def compare(rows: pa.Table) -> pa.Table:
        order, size = largest_first(rows["block"].to_numpy())
        block, node = rows["block"].to_numpy()[order], rows["node"].to_numpy()[order]
        planes, forest = BitPlanes(node.view(U64)), Forest(len(order))
        for shift in range(1, int(size.max(initial=1))):
            within = int(np.searchsorted(-size, -shift, "left"))
            lanes = np.zeros(within, bool)
            lanes[: within - shift] = block[: within - shift] == block[shift:within]
            found = planes.near(shift, lanes, radius)
            forest.link(found, found + shift)
        x, root = forest.links()
        return pa.table({"a": node[x], "b": node[root]})

    return compare


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4, radius: int = 4, bands: int = 7) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by ``radius`` or fewer differing bits.

    Words are separated by ASCII white space, A-Z in lower case; a shingle is ``size`` words. Returns
    the other columns with ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest id that
    links reach). A fingerprint is cut into ``bands`` bands; two that link agree in ``bands - radius``
    of them at least, so each such choice of bands is a bucket and no link is missed.

    Null and empty texts have fingerprint 0 and link like any other; equal texts always link; rows
    with a null id are scored, but their group is named by its smallest id that is not null (null if
    there is none); an empty table gives an empty result. ``radius`` must be below ``bands``.
    """
    carried = Carried(docs, id_col, text_col)
    rest, key = carried.frame.schema["rest"].dataType.simpleString(), carried.names.index(id_col)
    marked = materialize(
        carried.frame.select("rest", F.col(f"rest.c{key}").cast("long").alias("id"), "text").mapInArrow(fingerprints(size), f"rest {rest}, id long, bits long")
    )
    classes = marked.groupBy(F.col("bits").alias("node")).agg(F.min("id").alias("id"))
    edges = [round(64 * i / bands) for i in range(bands + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(bands), bands - radius)]
    chosen = F.array(*(F.xxhash64(F.lit(i), F.col("node").bitwiseAND(F.lit(m - 2**64 if m >> 63 else m))) for i, m in enumerate(masks)))
    buckets = classes.select("node", F.explode(chosen).alias("bucket"))
    links = compared(buckets, "bucket", "node", BUCKET, near_in_blocks(radius), "a long, b long")
    out = marked.join(smallest_ids(classes, links).withColumnRenamed("node", "bits"), "bits")
    return carried.restore(out, fingerprint=F.lower(F.lpad(F.hex("bits"), 16, "0")), component_id=F.col("component_id"))
