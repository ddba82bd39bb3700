"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation of the principal axes, learned so that its signs are balanced and lose little, turns each
vector into a binary code. A table for each stretch of the code holds the vectors that agree there;
those within reach in the whole code are compared by their original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.operators.layout import materialize

from .arrays import U64
from .buckets import Forest, compared, largest_first
from .components import smallest_ids
from .frames import Carried

BUCKET = 2048


def fit_rotation(vectors: np.ndarray, bits: int, rounds: int = 50, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """(mean, projection): codes are the signs of (vector - mean) @ projection.

    In turn, the codes are set to the signs of the rotated axes and the rotation to the one that
    brings the axes closest to the codes.
    """
    mean = vectors.mean(0)
    _, _, axes = np.linalg.svd(vectors - mean, full_matrices=False)
    axes = axes[:bits].T
    flat = (vectors - mean) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(flat.T @ np.where(flat @ rotation >= 0, 1.0, -1.0))
        rotation = left @ right
    return mean, axes @ rotation


def unit(vectors: pa.Array, size: int) -> np.ndarray:
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(size: int, table_bits: int, radius: int, threshold: float):
    """``compare`` step: for each linked row of a block, its node, a node it is joined to and the number
    of rows that its links stand for. A pair counts only in the first table where it meets."""

    def compare(rows: pa.Table) -> pa.Table:
        order, sizes = largest_first(rows["block"].to_numpy())
        block, node, copies, code, table, part = (rows[c].to_numpy()[order] for c in ("block", "node", "copies", "code", "table", "part"))
        own, code = rows["own"].to_numpy()[order], code.view(U64)
        vectors, forest, links = unit(rows["vector"].combine_chunks(), size)[order], Forest(len(order)), np.zeros(len(order), np.int64)
        earlier = U64(1) << (table * table_bits).astype(U64)
        for shift in range(1, int(sizes.max(initial=1))):
            within = int(np.searchsorted(-sizes, -shift, "left"))
            x = np.flatnonzero((block[: within - shift] == block[shift:within]) & (own[: within - shift] | (part[: within - shift] != part[shift:within])))
            differ = code[x] ^ code[x + shift]
            x = x[np.bitwise_count(differ) <= radius]
            x = x[first_table(code[x] ^ code[x + shift], table_bits) == table[x]]
            x = x[np.einsum("ij,ij->i", vectors[x], vectors[x + shift]) >= threshold]
            links[x] += copies[x + shift]
            links[x + shift] += copies[x]
            forest.link(x, x + shift)
        found = np.flatnonzero(links)
        return pa.table({"a": node[found], "b": node[forest.find(found)], "links": links[found]})

    return compare


def first_table(differ: np.ndarray, table_bits: int) -> np.ndarray:
    """The first stretch of ``table_bits`` bits without a difference."""
    first = np.full(len(differ), 64)
    for table in reversed(range(64 // table_bits)):
        first[(differ >> U64(table * table_bits)) & U64((1 << table_bits) - 1) == 0] = table
    return first


def link_embeddings(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", threshold: float = 0.93, table_bits: int = 8, radius: int = 18, sample: int = 20_000
) -> DataFrame:
    """Link vectors of one label whose cosine is ``threshold`` or more.

    Returns the other columns with ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id that links reach) and ``kept`` (whether that is the row's own). The rotation is fitted
    on at most ``sample`` vectors, taken by hash; every row is indexed. Tables of ``table_bits`` bits
    find nearly all links: raise the bits with the logarithm of the rows of a label.

    Rows link with nothing if their label is null or their vector is null, zero, holds null or
    non-finite parts, or has another length than most of the sample. Equal vectors are compared once
    and count for each of their rows.
    """
    carried = Carried(rows, id_col, vector_col, "array<double>")
    label, id_ = (F.col(f"rest.c{carried.names.index(c)}") for c in (label_col, id_col))
    sound = label.isNotNull() & (F.size("text") > 0) & F.exists("text", lambda x: x != 0) & F.forall("text", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    marked = materialize(carried.frame.select("rest", "text", id_.cast("long").alias("id"), F.when(sound, F.xxhash64(label, "text")).alias("node"), F.xxhash64(label).alias("group")))
    classes = materialize(
        marked.where("node IS NOT NULL").groupBy("node")
        .agg(F.first("group").alias("group"), F.first("text").alias("vector"), F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    taken = classes.select("node", "vector").orderBy("node").limit(sample).toArrow()["vector"].combine_chunks()
    sizes = np.bincount(taken.value_lengths().to_numpy(zero_copy_only=False).astype(int), minlength=1)
    size = int(sizes.argmax()) or 1
    fitted = unit(taken.filter(pa.compute.equal(taken.value_lengths(), size)), size)
    mean, projection = fit_rotation(fitted, min(size, 64)) if len(fitted) else (np.zeros(size), np.eye(size)[:, :64])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = np.zeros((batch.num_rows, 64), np.uint8)
            signs[:, : projection.shape[1]] = (unit(batch["vector"], size) - mean) @ projection >= 0
            code = np.packbits(signs, axis=1, bitorder="little").view("<i8").ravel()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(code)], [*batch.schema.names, "code"])

    indexed = classes.where(F.size("vector") == size).select("node", "group", "copies", "vector").mapInArrow(encode, "node long, group long, copies long, vector array<double>, code long")
    tables = -(-min(size, 64) // table_bits)
    buckets = indexed.withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(tables - 1)))).withColumn(
        "bucket", F.expr(f"xxhash64(group, table, shiftrightunsigned(code, table * {table_bits}) & {(1 << table_bits) - 1}L)")
    )
    found = materialize(compared(buckets.drop("group"), "bucket", "node", BUCKET, near_vectors(size, table_bits, radius, threshold), "a long, b long, links long"))
    direct = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = smallest_ids(classes.select("node", "id"), found).join(classes.select("node", "copies"), "node").join(direct, "node", "left")
    out = marked.join(named, "node", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return carried.restore(
        out, **{vector_col: F.col("text")}, n_links=F.expr("coalesce(copies - 1 + coalesce(links, 0), 0)"), component_id=F.col("component_id"), kept=F.expr("component_id <=> id")
    )
