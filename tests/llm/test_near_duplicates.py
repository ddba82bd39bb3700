"""Fingerprint and vector links against comparison of all pairs."""

import math
import random

import numpy as np
import pytest
import xxhash

from cauce.llm import buckets, simhash
from cauce.llm.arrays import U64
from cauce.llm.embeddings import link_embeddings


def smallest_reached(near):
    """For each row, the smallest row reachable over the links ``near``."""
    root = list(range(len(near)))
    for _ in near:
        new = [min(root[j] for j in (i, *near[i])) for i in range(len(near))]
        if new == root:
            break
        root = new
    return root


def simple_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 5)
    rng = random.Random(2)
    base = [" ".join(rng.choices(["ab", "Cd", "é", "fgh", "i"], k=120)) for _ in range(4)]
    rows = [None, "", "one", "a b c", *base, *base]
    for text in base * 12:
        words = text.split()
        words[rng.randrange(120)] = "new"
        rows.append("\n".join(words))
    prints = [simple_fingerprint(t) for t in rows]
    near = [[j for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4] for p in prints]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = sorted(simhash.simhash_components(table).collect())
    assert [int(r.fingerprint, 16) for r in got] == prints
    assert [r.component_id for r in got] == smallest_reached(near)


@pytest.mark.parametrize("radius", [0, 3, 4, 9])
def test_bit_planes(radius):
    rng = np.random.default_rng(radius)
    values = np.repeat(rng.integers(0, 2**63, 40, dtype=U64), 5) ^ (U64(1) << rng.integers(0, 63, 200).astype(U64)) * U64(radius // 2)
    for shift in (1, 5, 64, 130):
        lanes = np.arange(200 - shift) % 7 > 0
        want = [i for i in range(200 - shift) if lanes[i] and (int(values[i]) ^ int(values[i + shift])).bit_count() <= radius]
        assert simhash.BitPlanes(values).near(shift, lanes, radius).tolist() == want


def test_vector_links(spark, monkeypatch):
    monkeypatch.setattr("cauce.llm.embeddings.BUCKET", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 32))
    rows = [(i, [float(x) for x in centres[i % 12] + rng.normal(size=32) * 0.12], i % 2) for i in range(150)]
    rows += [(150 + i, rows[i][1], rows[i][2]) for i in range(20)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [math.nan] * 32, 1), (903, [None] * 32, 1), (904, rows[0][1], None), (905, [1.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in link_embeddings(table).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array([r[2] for r in rows])[:, None] == np.array([r[2] for r in rows]))
    want = linked.sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum() > 0
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)


def test_large_buckets_meet_in_parts(spark):
    """Every pair of a bucket meets once, however the bucket is cut."""
    import pyarrow as pa

    def pairs(rows):
        found = []
        rows = rows.to_pylist()
        for i, x in enumerate(rows):
            for y in rows[i + 1 :]:
                if x["block"] == y["block"] and (x["own"] or x["part"] != y["part"]):
                    found.append({"a": min(x["node"], y["node"]), "b": max(x["node"], y["node"])})
        return pa.Table.from_pylist(found, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    rows = spark.range(40).selectExpr("id AS node", "id DIV 30 AS bucket")
    got = sorted((r.a, r.b) for r in buckets.compared(rows, "bucket", "node", 6, pairs, "a long, b long").collect())
    assert got == [(a, b) for a in range(40) for b in range(a + 1, 40) if a // 30 == b // 30]
