"""Repeat removal against a direct count of all windows."""

import random
from collections import Counter

import pytest

from cauce.llm.recompression import drop_repeated_words
from cauce.llm.repeats import with_shared_anchor
from cauce.llm.suffix_dedup import drop_repeated_strings


def kept(units, width):
    """What is left of each sequence, by counting every window."""
    seen = Counter(u[i : i + width] for u in units for i in range(len(u) - width + 1))
    out = []
    for u in units:
        covered = {k for i in range(len(u) - width + 1) if seen[u[i : i + width]] > 1 for k in range(i, i + width)}
        out.append([x for k, x in enumerate(u) if k not in covered])
    return out


def texts(letters, joint, seed):
    rng = random.Random(seed)
    shared = [rng.choices(letters, k=80) for _ in range(6)]
    made = [
        joint.join(w for _ in range(4) for w in (rng.choice(shared)[rng.randrange(60) :] if rng.random() < 0.7 else rng.choices(letters, k=20)))
        for _ in range(40)
    ]
    return [None, "", " \t", joint.join(["a"] * 90), made[0], *made]


@pytest.mark.parametrize(("width", "letters", "group"), [(7, ["ab", "ba", "é", " "], 4096), (20, list("ab"), 2), (12, list("abcdef"), 4096)])
def test_strings(spark, width, letters, group):
    rows = texts(letters, "", width)
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id long, text string, n_removed int")
    want = kept([(t or "").encode() for t in rows], width)
    for row in drop_repeated_strings(table, width=width, group=group).collect():
        assert list(row.kept) == want[row.doc_id]
        assert row.n_bytes - row.n_removed == len(row.kept)
        assert sum(s.b - s.a for s in row.spans) == row.n_removed


@pytest.mark.parametrize(("width", "letters"), [(5, "ab"), (8, "abc"), (35, "aaaab")])
def test_words(spark, width, letters):
    rows = texts(list(letters), " ", width)
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, Anchor string")
    want = kept([tuple((t or "").split()) for t in rows], width)
    got = drop_repeated_words(table, width=width)
    assert "Anchor" in got.columns
    for row in got.collect():
        assert row.kept == " ".join(want[row.doc_id])


def test_passage_in_a_third_of_the_texts(spark):
    """One passage stands in every third text, within equal and different surroundings and over many partitions."""
    rng = random.Random(5)
    passage = " ".join(rng.choices("abcdefgh", k=60))
    rows = [" ".join(rng.choices("abcdefgh", k=30)) + (f" {passage} {i % 7}" if i % 3 == 0 else "") for i in range(600)]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(12)
    want = kept([tuple(t.split()) for t in rows], 9)
    assert {r.doc_id: r.kept for r in drop_repeated_words(table, width=9).collect()} == {i: " ".join(w) for i, w in enumerate(want)}
    want = kept([t.encode() for t in rows], 25)
    assert {r.doc_id: list(r.kept) for r in drop_repeated_strings(table, width=25, group=50).collect()} == dict(enumerate(want))


def test_no_rows_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_strings(empty).count() == drop_repeated_words(empty).count() == 0
    twice = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (1, "x")], "doc_id long, text string")
    assert sorted(r.kept for r in drop_repeated_words(twice, width=5).collect()) == ["", "", "x"]


def test_only_stretches_with_a_shared_anchor_go_on(spark):
    found = spark.createDataFrame([(1, 7), (2, 7), (3, 8), (4, None), (5, None)], "row_id long, anchor long")
    assert sorted(r.row_id for r in with_shared_anchor(found).collect()) == [1, 2]
