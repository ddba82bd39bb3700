"""The trie of conversation prefixes against direct computation."""

import hashlib
import random

import pytest

from cauce.llm.queries import conversation_nodes


def nodes(conversations):
    """Rows of the trie from {conv_id: [(role, text), ...]}."""
    members, children = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[k] for k in children.get(n, [])) or 1
        saved[n] = sum(saved[k] for k in children.get(n, [])) + ((len(members[n]) - 1) * len(n[-1][1].encode()) if n else 0)
    out = []
    for n, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(n))
        parent = min(members[n[:-1]]) if n else None
        out.append((min(own), len(n), parent, len(own), len(children.get(n, [])), leaves[n], saved[n], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("large", [0.001, 0.5])
def test_trie(spark, monkeypatch, large):
    """Invented turns: shared openings, copies, a long conversation, and some without turns."""
    monkeypatch.setattr("cauce.llm.conversation_trie.LARGE", large)
    rng = random.Random(3)
    made = {c: [(rng.choice("ua"), rng.choice(["hi", "é?", ""])) for _ in range(rng.randrange(6))] for c in range(60)}
    made |= {60 + c: list(made[5]) for c in range(20)}
    made[100] = made[5] + [("u", f"step {i}") for i in range(150)]
    made[101] = list(made[100])
    rows = [(c, None if i == 0 else i, role or None, text or None) for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert sorted(map(tuple, conversation_nodes(turns, ids).collect()), key=str) == nodes(made)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_nodes(turns, turns.select("conv_id")).count() == 0
