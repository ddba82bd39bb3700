"""The trie of conversation prefixes, found by peeling off last turns.

Each different conversation starts as one row at its full depth. From the deepest level upwards, rows lose their
last turn and are grouped again, together with the conversations that end on the level below, so nodes are found
and their subtrees summed in one pass. Below the deepest level on which two different conversations still agree,
every row peels alone and all those turns go at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cauce.operators.layout import materialize

from .frames import quoted

#: A parent with more than this share of all nodes as its children is sent to every task; there are fewer than 1,000.
LARGE = 0.001


@dataclass(frozen=True)
class Trie:
    """``nodes``: node (its name), conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens.
    ``ends``: node and conv_id for each conversation that ends there."""

    nodes: DataFrame
    ends: DataFrame


def named_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn each conversation's turns into the names of its prefixes; ``sums`` are the sizes from each turn on."""
    for batch in batches:
        paths, sums = [], []
        for names, sizes in zip(batch["names"].to_pylist(), batch["sizes"].to_pylist(), strict=True):
            path, name = [], b""
            for turn in names:
                name = hashlib.blake2b(name + turn, digest_size=16).digest()
                path.append(name)
            paths.append(path)
            sums.append(list(accumulate(reversed(sizes)))[::-1])
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), batch["sizes"], pa.array(sums, pa.list_(pa.int64()))], ["conv_id", "path", "sizes", "sums"]
        )


ROOT = b""


def last_of(column: str, otherwise: object) -> Column:
    return F.coalesce(F.try_element_at(column, F.lit(-1)), F.lit(otherwise))


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> Trie:
    """Every different sequence of first turns (role, text), with what its conversations have in common.

    Turns are ordered by their number, null first, and those with one number by a hash of role and text. A null role
    or text is empty. ``conversations`` may name further ones, which have no turns and end at the root.
    ``conv_id`` is a node's smallest conversation; ``saved_tokens`` sums, over the subtree, the bytes of each
    node's last text for all conversations but one. Without any conversation there is no node, not even a root.
    One Spark round is needed for each level down to the deepest on which different conversations agree. A
    conversation's names take about 30 bytes a turn in one task.
    """
    role, text = (F.coalesce(F.col(quoted(c)).cast("string"), F.lit("")) for c in (role_col, text_col))
    name = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct(F.col(quoted(turn_col)).alias("turn"), name.alias("name"), F.octet_length(text).cast("long").alias("size"))
    known = turns.select(F.col(quoted(id_col)).cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        known = known.unionByName(conversations.select(F.col(quoted(id_col)).cast("long").alias("conv_id"), F.lit(None).cast(known.schema["turn"].dataType).alias("turn")))
    paths = materialize(
        known.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))  # absent turns are not collected
        .select("conv_id", F.col("turns.name").alias("names"), F.col("turns.size").alias("sizes"))
        .mapInArrow(named_prefixes, "conv_id long, path array<binary>, sizes array<long>, sums array<long>")
        .withColumn("node", last_of("path", ROOT))
    )
    # Conversations that are equal as a whole end at one node.
    same = [F.first(c).alias(c) for c in ("path", "sizes", "sums")]
    ended = materialize(paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *same).withColumn("end", F.size("path")))
    shared = ended.select(F.posexplode("path").alias("at", "node")).groupBy("node").agg(F.max("at").alias("at"), F.count("*").alias("times"))
    level = (shared.where("times > 1").agg(F.max("at")).first()[0] or 0) + 1

    # Turns below that level belong to one row each.
    alone = ended.where(F.col("end") > level)
    below = (
        alone.select(F.posexplode("path").alias("at", "name"), "path", "sums", "end", "conv_id", "n_convs").where(F.col("at") >= level)
        .select(
            F.col("name").alias("node"), F.expr("path[at - 1]").alias("parent"), (F.col("at") + 1).alias("depth"), "conv_id", "n_convs",
            F.expr("bigint(at + 1 < end)").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"), F.expr("(n_convs - 1) * sums[at]").alias("saved_tokens"),
        )
    )
    peeled = alone.select(
        F.slice("path", 1, level).alias("path"), F.slice("sizes", 1, level).alias("sizes"), "conv_id", "n_convs",
        F.lit(1).alias("child"), F.lit(1).cast("long").alias("leaves"), F.expr(f"(n_convs - 1) * sums[{level}]").alias("saved"),
    )
    levels = []
    for depth in range(level, -1, -1):
        new = ended.where(F.col("end") == depth).select(
            "path", "sizes", "conv_id", "n_convs", F.lit(0).alias("child"), F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")
        )
        nodes = (
            peeled.unionByName(new).withColumn("node", last_of("path", ROOT)).groupBy("node")
            .agg(
                F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
                F.sum("child").alias("n_children"), F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved").alias("saved"),
            )
            .withColumn("saved_tokens", F.col("saved") + (F.col("n_convs") - 1) * last_of("sizes", 0))
        )
        levels.append(materialize(nodes.withColumn("depth", F.size("path")).withColumn("parent", F.coalesce(F.try_element_at("path", F.lit(-2)), F.lit(ROOT)))))
        peeled = levels[-1].select(
            *(F.expr(f"slice({c}, 1, greatest(size({c}) - 1, 0))").alias(c) for c in ("path", "sizes")), "conv_id", "n_convs",
            F.lit(1).alias("child"), F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"),
        )
    upper = materialize(reduce(DataFrame.unionByName, [nodes.select(below.columns) for nodes in levels]).repartition("node"))
    return Trie(with_parents(upper, below, level), paths.select("node", "conv_id"))


def with_parents(upper: DataFrame, below: DataFrame, level: int) -> DataFrame:
    """All nodes with their parent's ``conv_id``. A node deeper than ``level + 1`` shares it with its parent."""
    parents = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    children = upper.where("depth > 0").unionByName(below.where(F.col("depth") == level + 1))
    large = F.col("n_children") > LARGE * children.count()
    few = F.broadcast(parents.where(large).drop("n_children"))
    named = children.join(few, "parent").unionByName(
        children.join(few, "parent", "left_anti").join(parents.where(~large).drop("n_children"), "parent")
    )
    own = below.where(F.col("depth") > level + 1).withColumn("parent_conv_id", F.col("conv_id"))
    root = upper.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return named.unionByName(own).unionByName(root).select(
        "node", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"
    )


def joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring ids of one group as a single text."""
    for batch in batches:
        rows = [(group, ids[0], ",".join(map(str, ids))) for group, own in groupby(zip(*(c.to_pylist() for c in batch.columns), strict=True), itemgetter(0)) if (ids := [i for _, i in own])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)] if rows else [pa.array([], t) for t in (pa.binary(), pa.int64(), pa.string())], ["group", "first", "ids"])


def hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((group, ids) for batch in batches for group, ids in zip(batch["group"].to_pylist(), batch["ids"].to_pylist(), strict=True))
    for group, parts in groupby(rows, itemgetter(0)):
        digest = hashlib.sha256(next(parts)[1].encode())
        for _, ids in parts:
            digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([group]), pa.array([digest.hexdigest()])], ["group", "sha256"])


def ids_digest(rows: DataFrame, group: str, id_col: str) -> DataFrame:
    """(``group``, sha256) of each group's long ids in ascending order, joined by commas.

    Ids are sorted and joined in ranges that split large groups. Only the joined texts of a group meet in one
    task, which hashes them one after another.
    """
    ranges = rows.select(F.col(group).alias("group"), F.col(id_col).alias("id")).repartitionByRange("group", "id").sortWithinPartitions("group", "id")
    parts = ranges.mapInArrow(joined_ids, "group binary, first long, ids string")
    return parts.repartition("group").sortWithinPartitions("group", "first").mapInArrow(hashed_ids, "group binary, sha256 string").withColumnRenamed("group", group)
