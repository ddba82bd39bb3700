"""Decision trees grown level by level from sums over binned rows.

The rows are stored as blocks of bin numbers, one byte per value. One pass over them grows a level of all
trees: each task sums the weights and targets of its rows by tree, node, feature and bin, the sums meet in a
shuffle by tree, and only the chosen splits reach the driver. Splits minimise the squared error of the
target, which for a 0/1 label is the same as minimising the Gini impurity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

BLOCK_SCHEMA = "bins binary, labels binary, log_w binary"
SPLIT_SCHEMA = "tree int, node int, feature int, bin int, gain double, mean double, n0 double, mean0 double, n1 double, mean1 double"


def block(bins: bytes, labels: bytes, log_w: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"bins": pa.array([bins], pa.binary()), "labels": pa.array([labels], pa.binary()),
                                       "log_w": pa.array([log_w.tobytes()], pa.binary())})


def bin_type(thresholds: list[list[float]]) -> np.dtype:
    return np.min_scalar_type(max(map(len, thresholds), default=0))


def binned_blocks(thresholds: list[list[float]]):
    """Turns batches of rows into blocks: a features × rows matrix of bin numbers, and the labels.

    A value's bin is the number of thresholds below it: value <= thresholds[b] exactly when the bin is <= b.
    """
    def pack(batches):
        for batch in batches:
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            binned = np.array([np.searchsorted(ts, values[:, j]) for j, ts in enumerate(thresholds)])
            labels = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint8)
            yield block(binned.astype(bin_type(thresholds)).tobytes(), labels.tobytes(), np.zeros(batch.num_rows))
    return pack


def read_blocks(batches: Iterator[pa.RecordBatch], thresholds: list[list[float]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bin numbers, labels, stored numbers) of each block."""
    for batch in batches:
        for row in batch.to_pylist():
            y = np.frombuffer(row["labels"], np.uint8)
            yield np.frombuffer(row["bins"], bin_type(thresholds)).reshape(len(thresholds), len(y)), y, np.frombuffer(row["log_w"])


@dataclass
class Trees:
    """Trees of one depth as arrays [tree, node]; node i has the children 2i + 1 and 2i + 2.

    A row goes left where its feature is at most ``cut``. A node without a split sends every row left, and its
    value is handed down.
    """
    feature: np.ndarray
    bin: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    value: np.ndarray
    depth: int

    @property
    def getNumTrees(self) -> int:
        return len(self.feature)

    def values(self, columns: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Sum over the trees of each row's value. ``columns`` is a features × rows matrix of what ``cuts`` holds."""
        rows, total = np.arange(columns.shape[1]), np.zeros(columns.shape[1])
        for t in range(len(self.feature)):
            total += self.value[t].take(nodes_of(columns, rows, self.feature[t], cuts[t], self.depth))
        return total


def nodes_of(columns: np.ndarray, rows: np.ndarray, feature: np.ndarray, cut: np.ndarray, steps: int) -> np.ndarray:
    """Node that each row of one tree reaches after ``steps`` splits."""
    flat, first, node = columns.reshape(-1), feature * columns.shape[1], np.zeros(len(rows), np.intp)
    for _ in range(steps):
        right = flat.take(first.take(node) + rows) > cut.take(node)
        node += node + 1
        node += right
    return node


def poisson_table() -> np.ndarray:
    """How often a bootstrap sample of equal size holds a row (Poisson, mean 1), for each 16-bit random number."""
    share = np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)])
    return np.searchsorted(np.cumsum(share), (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(float)


def _filled(picks: np.ndarray, opened: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which (slot, node, bin) sums of a tree are in use."""
    return (np.arange(sizes.max()) < sizes[picks][..., None]) & opened[:, None]


def _level_sums(trees: Trees, level: int, picks: np.ndarray, opened: np.ndarray, sizes: np.ndarray, read: Callable, seed: int | None):
    """Sums of weights and targets of a task's rows for each tree; its blocks are held while the trees pass."""
    def add_up(batches):
        blocks, part = list(read(batches)), TaskContext.get().partitionId()
        count, width, times = 1 << level, int(sizes.max()), None if seed is None else poisson_table()
        for t in np.flatnonzero(opened.any(axis=1)):
            sums = np.zeros((2, picks.shape[1], count * width))
            random = None if seed is None else np.random.default_rng([seed, t, part])
            for binned, target in blocks:
                n, flat = binned.shape[1], binned.reshape(-1)
                if seed is None:
                    rows, weight = np.arange(n), np.ones(n)
                else:
                    drawn = times.take(np.frombuffer(random.bytes(2 * n), np.uint16))
                    rows = np.flatnonzero(drawn)
                    weight = drawn.take(rows)
                node = nodes_of(binned, rows, trees.feature[t], trees.bin[t], level) - (count - 1)
                live = opened[t].take(node)
                if not live.all():
                    node, rows, weight = node[live], rows[live], weight[live]
                goal, at, first = weight * target.take(rows), node * width, picks[t] * n
                some = np.flatnonzero(goal)
                goal = goal[some]
                for slot in range(picks.shape[1]):
                    if picks.shape[1] == len(binned):  # every node sees all features, in order
                        place = at + (binned[slot] if len(rows) == n else binned[slot].take(rows))
                    else:
                        place = at + flat.take(first[slot].take(node) + rows)
                    sums[0, slot] += np.bincount(place, weight, count * width)
                    sums[1, slot] += np.bincount(place if len(some) == len(place) else place.take(some), goal, count * width)
            used = sums.reshape(2, -1, count, width)[:, _filled(picks[t], opened[t], sizes)]
            yield pa.RecordBatch.from_pydict({"tree": pa.array([t], pa.int32()), "part": pa.array([part], pa.int32()),
                                              "sums": pa.array([used.tobytes()], pa.binary())})
    return add_up


def _best_splits(picks: np.ndarray, opened: np.ndarray, sizes: np.ndarray, least: int):
    """Adds up the sums of each tree, which arrive side by side, and chooses the best split of every open node."""
    def best(t: int, used: np.ndarray) -> pa.RecordBatch:
        mask = _filled(picks[t], opened[t], sizes)
        sums = np.zeros((2, *mask.shape))
        sums[:, mask] = used.reshape(2, -1)
        total = sums[:, :1].sum(axis=-1, keepdims=True)
        n0, s0 = left = np.cumsum(sums, axis=-1)
        n1, s1 = total - left
        allowed = (n0 >= least) & (n1 >= least)
        n0, n1 = np.maximum(n0, 1e-300), np.maximum(n1, 1e-300)
        n, s = np.maximum(total[0], 1e-300), total[1]
        gain = np.where(allowed, s0 * s0 / n0 + s1 * s1 / n1 - s * s / n, 0.0)
        node = np.flatnonzero(opened[t])
        slot, b = np.divmod(gain.transpose(1, 0, 2).reshape(gain.shape[1], -1).argmax(axis=1)[node], gain.shape[2])
        at = slot, node, b
        numbers = [gain[at], (s / n)[0, node, 0], n0[at], (s0 / n0)[at], n1[at], (s1 / n1)[at]]
        whole = [np.full(len(node), t), node, picks[t][slot, node], b]
        return pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int32)) for x in whole), *map(pa.array, numbers)],
                                          [c.split()[0] for c in SPLIT_SCHEMA.split(", ")])

    def choose(batches):
        tree, held = None, None
        for batch in batches:
            for t, sums in zip(batch["tree"].to_pylist(), batch["sums"], strict=True):
                part = np.frombuffer(sums.as_buffer())
                if t == tree:
                    held += part
                    continue
                if tree is not None:
                    yield best(tree, held)
                tree, held = t, part.copy()
        if tree is not None:
            yield best(tree, held)
    return choose


def grow_trees(blocks: DataFrame, thresholds: list[list[float]], trees: int, depth: int, slots: int, seed: int, read: Callable,
               bootstrap: bool = True, least: int = 1) -> Trees:
    """Grow ``trees`` trees on all rows of ``blocks``, one pass per level.

    ``read`` turns a task's batches into (bin numbers, target) of each block. A node chooses among ``slots``
    features drawn for it, and a split leaves at least ``least`` rows on either side. With ``bootstrap`` every
    tree sees its own bootstrap sample of the rows.
    """
    kind, nodes, sizes = bin_type(thresholds), (2 << depth) - 1, np.array([max(1, len(ts)) for ts in thresholds])
    out = Trees(np.zeros((trees, nodes), np.intp), np.full((trees, nodes), np.iinfo(kind).max, kind),
                np.full((trees, nodes), np.inf), np.zeros((trees, nodes)), np.zeros((trees, nodes)), depth)
    opened = np.ones((trees, 1), bool)
    for level in range(depth):
        draws = np.random.default_rng([seed, level]).random((trees, 1 << level, len(thresholds)))
        picks = np.sort(draws.argsort(axis=-1)[..., :slots], axis=-1).transpose(0, 2, 1).copy()
        sums = blocks.mapInArrow(_level_sums(out, level, picks, opened, sizes, read, seed if bootstrap else None),
                                 "tree int, part int, sums binary")
        found = (sums.repartition(min(trees, 64), "tree").sortWithinPartitions("tree", "part")
                 .mapInArrow(_best_splits(picks, opened, sizes, least), SPLIT_SCHEMA).toArrow())
        tree, node, feature, b, gain, mean, n0, mean0, n1, mean1 = (c.to_numpy() for c in found.columns)
        at = node + (1 << level) - 1
        out.value[tree, at] = mean
        here = np.arange((1 << level) - 1, (2 << level) - 1)
        out.value[:, 2 * here + 1] = out.value[:, 2 * here + 2] = out.value[:, here]
        opened = np.zeros((trees, 2 << level), bool)
        split = np.flatnonzero(gain > 1e-9)
        tree, node, at = tree[split], node[split], at[split]
        out.feature[tree, at], out.bin[tree, at], out.gain[tree, at] = feature[split], b[split], gain[split]
        out.cut[tree, at] = [thresholds[j][i] for j, i in zip(feature[split], b[split], strict=True)]
        for side, n, value in ((0, n0, mean0), (1, n1, mean1)):
            out.value[tree, 2 * at + 1 + side] = value[split]
            opened[tree, 2 * node + side] = n[split] >= 2 * least
        if not opened.any():
            break
    else:
        return out
    for i in range((2 << level) - 1, (1 << depth) - 1):  # no node is open: hand the values down to the last level
        out.value[:, 2 * i + 1] = out.value[:, 2 * i + 2] = out.value[:, i]
    return out


def label_targets(thresholds: list[list[float]]):
    """``read`` step: the label itself is the target."""
    def read(batches):
        for binned, y, _ in read_blocks(batches, thresholds):
            yield binned, y.astype(float)
    return read


def _margins(batches, pending: list[Trees], thresholds: list[list[float]]):
    for binned, y, stored in read_blocks(batches, thresholds):
        yield binned, y, stored + sum(t.values(binned, t.bin) for t in pending)


def boosting_targets(pending: list[Trees], thresholds: list[list[float]], first: bool):
    """``read`` step: the labels as -1 and 1 in the first round, then the negative gradient of the logistic loss."""
    def read(batches):
        for binned, y, margin in _margins(batches, pending, thresholds):
            sign = 2.0 * y - 1.0
            yield binned, sign if first else 4.0 * sign / (1.0 + np.exp(2.0 * sign * margin))
    return read


def boost_trees(blocks: DataFrame, thresholds: list[list[float]], rounds: int, depth: int, seed: int, rate: float = 0.1,
                fold_every: int = 10) -> list[Trees]:
    """Gradient boosting (Friedman, 2001) of the logistic loss: half the log-odds of class 1 is the sum of all values.

    Every ``fold_every`` rounds the blocks are stored anew with the sums of the latest trees.
    """
    def folded(pending: list[Trees]):
        def fold(batches):
            for binned, y, margin in _margins(batches, pending, thresholds):
                yield block(binned.tobytes(), y.tobytes(), margin)
        return fold

    grown: list[Trees] = []
    pending: list[Trees] = []
    for i in range(rounds):
        tree = grow_trees(blocks, thresholds, 1, depth, len(thresholds), seed + i, boosting_targets(pending, thresholds, i == 0), bootstrap=False)
        tree.value *= rate if i else 1.0
        grown.append(tree)
        pending.append(tree)
        if len(pending) == fold_every and i + 1 < rounds:
            blocks, pending = blocks.mapInArrow(folded(pending), BLOCK_SCHEMA).checkpoint(eager=True), []
    return grown
