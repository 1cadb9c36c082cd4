"""Random forests for a few classes, grown from a distributed table.

Each feature is cut into at most ``BINS`` bins, and the rows are stored once as
blocks of small whole numbers. A tree needs counts of the rows per node, feature, bin
and class, level by level. Up to ``PART_ROWS`` rows fit into a task, so each task grows
some of the trees to the end. Of a larger table each task counts a part for up to
``TASK_TREES`` trees; for every level the counts of a tree are added up and its best
splits chosen. Each tree learns from all rows, and only nodes that can still be split
are counted.

The forest is a table with a row per tree. A tree is stored as a full one: a node
that isn't split sends all rows to its left.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize

BINS, CLOSED = 32, 255
PART_ROWS, TASK_TREES = 2_000_000, 50
#: So many rows are counted at a time that they stay in the processor's cache.
NEAR_ROWS = 8_192
FOREST = "tree int, feature binary, last binary, gain binary, value binary, ends binary"
SPLITS = "tree int, feature binary, last binary, gain binary, children binary"
#: How often a row is drawn for a tree (Poisson with mean 1), by a random number of 16 bits.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]), np.arange(65536) / 65536, "right").astype(np.int32)


def bin_ends(rows: DataFrame, features: list[str]) -> np.ndarray:
    """Upper ends of each feature's bins, as many as it has; the rest is infinite."""
    steps = [i / BINS for i in range(1, BINS)]
    found = rows.agg(*[F.percentile_approx(F.col(f).cast("double"), steps, 10_000).alias(f"q{i}")
                       for i, f in enumerate(features)]).first()
    ends = np.full((len(features), BINS), np.inf)
    for i, cuts in enumerate(found):
        cuts = np.unique(cuts or [])
        ends[i, :len(cuts)] = cuts
    return ends


def binned(columns: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
    """A row of bin numbers per row of values."""
    return np.stack([np.minimum(np.searchsorted(e, c), BINS - 1) for e, c in zip(ends, columns)], axis=1).astype(np.uint8)


def descend(flat: np.ndarray, first: np.ndarray, feature: np.ndarray, last: np.ndarray, depth: int) -> np.ndarray:
    """The node after ``depth`` steps from the root of each row, whose bins begin at ``first`` in ``flat``.
    The children of node i are 2i + 1 and 2i + 2."""
    node = np.zeros(len(first), dtype=np.int64)
    for _ in range(depth):
        node = 2 * node + 1 + (flat.take(first + feature.take(node)) > last.take(node))
    return node


def node_features(seed: int, tree: int, level: int, features: int) -> np.ndarray:
    """The features that each node of a level may split on: the square root of their number, drawn at random."""
    drawn = np.random.default_rng([seed, tree, level]).random((2 ** level, features))
    return np.argsort(drawn, axis=1)[:, :math.ceil(math.sqrt(features))]


def best_splits(counts: np.ndarray, weights: np.ndarray, min_leaf: int):
    """Per node the place (feature, bin) of its best split or -1, the fall of the Gini impurity
    times weight, and the class counts of both sides. ``counts``: node, feature, bin, class."""
    total = counts[:, 0].sum(axis=1)
    left = counts.cumsum(axis=2)[:, :, :-1]
    right = total[:, None, None] - left

    def impurity(c: np.ndarray) -> np.ndarray:
        c = c * weights
        size = c.sum(axis=-1)
        return size - (c * c).sum(axis=-1) / np.maximum(size, 1e-300)

    gain = impurity(total)[:, None, None] - impurity(left) - impurity(right)
    gain[(left.sum(axis=-1) < min_leaf) | (right.sum(axis=-1) < min_leaf)] = 0
    gain = gain.reshape(len(counts), -1)
    best, at = gain.argmax(axis=1), np.arange(len(counts))
    most = gain[at, best]
    splits = most > 1e-9 * np.maximum(total @ weights, 1)
    sides = np.stack([c.reshape(len(counts), -1, c.shape[-1])[at, best] for c in (left, right)], axis=1)
    # The rows of a node that isn't split stay together.
    sides[~splits] = np.stack([total, total], axis=1)[~splits]
    return np.where(splits, best, -1), np.where(splits, most, 0), sides


class Tree:
    """A tree while it grows: its splits, and the drawn rows of each class that a node holds."""

    def __init__(self, depth: int, classes: int):
        inner = 2 ** depth - 1
        self.feature, self.last = np.zeros(inner, np.uint16), np.full(inner, CLOSED, np.uint8)
        self.gain, self.held = np.zeros(inner, np.float32), np.zeros((2 * inner + 1, classes), np.float32)
        self.levels = 0

    def growing(self, level: int, min_leaf: int) -> np.ndarray:
        """Nodes of a level whose rows can be enough for two leaves, below a node that is split."""
        if level == 0:
            return np.zeros(1, np.int64)
        nodes = np.arange(2 ** level - 1, 2 ** (level + 1) - 1)
        return nodes[(self.last[(nodes - 1) // 2] != CLOSED) & (self.held[nodes].sum(axis=1) >= 2 * min_leaf)]

    def add_level(self, level: int, nodes: np.ndarray, feature: np.ndarray, last: np.ndarray, gain: np.ndarray,
                  sides: np.ndarray) -> None:
        """Take over the splits of the growing nodes; what the others hold goes on to both children."""
        self.feature[nodes], self.last[nodes], self.gain[nodes] = feature, last, gain
        start = 2 ** level - 1
        below = np.repeat(self.held[start:2 * start + 1], 2, axis=0).reshape(start + 1, 2, -1)
        below[nodes - start] = sides
        self.held[2 * start + 1:4 * start + 3] = below.reshape(2 * start + 2, -1)
        self.levels = level + 1

    def row(self, number: int, weights: np.ndarray, ends: np.ndarray) -> tuple:
        """The tree down to its last level, as a row of the forest."""
        leaves = self.held[2 ** self.levels - 1:2 ** (self.levels + 1) - 1] * weights
        size = leaves.sum(axis=1, keepdims=True)
        value = np.where(size > 0, leaves / np.maximum(size, 1e-300), 1 / len(weights)).astype(np.float32)
        inner = slice(0, 2 ** self.levels - 1)
        return (number, self.feature[inner].tobytes(), self.last[inner].tobytes(), self.gain[inner].tobytes(),
                value.tobytes(), ends.tobytes())


def draw(seed: int, tree: int, block: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the rows of a block that a tree draws begin, and how often it draws each."""
    times = DRAWS[np.random.default_rng([seed, tree, zlib.crc32(block)]).integers(0, 65536, len(block) // (width + 1), np.uint16)]
    drawn = np.flatnonzero(times)
    return drawn * (width + 1), times[drawn]


def count_rows(counts: np.ndarray, flat: np.ndarray, first: np.ndarray, times: np.ndarray, node: np.ndarray, pick: np.ndarray,
               width: int) -> None:
    """Add rows to ``counts`` (node, feature, bin, class). ``node`` numbers the rows of ``pick``, the features of each node."""
    _, picks, bins, classes = counts.shape
    cells, picked = counts.reshape(-1), np.ascontiguousarray(pick.T)
    for begin in range(0, len(first), NEAR_ROWS):
        part = slice(begin, begin + NEAR_ROWS)
        rows, here, drawn = first[part], node[part], times[part]
        cell = here * (picks * bins * classes) + flat.take(rows + width)
        for i, features in enumerate(picked):
            at = flat.take(rows + features.take(here)).astype(np.int64)
            at *= classes
            at += cell
            at += i * bins * classes
            np.add.at(cells, at, drawn)


def choose_splits(counts: np.ndarray, pick: np.ndarray, weights: np.ndarray, min_leaf: int) -> tuple[np.ndarray, ...]:
    """Feature, last bin on the left, gain and class counts of both sides of each node's best split."""
    parts = [best_splits(counts[i:i + 256].astype(float), weights, min_leaf) for i in range(0, len(counts), 256)]
    best, most, sides = (np.concatenate(x) for x in zip(*parts))
    chosen = pick[np.arange(len(pick)), np.maximum(best, 0) // (BINS - 1)].astype(np.uint16)
    return (chosen, np.where(best < 0, CLOSED, best % (BINS - 1)).astype(np.uint8), most.astype(np.float32), sides.astype(np.float32))


def grow_tree(number: int, blocks: list[bytes], flat: np.ndarray, width: int, weights: np.ndarray, depth: int, min_leaf: int,
              seed: int) -> Tree:
    """A whole tree from all blocks, which follow each other in ``flat``."""
    tree, begins = Tree(depth, len(weights)), np.cumsum([0, *map(len, blocks)])
    draws = [draw(seed, number, block, width) for block in blocks]
    first, times = np.concatenate([f + b for (f, _), b in zip(draws, begins)]), np.concatenate([t for _, t in draws])
    node = np.zeros(len(first), np.int64)
    for level in range(depth):
        start, nodes = 2 ** level - 1, tree.growing(level, min_leaf)
        if not len(nodes):
            break
        place = np.full(2 ** level, -1)
        place[nodes - start] = np.arange(len(nodes))
        at = place.take(node - start)
        if len(nodes) < 2 ** level:
            here = np.flatnonzero(at >= 0)
            first, times, node, at = first[here], times[here], node[here], at[here]
        pick = node_features(seed, number, level, width)[nodes - start]
        counts = np.zeros((len(nodes), pick.shape[1], BINS, len(weights)), np.int32)
        count_rows(counts, flat, first, times, at, pick, width)
        tree.add_level(level, nodes, *choose_splits(counts, pick, weights, min_leaf))
        node = 2 * node + 1 + (flat.take(first + tree.feature.take(node)) > tree.last.take(node))
    return tree


def fit_random_forest(rows: DataFrame, features: list[str], label: str, weights: list[float], trees: int = 400,
                      depth: int = 12, min_leaf: int = 20, seed: int = 42) -> DataFrame:
    """The trees of a forest. Labels are 0, 1, ... and ``weights`` has the weight of each class. Features
    must be filled; rows without a label take no part. A leaf has at least ``min_leaf`` drawn rows."""
    spark, width, weight = rows.sparkSession, len(features), np.array(weights, float)
    rows = rows.where(F.col(label).isNotNull())
    ends = bin_ends(rows, features)

    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in parts:
            x = binned([df[c].to_numpy(float) for c in df.columns[:width]], ends)
            yield pd.DataFrame({"rows": [np.column_stack([x, df["label"].to_numpy(np.uint8)]).tobytes()]})

    parts = max(1, math.ceil(rows.count() / PART_ROWS))
    blocks = materialize(rows.select(*[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)],
                                     F.col(label).cast("int").alias("label")).mapInPandas(pack, "rows binary").repartition(parts))
    if parts > 1:
        return grow_by_level(blocks, parts, width, weight, trees, depth, min_leaf, seed, ends)
    tasks = min(trees, spark.sparkContext.defaultParallelism)

    def grow(key: tuple, df: pd.DataFrame) -> pd.DataFrame:
        blocks = sorted(df["rows"])
        flat = np.frombuffer(b"".join(blocks), np.uint8)
        return pd.DataFrame([grow_tree(t, blocks, flat, width, weight, depth, min_leaf, seed).row(t, weight, ends)
                             for t in range(int(key[0]), trees, tasks)], columns=["tree", "feature", "last", "gain", "value", "ends"])

    # Ranges keep every group of trees in a task of its own.
    dealt = blocks.select(F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("group"), "rows")
    grown = dealt.repartitionByRange(tasks, "group").groupBy("group").applyInPandas(grow, FOREST)
    # Without any row there is no group to grow a tree in.
    return grown if not blocks.isEmpty() else spark.createDataFrame(
        [grow_tree(t, [b""], np.zeros(0, np.uint8), width, weight, depth, min_leaf, seed).row(t, weight, ends) for t in range(trees)], FOREST)


def grow_by_level(blocks: DataFrame, parts: int, width: int, weight: np.ndarray, trees: int, depth: int, min_leaf: int,
                  seed: int, ends: np.ndarray) -> DataFrame:
    """The trees of a forest from blocks that are too many for one task."""
    spark, classes = blocks.sparkSession, len(weight)
    share = min(TASK_TREES, max(1, math.ceil(trees * parts / spark.sparkContext.defaultParallelism)))
    work = reduce(DataFrame.unionAll, [blocks.select(F.lit(t).alias("from"), "rows") for t in range(0, trees, share)])
    forest = [Tree(depth, classes) for _ in range(trees)]
    for level in range(depth):
        start = 2 ** level - 1
        growing = [tree.growing(level, min_leaf) for tree in forest]
        if not any(map(len, growing)):
            break
        grown = spark.sparkContext.broadcast([(t.feature[:start], t.last[:start], nodes) for t, nodes in zip(forest, growing)])

        def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counts, picks, places = {}, {}, {}
            for df in parts:
                for begin, block in zip(df["from"], df["rows"]):
                    flat = np.frombuffer(block, np.uint8)
                    for tree in range(begin, min(begin + share, trees)):
                        feature, last, nodes = grown.value[tree]
                        if not len(nodes):
                            continue
                        if tree not in counts:
                            picks[tree] = node_features(seed, tree, level, width)[nodes - start]
                            places[tree] = np.full(start + 1, -1)
                            places[tree][nodes - start] = np.arange(len(nodes))
                            counts[tree] = np.zeros((len(nodes), picks[tree].shape[1], BINS, classes), np.int32)
                        first, times = draw(seed, tree, block, width)
                        at = places[tree].take(descend(flat, first, feature, last, level) - start)
                        here = np.flatnonzero(at >= 0)
                        count_rows(counts[tree], flat, first[here], times[here], at[here], picks[tree], width)
            for tree, c in counts.items():
                yield pd.DataFrame({"tree": [tree], "counts": [c.tobytes()]})

        def split(key: tuple, df: pd.DataFrame) -> pd.DataFrame:
            tree = int(key[0])
            pick = node_features(seed, tree, level, width)[grown.value[tree][2] - start]
            counts = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in df["counts"]).reshape(*pick.shape, BINS, classes)
            return pd.DataFrame([(tree, *[x.tobytes() for x in choose_splits(counts, pick, weight, min_leaf)])],
                                columns=["tree", "feature", "last", "gain", "children"])

        found = {r.tree: r for r in work.mapInPandas(count, "tree int, counts binary").groupBy("tree").applyInPandas(split, SPLITS).collect()}
        for number, (tree, nodes) in enumerate(zip(forest, growing)):
            if number in found:
                r = found[number]
                tree.add_level(level, nodes, np.frombuffer(r.feature, np.uint16), np.frombuffer(r.last, np.uint8),
                               np.frombuffer(r.gain, np.float32), np.frombuffer(r.children, np.float32).reshape(-1, 2, classes))
    return spark.createDataFrame([tree.row(t, weight, ends) for t, tree in enumerate(forest)], FOREST)


def forest_importances(trees: DataFrame, features: list[str]) -> list[tuple[str, float]]:
    """Each feature's share of what the splits gain, every tree counting the same."""
    total = np.zeros(len(features))
    for r in trees.select("feature", "gain").toLocalIterator():
        gains = np.bincount(np.frombuffer(r.feature, np.uint16), np.frombuffer(r.gain, np.float32), len(features))
        total += gains / (gains.sum() or 1.0)
    return list(zip(features, (total / (total.sum() or 1.0)).tolist()))


def read_forest(trees: DataFrame, features: list[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Ends of the bins, and feature, last bin on the left and leaf values of every tree."""
    found = trees.orderBy("tree").collect()
    return np.frombuffer(found[0].ends).reshape(len(features), BINS), [
        (np.frombuffer(r.feature, np.uint16), np.frombuffer(r.last, np.uint8),
         np.frombuffer(r.value, np.float32).reshape(len(r.last) + 1, -1)) for r in found]


def score_random_forest(df: DataFrame, trees: DataFrame, features: list[str], out: str = "probabilities") -> DataFrame:
    """df with an array of class probabilities, the mean over all trees. The trees, whose size is bounded
    by their number and depth, go to every task."""
    ends, found = read_forest(trees, features)
    forest = df.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("array<double>")
    def probabilities(parts: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for df in parts:
            x = binned([df[c].to_numpy(float) for c in df.columns], ends)
            # Equal rows have equal scores.
            x, of_row = np.unique(x, axis=0, return_inverse=True)
            first = np.arange(len(x)) * x.shape[1]
            p = np.zeros((len(x), forest.value[0][2].shape[1]))
            for feature, last, value in forest.value:
                p += value[descend(x.ravel(), first, feature, last, len(value).bit_length() - 1) - len(last)]
            yield pd.Series(list((p / p.sum(axis=1, keepdims=True))[of_row.ravel()]))

    return df.withColumn(out, probabilities(F.struct(*[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)])))


def sums_after_changes(x: np.ndarray, y: np.ndarray, forest: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """Per row of bins ``x`` the sum of its leaf values over all trees, and what that sum gains when one
    feature takes its bin from ``y`` (row, feature, class). Only paths that turn off elsewhere are followed anew."""
    (n, width), classes = x.shape, forest[0][2].shape[1]
    first, x, y = np.arange(n) * width, x.ravel(), y.ravel()
    total, gained, met = np.zeros((n, classes)), np.zeros((n * width, classes)), np.zeros(n * width, bool)
    for feature, last, value in forest:
        node = np.zeros(n, np.int64)
        # Rows' changed features whose path has left that of the row, as places in x, and their nodes.
        cells, nodes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for _ in range(len(value).bit_length() - 1):
            asked = cells - cells % width + feature.take(nodes)
            nodes = 2 * nodes + 1 + (np.where(asked == cells, y.take(asked), x.take(asked)) > last.take(nodes))
            at, end = first + feature.take(node), last.take(node)
            right, other = x.take(at) > end, y.take(at) > end
            node = 2 * node + 1 + right
            turns = np.flatnonzero(right != other)
            turns = turns[~met.take(at[turns])]
            met[at[turns]] = True
            cells = np.concatenate([cells, at[turns]])
            nodes = np.concatenate([nodes, node[turns] - right[turns] + other[turns]])
        leaf = value[node - len(last)].astype(float)
        total += leaf
        gained[cells] += value[nodes - len(last)] - leaf[cells // width]
        met[cells] = False
    return total, gained.reshape(n, width, classes)


def score_changes(df: DataFrame, trees: DataFrame, features: list[str], factor: float, out: str = "changes") -> DataFrame:
    """df with an array that has, per feature, how far the probability of the likeliest class moves when
    that feature alone is multiplied by ``factor``."""
    ends, found = read_forest(trees, features)
    forest = df.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("array<double>")
    def changes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for df in parts:
            values = [df[c].to_numpy(float) for c in df.columns]
            both = np.concatenate([binned(values, ends), binned([v * factor for v in values], ends)], axis=1)
            both, of_row = np.unique(both, axis=0, return_inverse=True)
            total, gained = sums_after_changes(both[:, :len(values)], both[:, len(values):], forest.value)
            after = total[:, None] + gained
            p, after = total / total.sum(axis=1, keepdims=True), after / after.sum(axis=2, keepdims=True)
            at, likeliest = np.arange(len(p)), p.argmax(axis=1)
            yield pd.Series(list(np.abs(after[at, :, likeliest] - p[at, likeliest][:, None])[of_row.ravel()]))

    return df.withColumn(out, changes(F.struct(*[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)])))
