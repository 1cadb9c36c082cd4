"""Gradient-boosted trees for several classes, fitted in one distributed pass.

Boosting is sequential: each tree needs the errors of all earlier ones. Growing
it level by level over a distributed table costs several jobs per tree, nearly
all of it waiting. Here the labelled rows are dealt at random to groups of a
bounded size instead, and every group and class is one task that boosts all its
rounds by itself (each class against the rest). Scores are averaged over groups
and normalised over classes.

One task holds ``group_rows`` rows, each feature cut into at most ``BINS`` bins.
Up to ``groups`` groups are fitted; of larger tables a random share of rows is
used, so at most group_rows x groups. The fitted trees are a table with a row
per tree, which is saved, loaded and scored like any other table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.forest import NEAR_ROWS, descend

BINS = 32
PENALTY, LEAST_WEIGHT = 1.0, 1.0
TREE = ("slot int, class int, round int, feature array<int>, threshold array<double>, gain array<double>, "
        "value array<double>")


def _binned(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bins of each feature's values and the upper ends of the bins."""
    ends = np.full((x.shape[1], BINS), np.inf)
    bins = np.empty(x.shape, dtype=np.int64, order="F")
    for f, column in enumerate(x.T):
        cuts = np.unique(np.quantile(column, np.arange(1, BINS) / BINS, method="lower"))
        ends[f, :len(cuts)] = cuts
        bins[:, f] = np.searchsorted(cuts, column)
    return bins, ends


def grow(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray, depth: int):
    """One tree from the first and second derivatives of the loss: per inner node its feature,
    last bin on the left and gain, per leaf its value, and each row's leaf.

    A node that isn't worth splitting sends all rows to its left. Sums are taken feature by feature, so
    that they stay in the processor's cache, and only over rows that have a derivative.
    """
    n, features = bins.shape
    counted = np.flatnonzero((slope != 0) | (curve != 0))
    columns, weights = bins.T.take(counted, axis=1), (slope[counted], curve[counted])
    feature, last, gain = (np.zeros(2 ** depth - 1, t) for t in (np.int64, np.int64, np.float64))
    last[:] = BINS
    leaf = np.zeros(n, dtype=np.int64)
    for level in range(depth):
        nodes = 2 ** level
        start, sums = leaf[counted] * BINS, np.empty((2, nodes, features, BINS))
        for f, column in enumerate(columns):
            at = column + start
            for total, w in zip(sums, weights):
                total[:, f] = np.bincount(at, w, nodes * BINS).reshape(nodes, BINS)
        sums = sums.cumsum(axis=3)
        (g, h), (g_all, h_all) = [s[:, :, :-1] for s in sums], [s[:, :1, -1:] for s in sums]
        better = g * g / (h + PENALTY) + (g_all - g) ** 2 / (h_all - h + PENALTY) - g_all ** 2 / (h_all + PENALTY)
        better[(h < LEAST_WEIGHT) | (h_all - h < LEAST_WEIGHT)] = 0
        better = better.reshape(nodes, -1)
        best = better.argmax(axis=1)
        most = better[np.arange(nodes), best]
        here = slice(nodes - 1, 2 * nodes - 1)
        splits = most > 1e-9
        feature[here] = np.where(splits, best // (BINS - 1), 0)
        last[here] = np.where(splits, best % (BINS - 1), BINS)
        gain[here] = np.where(splits, most, 0)
        node = leaf + nodes - 1
        leaf = 2 * leaf + (bins[np.arange(n), feature[node]] > last[node])
    value = -np.bincount(leaf, slope, 2 ** depth) / (np.bincount(leaf, curve, 2 ** depth) + PENALTY)
    return feature, last, gain, value, leaf


def boost(x: np.ndarray, hit: np.ndarray, rounds: int, depth: int, rate: float, subsample: float, seed: int):
    """Trees (feature, threshold, gain, value) that add up to the log odds of ``hit``; the first holds its share."""
    bins, ends = _binned(x)
    share = np.clip(hit.mean(), 1e-6, 1 - 1e-6)
    start = np.log(share / (1 - share))
    nodes = 2 ** depth - 1
    yield np.zeros(nodes, int), np.full(nodes, np.inf), np.zeros(nodes), np.full(nodes + 1, start)
    odds, draw = np.full(len(x), start), np.random.default_rng(seed)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        drawn = draw.random(len(x)) < subsample
        feature, last, gain, value, leaf = grow(bins, (p - hit) * drawn, p * (1 - p) * drawn, depth)
        odds += rate * value[leaf]
        threshold = np.where(last < BINS, ends[feature, np.minimum(last, BINS - 1)], np.inf)
        yield feature, threshold, gain, rate * value


def fit_boosted_trees(rows: DataFrame, features: list[str], label: str, classes: int = 3, rounds: int = 600,
                      depth: int = 8, rate: float = 0.05, subsample: float = 0.8, group_rows: int = 20_000,
                      groups: int = 8, seed: int = 42) -> DataFrame:
    """The trees of all groups and classes. Features must be filled; rows without a label take no part."""
    rows = rows.where(F.col(label).isNotNull())
    n = rows.count()
    used = min(groups, max(1, -(-n // group_rows)))
    share = F.pmod(F.xxhash64(F.lit(seed), *features), F.lit(1_000_000)) / 1_000_000
    if n > used * group_rows:
        rows = rows.where(share < used * group_rows / n)
        share = share * (n / (used * group_rows))
    slots = F.transform(F.array(*[F.lit(c) for c in range(classes)]),
                        lambda c: F.floor(share * used).cast("int") * classes + c)
    dealt = rows.select(*[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)],
                        F.col(label).cast("int").alias("label"), F.explode(slots).alias("slot"))

    def fit(key: tuple, df: pd.DataFrame) -> pd.DataFrame:
        slot, width = int(key[0]), len(features)
        # Rows in a fixed order, so that a repeated task gives the same trees.
        df = df.sort_values([*df.columns[:width], "label"], kind="stable")
        trees = boost(df.iloc[:, :width].to_numpy(float), (df["label"] == slot % classes).to_numpy(float),
                      rounds, depth, rate, subsample, seed + slot)
        return pd.DataFrame([(slot // classes, slot % classes, i, *t) for i, t in enumerate(trees)],
                            columns=["slot", "class", "round", "feature", "threshold", "gain", "value"])

    # Ranges keep every slot in a task of its own.
    return dealt.repartitionByRange(used * classes, "slot").groupBy("slot").applyInPandas(fit, TREE)


def tree_importances(trees: DataFrame, features: list[str]) -> list[tuple[str, float]]:
    """Each feature's share of the gain of all splits."""
    gains = dict(trees.select(F.explode(F.arrays_zip("feature", "gain")).alias("s"))
                 .groupBy("s.feature").agg(F.sum("s.gain")).collect())
    total = sum(gains.values()) or 1.0
    return [(f, gains.get(i, 0.0) / total) for i, f in enumerate(features)]


def score_boosted_trees(df: DataFrame, trees: DataFrame, features: list[str], classes: int = 3,
                        out: str = "probabilities") -> DataFrame:
    """df with an array of class probabilities that sum to 1. The trees, whose number
    is bounded by groups, classes and rounds, go to every task."""
    rows = trees.orderBy("slot", "class", "round").toPandas()
    feature, threshold, value = (np.stack(rows[c].to_numpy()) for c in ("feature", "threshold", "value"))
    # A value is above a threshold if it is above more of its feature's thresholds than lie below that one.
    ends = [np.unique(threshold[(feature == f) & (threshold < np.inf)]) for f in range(len(features))]
    last = np.zeros(feature.shape, np.uint16)
    for f, e in enumerate(ends):
        last[feature == f] = np.searchsorted(e, threshold[feature == f])
    forest = df.sparkSession.sparkContext.broadcast((rows["slot"].to_numpy(), rows["class"].to_numpy(), feature, last, value))

    @F.pandas_udf("array<double>")
    def probabilities(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        slots, of_class, feature, last, value = forest.value
        depth = int(np.log2(value.shape[1]))
        for columns in parts:
            x = [c.to_numpy(float) for c in columns]
            x = np.stack([np.where(np.isnan(c), 0, np.searchsorted(e, c)) for e, c in zip(ends, x)], axis=1).astype(np.uint16)
            odds = np.zeros((slots.max() + 1, classes, len(x)))
            for begin in range(0, len(x), NEAR_ROWS):
                here = slice(begin, begin + NEAR_ROWS)
                flat = x[here].ravel()
                first = np.arange(0, len(flat), x.shape[1])
                for s, c, f, t, v in zip(slots, of_class, feature, last, value):
                    odds[s, c, here] += v.take(descend(flat, first, f, t, depth) - len(f))
            p = (1 / (1 + np.exp(-odds))).mean(axis=0)
            yield pd.Series(list((p / p.sum(axis=0)).T))

    return df.withColumn(out, probabilities(*[F.col(f).cast("double") for f in features]))
