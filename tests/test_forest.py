"""Random forests: splits against a plain search, scores against a plain walk, all rows used at any size."""

from __future__ import annotations

import numpy as np
import pytest

from quayside.operators import forest


def gini(c, w):
    c = c * w
    return c.sum() - (c * c).sum() / c.sum() if c.sum() else 0.0


def test_best_split_is_the_best_of_all_with_enough_rows():
    g = np.random.default_rng(3)
    counts, w = g.integers(0, 9, (2, 4, forest.BINS, 3)).astype(float), np.array([1.0, 2.5, 0.5])
    # Every feature bins the same rows.
    counts[:] = counts[:, :1]
    for f in range(1, 4):
        counts[:, f] = counts[:, f, g.permutation(forest.BINS)]
    best, gain, sides = forest.best_splits(counts, w, min_leaf=60)
    for node in range(2):
        tried = {}
        for f in range(4):
            for b in range(forest.BINS - 1):
                left, right = counts[node, f, :b + 1].sum(axis=0), counts[node, f, b + 1:].sum(axis=0)
                if min(left.sum(), right.sum()) >= 60:
                    tried[f * (forest.BINS - 1) + b] = gini(left + right, w) - gini(left, w) - gini(right, w)
        assert gain[node] == pytest.approx(max(tried.values())) and tried[best[node]] == pytest.approx(gain[node])
        assert (sides[node].sum(axis=0) == counts[node, 0].sum(axis=0)).all() and sides[node].sum(axis=1).min() >= 60
    assert (forest.best_splits(counts, w, min_leaf=10_000)[0] == -1).all()


def test_forest_learns_from_all_parts_and_scores_like_a_plain_walk(spark, monkeypatch):
    g = np.random.default_rng(7)
    x = g.normal(size=(3000, 4)).round(3)
    label = np.where(x[:, 0] * x[:, 1] > 0, 2, (x[:, 2] > 0).astype(int))
    rows = spark.createDataFrame([(*map(float, v), int(c)) for v, c in zip(x, label)], "a double, b double, c double, d double, label int")
    names = ["a", "b", "c", "d"]
    for part_rows in (forest.PART_ROWS, 500):
        monkeypatch.setattr(forest, "PART_ROWS", part_rows)
        trees = forest.fit_random_forest(rows.repartition(8), names, "label", [1.0] * 3, trees=30, depth=7, min_leaf=5).cache()
        found = trees.orderBy("tree").collect()
        p = np.array([r.probabilities for r in forest.score_random_forest(rows, trees, names).collect()])
        assert np.allclose(p.sum(axis=1), 1) and (p.argmax(axis=1) == label).mean() > 0.9
        shares = dict(forest.forest_importances(trees, names))
        assert sum(shares.values()) == pytest.approx(1) and shares["d"] == min(shares.values())
        ends = np.frombuffer(found[0].ends).reshape(4, forest.BINS)
        total = np.zeros(3)
        for t in found:
            feature, last = np.frombuffer(t.feature, np.uint16), np.frombuffer(t.last, np.uint8)
            node = 0
            while node < len(last):
                right = last[node] != forest.CLOSED and x[5][feature[node]] > ends[feature[node]][last[node]]
                node = 2 * node + 1 + int(right)
            total += np.frombuffer(t.value, np.float32).reshape(-1, 3)[node - len(last)]
        assert np.allclose(total / 30, p[5], atol=1e-6)


def test_forest_of_equal_rows_never_splits(spark):
    rows = spark.createDataFrame([(1.0, i % 4 // 3) for i in range(400)], "a double, label int")
    trees = forest.fit_random_forest(rows, ["a"], "label", [1.0] * 3, trees=50, depth=3, min_leaf=1)
    p = forest.score_random_forest(rows.limit(1), trees, ["a"]).first().probabilities
    assert p[0] == pytest.approx(0.75, abs=0.02) and p[2] == 0


def test_deep_trees_need_no_more_jobs_and_equal_those_grown_by_level(spark, monkeypatch):
    g, names = np.random.default_rng(11), ["a", "b", "c"]
    x = g.normal(size=(2000, 3))
    rows = spark.createDataFrame([(*map(float, v), int(v[0] * v[1] > 0)) for v in x], "a double, b double, c double, label int")
    rows, jobs, grown = rows.repartition(4).cache(), [], []
    rows.count()
    for group, depth, part_rows in (("flat", 2, forest.PART_ROWS), ("deep", 8, forest.PART_ROWS), ("by level", 8, 700)):
        monkeypatch.setattr(forest, "PART_ROWS", part_rows)
        spark.sparkContext.setJobGroup(group, group)
        trees = forest.fit_random_forest(rows, names, "label", [1.0] * 3, trees=12, depth=depth, min_leaf=5)
        grown.append([tuple(map(bytes, r[1:])) for r in trees.orderBy("tree").collect()])
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0]
    assert len(grown[1]) == 12 and max(len(t[1]) for t in grown[1]) > 2 ** 5
    assert grown[1] == grown[2]


def test_changes_equal_scores_of_changed_rows(spark):
    g, names = np.random.default_rng(5), ["a", "b", "c", "d"]
    x = g.normal(2, 1, size=(1500, 4))
    label = (x[:, 0] * x[:, 1] > 4).astype(int) + (x[:, 2] > 2.5)
    rows = spark.createDataFrame([(*map(float, v), int(c)) for v, c in zip(x, label)], "a double, b double, c double, d double, label int")
    trees = forest.fit_random_forest(rows, names, "label", [1.0] * 3, trees=20, depth=6, min_leaf=5).cache()
    found = np.array([r.changes for r in forest.score_changes(rows, trees, names, 0.8).collect()])

    def scores(values):
        df = spark.createDataFrame([tuple(map(float, v)) for v in values], "a double, b double, c double, d double")
        return np.array([r.probabilities for r in forest.score_random_forest(df, trees, names).collect()])

    before, at = scores(x), np.arange(len(x))
    for i in range(4):
        changed = x.copy()
        changed[:, i] *= 0.8
        moved = np.abs(scores(changed) - before)[at, before.argmax(axis=1)]
        assert np.allclose(found[:, i], moved, atol=1e-9) and moved.max() > 0.05


def test_rows_counted_in_parts_give_the_same_tree(monkeypatch):
    g = np.random.default_rng(5)
    x = g.integers(0, forest.BINS, (700, 5)).astype(np.uint8)
    x[:, 4] = x[:, 0] > 12
    block, sizes, add = x.tobytes(), [], np.add.at
    monkeypatch.setattr(forest, "NEAR_ROWS", 100)
    monkeypatch.setattr(np, "add", type("Add", (), {"at": staticmethod(lambda to, at, n: sizes.append(len(at)) or add(to, at, n))}))
    parts = forest.grow_tree(0, [block], np.frombuffer(block, np.uint8), 4, np.ones(2), 3, 5, 1)
    assert max(sizes) == 100
    monkeypatch.setattr(forest, "NEAR_ROWS", 10_000)
    whole = forest.grow_tree(0, [block], np.frombuffer(block, np.uint8), 4, np.ones(2), 3, 5, 1)
    assert (parts.held == whole.held).all() and (parts.last == whole.last).all() and max(sizes) > 100
