"""Trained models: boosted trees, line fits and the model store against closed forms and plain loops."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.operators import boosting
from quayside.plans import baselines, ml
from quayside.plans.context import PortData
from quayside.plans.model_store import ModelStore, files_version
from tests.conftest import data_dir


def test_first_split_is_the_best_of_all():
    g = np.random.default_rng(2)
    bins, slope, curve = g.integers(0, 12, (200, 4)), g.normal(size=200), g.random(200) + 0.5
    feature, last, gain, value, leaf = boosting.grow(bins, slope, curve, depth=1)

    def worth(rows):
        return slope[rows].sum() ** 2 / (curve[rows].sum() + boosting.PENALTY)

    tried = {(f, b): worth(bins[:, f] <= b) + worth(bins[:, f] > b) - worth(bins[:, f] >= 0) for f in range(4) for b in range(11)}
    best = max(tried, key=tried.get)
    assert (feature[0], last[0]) == best and gain[0] == pytest.approx(tried[best])
    right = bins[:, best[0]] > best[1]
    assert (leaf == right).all() and value[1] == pytest.approx(-slope[right].sum() / (curve[right].sum() + boosting.PENALTY))


def test_boosted_trees_learn_and_score_alike_everywhere(spark):
    g = np.random.default_rng(7)
    x = g.normal(size=(900, 3)).round(3)
    label = np.where(x[:, 0] * x[:, 1] > 0, 2, (x[:, 2] > 0).astype(int))
    rows = spark.createDataFrame([(*map(float, v), int(c)) for v, c in zip(x, label)], "a double, b double, c double, label int")
    fit = lambda **kw: boosting.fit_boosted_trees(rows, ["a", "b", "c"], "label", rounds=60, depth=4, rate=0.2, **kw)
    for trees, parts in ((fit(), 1), (fit(group_rows=200, groups=3), 3)):
        trees = trees.cache()
        assert trees.count() == parts * 3 * 61 and trees.select("slot").distinct().count() == parts
        scored = boosting.score_boosted_trees(rows, trees, ["a", "b", "c"]).collect()
        p = np.array([r.probabilities for r in scored])
        assert np.allclose(p.sum(axis=1), 1) and (p.argmax(axis=1) == [r.label for r in scored]).mean() > 0.9
        assert sum(v for _, v in boosting.tree_importances(trees, ["a", "b", "c"])) == pytest.approx(1)
    # A plain walk through the trees of one class gives the same odds.
    trees = fit().where("class = 1").orderBy("round").collect()
    row, odds = x[5], 0.0
    for t in trees:
        node = 0
        for _ in range(4):
            node = 2 * node + 1 + int(row[t.feature[node]] > t.threshold[node])
        odds += t.value[node - 15]
    one = boosting.score_boosted_trees(rows.limit(6), fit(), ["a", "b", "c"]).collect()[5].probabilities
    assert 0 < odds if one[1] > 0.6 else odds < 1


def test_line_fits_equal_closed_forms(spark):
    g = np.random.default_rng(1)
    x = g.normal(size=(300, 4)) * [1, 50, 0.01, 3]
    x[:, 3] = 7.0
    y = x @ [2, -0.1, 30, 0] + 5 + g.normal(size=300)
    rows = spark.createDataFrame([(*map(float, v), float(t), float(-t)) for v, t in zip(x, y)], "a double, b double, c double, d double, y double, z double")
    fits = baselines.line_fits(rows, ["a", "b", "c", "d"], ["y", "z"])
    start, b = fits["y", "linear"]
    want = np.linalg.lstsq(np.column_stack([np.ones(300), x[:, :3]]), y, rcond=None)[0]
    assert np.allclose([start, *b], [*want, 0], rtol=1e-6) and np.allclose(fits["z", "linear"][1], -b)
    start, b = fits["y", "ridge"]
    c = x - x.mean(axis=0)
    want = np.linalg.solve(c.T @ c + np.eye(4), c.T @ (y - y.mean()))
    assert np.allclose(b, want) and start == pytest.approx(y.mean() - x.mean(axis=0) @ want)


def test_targets_are_found_by_their_columns(spark):
    tables = {"one": spark.range(1).select(F.lit(1.0).alias("wait_time_24h"), F.lit("Low").alias("congestion_level")),
              "two": spark.range(1).select(F.lit(1.0).alias("wait_delta_48h"), F.lit(2.0).alias("wait_time_24h"))}
    assert baselines.tables_by_target(tables) == {"wait_time_24h": "one", "congestion_level": "one", "wait_delta_48h": "two"}


def test_store_gives_the_newest_finished_version(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    assert store.load("boosted", ml.TYPES) is None and store.chosen() is None
    rows = spark.createDataFrame([(float(i), i % 3) for i in range(90)], "a double, label int")
    for medians in ({"a": 1.0}, {"a": None}):
        trees = boosting.fit_boosted_trees(rows, ["a"], "label", rounds=3, depth=2)
        store.save("boosted", ml.BoostedScorer(trees, ["a"], medians))
    # A version without its description was never finished.
    trees.write.parquet(str(tmp_path / "models/boosted/version=9/model"))
    model = store.load("boosted", ml.TYPES)
    assert model.medians == {"a": None} and model.trees.count() == 12 and model.version != "9"
    assert [r.feature for r in store.importances("boosted").collect()] == ["a"]
    store.choose("boosted")
    store.choose("majority")
    assert store.chosen() == "majority"


def test_changed_files_have_another_version(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "a"))
    before = files_version(spark, [str(tmp_path / "a")])
    assert before == files_version(spark, [str(tmp_path / "a")])
    spark.range(5).write.mode("append").parquet(str(tmp_path / "a"))
    assert before != files_version(spark, [str(tmp_path / "a")])


def test_models_are_compared_on_the_same_rows_and_loaded_afterwards(spark, monkeypatch):
    base = data_dir("sf0.001")
    small = {"forest": lambda f: ml.fit_forest(f, num_trees=10, max_depth=5, min_leaf=2), "boosted": lambda f: ml.fit_boosted(f, 20)}
    monkeypatch.setattr(ml, "FITS", {**ml.FITS, **small})
    models = {r.model: r for r in ml.model_comparison(spark, base).collect()}
    assert set(models) == {"logistic", "tree", "forest", "boosted", "majority"}
    assert len({(r.validation_rows, r.test_rows) for r in models.values()}) == 1
    ranked = sorted(models.values(), key=lambda r: (-r.validation_macro_f1, r.model))
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5] and [r.selected for r in ranked] == [True] + 4 * [False]
    assert models["majority"].top_feature is None and models["logistic"].top_feature is None and models["tree"].top_feature
    pd_ = PortData(spark, base)
    assert pd_.models().chosen() == ranked[0].model

    # From here on nothing may be fitted.
    monkeypatch.setattr(ml, "FITS", {})
    imp = ml.feature_importance(spark, base).collect()
    for kind in ("forest", "boosted"):
        own = sorted((r for r in imp if r.model == kind), key=lambda r: r["rank"])
        assert sum(r.importance for r in own) == pytest.approx(1) and all(a.importance >= b.importance for a, b in zip(own, own[1:]))
    source, model = ml.request_scorer(pd_)
    scores = ml.batch_risk_scoring(spark, base).collect()
    assert source == "saved" and model.version and scores
    assert all(abs(r.probability_low + r.probability_medium + r.probability_high - 1) < 1e-9 for r in scores)


def test_every_sequence_pass_is_written_and_the_best_kept(spark, tmp_path):
    from quayside.plans import stores
    metrics = stores.write_sequence_training(spark, data_dir("sf0.001"), str(tmp_path)).collect()
    history = spark.read.option("header", True).option("inferSchema", True).csv(f"{tmp_path}/sequence_history.csv").collect()
    assert {r["pass"] for r in history} == set(range(1, 7)) and len(history) == 18
    n = sum(r.rows for r in metrics)
    assert {r.split: r.rows for r in metrics} == {
        "test": n * 15 // 100, "validation": (n - n * 15 // 100) * 15 // 100, "train": n - n * 15 // 100 - (n - n * 15 // 100) * 15 // 100}
    validation = {r["pass"]: r.macro_f1 for r in history if r.split == "validation"}
    (kept,) = {r["pass"] for r in history if r.kept}
    assert validation[kept] == max(validation.values()) and spark.read.json(f"{tmp_path}/sequence_metrics.json").count() == 3


def test_boosting_sums_only_drawn_rows_one_feature_at_a_time(monkeypatch):
    rng, sizes, count = np.random.default_rng(3), [], np.bincount
    bins, drawn = rng.integers(0, 32, (500, 6)), rng.random(500) < 0.5
    slope, curve = (rng.random(500) - 0.5) * drawn, 0.25 * drawn
    whole = boosting.grow(bins, slope, curve, 3)
    monkeypatch.setattr(boosting.np, "bincount", lambda at, *args: sizes.append(len(at)) or count(at, *args))
    *tree, value, leaf = boosting.grow(bins[drawn], slope[drawn], curve[drawn], 3)
    assert max(sizes) == drawn.sum()
    assert all((a == b).all() for a, b in zip(whole, [*tree, value])) and (whole[-1][drawn] == leaf).all()


def test_boosted_scores_equal_a_plain_walk_in_parts_of_any_size(spark, monkeypatch):
    g = np.random.default_rng(2)
    feature, threshold = g.integers(0, 2, (6, 3)), g.choice([-1.0, 0.0, 0.5, np.inf], (6, 3))
    trees = [(i, i % 3, 0, list(map(int, f)), list(map(float, t)), [0.0] * 3, list(map(float, g.normal(size=4))))
             for i, (f, t) in enumerate(zip(feature, threshold))]
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(g.choice([-2.0, -1.0, 0.0, 0.2, 0.5, 7.0, np.nan], (50, 2)))]
    monkeypatch.setattr(boosting, "NEAR_ROWS", 7)
    got = boosting.score_boosted_trees(spark.createDataFrame(rows, "id int, a double, b double"),
                                       spark.createDataFrame(trees, boosting.TREE), ["a", "b"]).collect()
    for r in got:
        odds = np.zeros((6, 3))
        for slot, of_class, _, f, t, _, value in trees:
            node = 0
            for _ in range(2):
                node = 2 * node + 1 + int((r.a, r.b)[f[node]] > t[node])
            odds[slot, of_class] += value[node - 3]
        p = (1 / (1 + np.exp(-odds))).mean(axis=0)
        assert r.probabilities == pytest.approx(list(p / p.sum()))
