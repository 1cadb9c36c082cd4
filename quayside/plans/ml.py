"""Delay-risk models on Spark ML, and request scoring with them.

Training data is the feature table; missing values are filled with exact
train-split medians (literals) and class imbalance is handled with a
balanced weights per class. Linear models and single trees are Spark ML
estimators; forests and boosted trees come from ``quayside.operators``. Batches of
requests are scored as one job. Training jobs store their model; scoring jobs
load it and fit only where none is stored. Perturbation importances change one feature
of a row at a time; the rows themselves are read and scored once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.exprs import argmax3, micros, risk_label
from quayside.operators.boosting import fit_boosted_trees, score_boosted_trees, tree_importances
from quayside.operators.forest import fit_random_forest, forest_importances, score_changes, score_random_forest
from quayside.operators.ordered import rank_in_order
from quayside.plans.context import PortData
from quayside.plans.features import HORIZONS
from quayside.plans.model_store import ModelStore
from quayside.plans.requests import validate_risk_requests
from quayside.plans.risk import accuracy_macro_f1, numeric_features, smooth_risk, train_medians
from quayside.session import materialize

TARGET = "delay_risk_24h"
SEED = 42

# Request fields and the model features they fill.
REQUEST_FEATURES = {
    "yard_utilization_ratio": "yard_yard_utilization_ratio",
    "avg_truck_wait_min": "yard_avg_truck_wait_min",
    "wind_speed": "wx_wind_speed_mps",
    "rainfall": "wx_rainfall_mm",
    "wave_height": "wx_wave_height_m",
    "temperature": "wx_temperature_c",
    "visibility": "wx_visibility_km",
    "hour_of_day": "hour",
    "day_of_week": "weekday",
    "month": "month",
    "is_weekend": "is_weekend",
}

#: Family of a feature by the table it was taken from, which its name begins with.
FAMILY_OF_TABLE = {"yard": "Yard & Gate", "crane": "Crane & Berth", "berth": "Crane & Berth", "wx": "Weather"}
DATE_PARTS = ("hour", "weekday", "month", "is_weekend")


def tree_memory_mb(spark: SparkSession) -> int:
    """Node-group buffer for tree training: an eighth of executor memory (or of
    the local JVM heap), between 256 MiB and 1 GiB."""
    conf = spark.sparkContext.getConf().get("spark.executor.memory", None)
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    if conf and conf[-1].lower() in units and conf[:-1].isdigit():
        mb = int(conf[:-1]) * units[conf[-1].lower()]
    else:
        mb = spark.sparkContext._jvm.java.lang.Runtime.getRuntime().maxMemory() / 2 ** 20
    return int(max(256, min(1024, mb // 8)))


def feature_columns(features_df: DataFrame, extra_exclude: list[str] = ()) -> list[str]:
    """Numeric columns of the feature table except target, split and time."""
    return numeric_features(features_df, [TARGET, "split", *extra_exclude])


def filled(df: DataFrame, feats: list[str], medians: dict[str, float | None]) -> DataFrame:
    """Features cast to double with nulls replaced by train medians (0 when none exist)."""
    return df.withColumns({f: F.coalesce(F.col(f).cast("double"),
                                         F.lit(medians.get(f) if medians.get(f) is not None else 0.0))
                           for f in feats})


def dealt_out(rows: DataFrame) -> DataFrame:
    """Feature rows dealt out by call. The table is stored by time, so the rows of a split lie in few files,
    and without this few tasks would score them or learn from them."""
    return rows.repartition("port_call_id")


def with_class_weights(train: DataFrame, label: str = TARGET) -> DataFrame:
    """Balanced weights N / (k * n_c) from train label counts (a k-row table)."""
    counts = train.groupBy(label).count()
    total = counts.select(F.sum("count")).first()[0]
    k = counts.count()
    w = counts.select(label, (F.lit(total) / (F.lit(k) * F.col("count"))).alias("w"))
    return train.join(F.broadcast(w), label)


def probability_columns(scored: DataFrame, arr: F.Column | None = None) -> DataFrame:
    """probability_low/medium/high (padded to three classes), class, max probability."""
    arr = vector_to_array("probability") if arr is None else arr
    p = [F.coalesce(F.get(arr, i), F.lit(0.0)) for i in range(3)]
    total = p[0] + p[1] + p[2]
    p = [x / total for x in p]
    out = scored.withColumns({"probability_low": p[0], "probability_medium": p[1], "probability_high": p[2]})
    cls = argmax3(F.col("probability_low"), F.col("probability_medium"), F.col("probability_high"))
    return out.withColumn("predicted_risk_class", cls).withColumn(
        "max_probability", F.greatest("probability_low", "probability_medium", "probability_high"))


class PipelineScorer:
    """A trained Spark ML classifier with its feature list and fill values."""

    version: str | None = None

    def __init__(self, model: PipelineModel, feats: list[str], medians: dict[str, float | None]):
        self.model, self.features, self.medians = model, feats, medians

    def score(self, df: DataFrame) -> DataFrame:
        return probability_columns(self.model.transform(filled(df, self.features, self.medians)))

    def importances(self) -> list[tuple[str, float]]:
        """One per feature for trees, none for other classifiers."""
        imp = getattr(self.model.stages[-1], "featureImportances", None)
        return [] if imp is None else list(zip(self.features, [float(v) for v in imp.toArray()]))

    def write(self, path: str) -> None:
        self.model.write().save(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str, feats: list[str], medians: dict[str, float | None]) -> PipelineScorer:
        return cls(PipelineModel.load(path), feats, medians)


class BoostedScorer:
    """Boosted trees for the three delay-risk classes, kept as a table with a row per tree."""

    version: str | None = None

    def __init__(self, trees: DataFrame, feats: list[str], medians: dict[str, float | None]):
        self.trees, self.features, self.medians = trees, feats, medians

    def score(self, df: DataFrame) -> DataFrame:
        scored = score_boosted_trees(filled(df, self.features, self.medians), self.trees, self.features)
        return probability_columns(scored, F.col("probabilities"))

    def importances(self) -> list[tuple[str, float]]:
        return tree_importances(self.trees, self.features)

    def write(self, path: str) -> None:
        self.trees.write.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str, feats: list[str], medians: dict[str, float | None]) -> BoostedScorer:
        return cls(spark.read.parquet(path), feats, medians)


class ForestScorer(BoostedScorer):
    """A random forest for the three delay-risk classes, kept as a table with a row per tree."""

    def score(self, df: DataFrame) -> DataFrame:
        scored = score_random_forest(filled(df, self.features, self.medians), self.trees, self.features, "_p")
        return probability_columns(scored, F.col("_p")).drop("_p")

    def importances(self) -> list[tuple[str, float]]:
        return forest_importances(self.trees, self.features)

    def changes(self, df: DataFrame, factor: float, out: str) -> DataFrame:
        """df with how far its predicted class's probability moves when one feature is scaled, for each feature."""
        return score_changes(filled(df, self.features, self.medians), self.trees, self.features, factor, out)


class RuleScorer:
    """The fallback without training data: smooth probabilities from yard utilisation."""

    version, features = None, ["yard_yard_utilization_ratio"]

    def score(self, df: DataFrame) -> DataFrame:
        return probability_columns(df.withColumn("_p", F.array(*smooth_risk(F.col(self.features[0])))), F.col("_p")).drop("_p")


TYPES = {t.__name__: t for t in (PipelineScorer, BoostedScorer, ForestScorer)}


def class_weights(train: DataFrame, label: str, classes: int = 3) -> list[float]:
    """Balanced weights N / (k * n_c) of the k classes that occur; 1 for the others."""
    counts = dict(train.groupBy(label).count().collect())
    return [sum(counts.values()) / (len(counts) * counts[c]) if c in counts else 1.0 for c in range(classes)]


def fit_forest(features_df: DataFrame, label: str = TARGET, num_trees: int = 400, max_depth: int = 12,
               min_leaf: int = 20, weighted: bool = True, extra_exclude: list[str] = (),
               train: DataFrame | None = None) -> ForestScorer:
    feats = feature_columns(features_df, extra_exclude)
    train = train if train is not None else features_df.where(F.col("split") == "train")
    med = train_medians(train.withColumn("split", F.lit("train")), feats)
    t = filled(train.where(F.col(label).isNotNull()), feats, med)
    weights = class_weights(t, label) if weighted else [1.0] * 3
    return ForestScorer(materialize(fit_random_forest(t, feats, label, weights, num_trees, max_depth, min_leaf, SEED)), feats, med)


def fit_boosted(features_df: DataFrame, rounds: int = 600, **settings) -> BoostedScorer:
    """Boosted trees on the train split (see ``quayside.operators.boosting`` for the settings and the rows used)."""
    feats = feature_columns(features_df)
    med = train_medians(features_df, feats)
    train = filled(features_df.where(F.col("split") == "train"), feats, med)
    return BoostedScorer(materialize(fit_boosted_trees(train, feats, TARGET, rounds=rounds, **settings)), feats, med)


def fit_classifier(features_df: DataFrame, estimator) -> PipelineScorer:
    """Any Spark ML classifier on the train split, unweighted."""
    feats = feature_columns(features_df)
    med = train_medians(features_df, feats)
    train = filled(dealt_out(features_df.where((F.col("split") == "train") & F.col(TARGET).isNotNull())), feats, med)
    pipe = Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"), estimator])
    return PipelineScorer(pipe.fit(train.withColumn(TARGET, F.col(TARGET).cast("double"))), feats, med)


def fit_logistic(features_df: DataFrame) -> PipelineScorer:
    return fit_classifier(features_df, LogisticRegression(labelCol=TARGET, family="multinomial", maxIter=1000))


def fit_tree(features_df: DataFrame) -> PipelineScorer:
    return fit_classifier(features_df, DecisionTreeClassifier(labelCol=TARGET, maxDepth=4, minInstancesPerNode=20, seed=SEED))


def fit_quick_forest(features_df: DataFrame) -> PipelineScorer:
    """A small forest for serving while the full one isn't trained yet."""
    return fit_forest(features_df, num_trees=100, max_depth=10, min_leaf=10)


FITS = {"forest": fit_forest, "boosted": fit_boosted, "logistic": fit_logistic, "tree": fit_tree, "quick": fit_quick_forest}


def train(pd_: PortData, kind: str):
    """Fit a model of this kind on the present feature table and store it."""
    model = FITS[kind](pd_.features())
    model.version = pd_.models().save(kind, model)
    return model


def trained(pd_: PortData, kind: str):
    """The stored model of this kind; trained only where none is stored for these feeds."""
    return pd_.models().load(kind, TYPES) or train(pd_, kind)


def request_scorer(pd_: PortData, least_rows: int = 100):
    """(source, model): the first that is available of the stored forest, a small forest
    fitted once, and the rule."""
    for source, kind in (("saved", "forest"), ("quick", "quick")):
        model = pd_.models().load(kind, TYPES)
        if model is not None:
            return source, model
    labelled = (F.col("split") == "train") & F.col(TARGET).isNotNull()
    if pd_.features().where(labelled).count() > least_rows:
        return "quick", train(pd_, "quick")
    return "heuristic", RuleScorer()


def request_features(requests: DataFrame, feats: list[str], keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Requests as model rows: named features from the request, others null (filled later)."""
    cols = {f: F.lit(None).cast("double") for f in feats}
    for key, feat in REQUEST_FEATURES.items():
        if feat in cols and key in requests.columns:
            cols[feat] = F.col(key).cast("double")
    return requests.select(*keep, *[c.alias(f) for f, c in cols.items()])


def valid_requests(pd_: PortData) -> DataFrame:
    return validate_risk_requests(pd_.feeds.raw("risk_requests")).where("valid")


def _scored_output(s: DataFrame, key: str) -> DataFrame:
    return s.select(key, "predicted_risk_class", "probability_low", "probability_medium",
                    "probability_high", "max_probability")


def with_drivers(model: ForestScorer, rows: DataFrame, max_features: int | None = None, keep: int | None = None,
                 factor: float = 0.8) -> DataFrame:
    """Scored rows with ``drivers``: per feature |p'(c) - p(c)| after scaling that feature by ``factor``, where
    c is the row's predicted class and p its probability. The ``keep`` largest per row, ties by feature name."""
    feats = model.features[:max_features]
    scored = model.changes(model.score(rows), factor, "_changes")
    drivers = F.array(*[F.struct((-F.get("_changes", i)).alias("k"), F.lit(f).alias("feature"), F.col(f).alias("value"))
                        for i, f in enumerate(feats)])
    return scored.withColumn("drivers", F.slice(F.sort_array(drivers), 1, keep or len(feats))).drop("_changes")


def perturbation_scores(model: ForestScorer, rows: DataFrame, key: str, max_features: int = 30,
                        keep: int = 20, factor: float = 0.8) -> DataFrame:
    """A row per driver (see ``with_drivers``) of each row, with its importance."""
    return with_drivers(model, rows, max_features, keep, factor).select(key, F.inline("drivers")).select(
        key, "feature", F.abs("k").alias("importance"))


def family_of(feature: F.Column) -> F.Column:
    """Family of a feature: its source table's, "Temporal" for date parts, else "Other"."""
    table = F.substring_index(feature, "_", 1)
    families = F.create_map(*[F.lit(x) for pair in FAMILY_OF_TABLE.items() for x in pair])
    return F.when(feature.isin(*DATE_PARTS), F.lit("Temporal")).otherwise(F.coalesce(families[table], F.lit("Other")))


# Query entry points -------------------------------------------------------

def _held_out_scores(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    pd_ = PortData(spark, base_dir)
    scored = train(pd_, kind).score(dealt_out(pd_.features().where(F.col("split").isin("validation", "test"))))
    return scored.select("port_call_id", "predicted_risk_class", "probability_low", "probability_medium",
                         "probability_high", "max_probability", "split")


def train_delay_risk_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest scores for every validation and test row of the feature table."""
    return _held_out_scores(spark, base_dir, "forest")


def train_baseline_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial logistic regression and a shallow tree, scored per held-out split."""
    pd_ = PortData(spark, base_dir)
    held = pd_.features().where(F.col("split").isin("validation", "test"))
    logistic, tree = (train(pd_, kind).score(held).select(
        F.lit(kind).alias("model"), "split", F.col(TARGET).cast("int").alias("true_class"),
        F.col("predicted_risk_class").alias("pred_class")) for kind in ("logistic", "tree"))
    return accuracy_macro_f1(logistic.unionByName(tree), ["model", "split"]).select(
        "model", "split", "rows", "accuracy", "macro_f1")


def train_wait_regression(spark: SparkSession, base_dir: str, ridge_alpha: float = 1.0) -> DataFrame:
    """Least squares and ridge regressions of 24 h-ahead berth wait; errors per held-out split."""
    pd_ = PortData(spark, base_dir)
    feats_df = pd_.features().join(pd_.targets().select("port_call_id", "wait_time_24h"), "port_call_id") \
        .where(F.col("wait_time_24h").isNotNull())
    feats = feature_columns(feats_df.drop("wait_time_24h"))
    med = train_medians(feats_df, feats)
    data = filled(feats_df, feats, med)
    train = data.where(F.col("split") == "train")
    # Spark scales the penalty by the target's deviation and the number of rows.
    n, deviation = train.agg(F.count("*"), F.coalesce(F.stddev("wait_time_24h"), F.lit(1.0))).first()
    asm = VectorAssembler(inputCols=feats, outputCol="features")
    models = {
        "linear": LinearRegression(labelCol="wait_time_24h", regParam=0.0, standardization=False,
                                   solver="normal"),
        "ridge": LinearRegression(labelCol="wait_time_24h", regParam=ridge_alpha * deviation / max(n, 1),
                                  elasticNetParam=0.0, standardization=False, solver="normal"),
    }
    parts = []
    for name, est in models.items():
        m = Pipeline(stages=[asm, est]).fit(train)
        s = m.transform(data.where(F.col("split").isin("validation", "test")))
        parts.append(s.select(F.lit(name).alias("model"), "split",
                              (F.col("wait_time_24h") - F.col("prediction")).alias("e")))
    e = parts[0].unionByName(parts[1])
    return e.groupBy("model", "split").agg(F.count("*").alias("rows"), F.avg(F.abs("e")).alias("mae"),
                                           F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"))


def _horizon_rows(pd_: PortData, h: int) -> DataFrame:
    lab = pd_.targets().select("port_call_id", F.col(f"delay_risk_{h}h").alias("label"))
    rows = pd_.features().drop(TARGET).join(lab, "port_call_id").where(F.col("label").isNotNull())
    u = F.abs(F.xxhash64("port_call_id", F.lit(SEED + h))) % 1000 / 1000.0
    return rows.withColumn("split", F.when(u < 0.70, "train").when(u < 0.85, "validation").otherwise("test"))


def multi_horizon_models(pd_: PortData) -> dict[int, ForestScorer]:
    models = {}
    for h in HORIZONS:
        rows = _horizon_rows(pd_, h)
        train = rows.where(F.col("split") == "train")
        if train.select("label").distinct().count() < 2:
            continue
        models[h] = fit_forest(rows, label="label", num_trees=100, max_depth=5, min_leaf=1,
                               weighted=False, extra_exclude=["label"], train=train)
    return models


def horizon_scores(pd_: PortData) -> DataFrame:
    """Row counts and test scores per horizon; a horizon whose labels don't allow a fit has null scores."""
    models, out = multi_horizon_models(pd_), None
    for h in HORIZONS:
        rows = _horizon_rows(pd_, h)
        part = rows.agg(F.lit(h).cast("int").alias("horizon_hours"), F.count_if(F.col("split") == "train").alias("train_rows"),
                        F.count_if(F.col("split") == "test").alias("test_rows"))
        if h in models:
            test = models[h].score(rows.where(F.col("split") == "test"))
            scores = accuracy_macro_f1(test.select(F.col("label").cast("int").alias("true_class"),
                                                   F.col("predicted_risk_class").alias("pred_class"),
                                                   F.lit(h).cast("int").alias("horizon_hours")), ["horizon_hours"])
            part = part.join(scores.select("horizon_hours", "accuracy", "macro_f1"), "horizon_hours", "left")
        else:
            part = part.withColumns({c: F.lit(None).cast("double") for c in ("accuracy", "macro_f1")})
        out = part if out is None else out.unionByName(part)
    return out


def multi_horizon_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """One forest per horizon (24/48/72 h) with per-horizon test scores."""
    return horizon_scores(PortData(spark, base_dir))


def batch_risk_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest scores for every valid logged scoring request."""
    pd_ = PortData(spark, base_dir)
    model = trained(pd_, "forest")
    s = model.score(request_features(valid_requests(pd_), model.features))
    return _scored_output(s, "request_id").withColumn(
        "predicted_risk_label", risk_label("predicted_risk_class")).select(
        "request_id", "predicted_risk_class", "predicted_risk_label", "probability_low",
        "probability_medium", "probability_high", "max_probability")


def multi_horizon_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per valid request and horizon: that horizon's forest score, or the fixed fallback."""
    pd_ = PortData(spark, base_dir)
    models = multi_horizon_models(pd_)
    req = valid_requests(pd_)
    parts = []
    for h in HORIZONS:
        if h in models:
            m = models[h]
            s = _scored_output(m.score(request_features(req, m.features)), "request_id")
            parts.append(s.select("request_id", F.lit(h).alias("horizon_hours"), "predicted_risk_class",
                                  "probability_low", "probability_medium", "probability_high",
                                  "max_probability", F.lit(False).alias("fallback")))
        else:
            parts.append(req.select("request_id", F.lit(h).alias("horizon_hours"),
                                    F.lit(1).alias("predicted_risk_class"), F.lit(0.25).alias("probability_low"),
                                    F.lit(0.6).alias("probability_medium"), F.lit(0.15).alias("probability_high"),
                                    F.lit(0.6).alias("max_probability"), F.lit(True).alias("fallback")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("horizon_hours", F.col("horizon_hours").cast("int"))


def train_boosted_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree scores for every validation and test row of the feature table."""
    return _held_out_scores(spark, base_dir, "boosted")


def feature_importance(spark: SparkSession, base_dir: str, top: int = 50) -> DataFrame:
    """Ranked feature importances of the trained forest and the boosted trees. They sum to 1; in a
    model that never splits, all features count the same."""
    pd_, rows = PortData(spark, base_dir), []
    for kind in ("forest", "boosted"):
        found = trained(pd_, kind).importances()
        total = sum(v for _, v in found)
        rows += [(kind, f, v / total if total else 1 / len(found)) for f, v in found]
    imp = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.desc("importance"), "feature")
    return imp.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """All delay-risk models on the same held-out rows, beside always guessing the most
    frequent class; the best on the validation rows is recorded as the one to serve."""
    pd_ = PortData(spark, base_dir)
    feats = pd_.features().where(F.col(TARGET).isNotNull())
    held = dealt_out(feats.where(F.col("split").isin("validation", "test")))
    counts = feats.where(F.col("split") == "train").groupBy(TARGET).count()
    most = counts.orderBy(F.desc("count"), TARGET).select(TARGET).first()
    guesses = held.select(F.lit("majority").alias("model"), "split", F.col(TARGET).alias("true_class"),
                          F.lit(most[0] if most else 0).alias("pred_class"))
    drivers = []
    for kind in ("logistic", "tree", "forest", "boosted"):
        scored = trained(pd_, kind).score(held)
        guesses = guesses.unionByName(scored.select(F.lit(kind).alias("model"), "split", F.col(TARGET).alias("true_class"),
                                                    F.col("predicted_risk_class").alias("pred_class")))
        drivers.append(pd_.models().importances(kind).withColumn("model", F.lit(kind)))
    top = drivers[0].unionByName(drivers[1]).unionByName(drivers[2]).unionByName(drivers[3]).groupBy("model").agg(
        F.min_by("feature", F.struct(-F.col("importance"), "feature")).alias("top_feature"))
    scores = accuracy_macro_f1(guesses, ["model", "split"])
    of = lambda split, c: F.max(F.when(F.col("split") == split, F.col(c)))
    wide = scores.groupBy("model").agg(*[
        (F.coalesce(of(split, c), F.lit(0)) if c == "rows" else of(split, c)).alias(f"{split}_{c}")
        for split in ("validation", "test") for c in ("rows", "accuracy", "macro_f1")])
    # Five rows at most, so one task may rank them.
    best = Window.orderBy(F.desc("validation_macro_f1"), "model")
    out = materialize(wide.join(top, "model", "left").withColumn("rank", F.row_number().over(best).cast("int"))
                      .withColumn("selected", F.col("rank") == 1)
                      .select("model", "validation_rows", "validation_accuracy", "validation_macro_f1", "test_rows",
                              "test_accuracy", "test_macro_f1", "top_feature", "rank", "selected"))
    chosen = out.where("selected").first()
    if chosen:
        pd_.models().choose(chosen["model"])
    return out


def perturbation_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-20 local importances per valid request by scaling each feature by 0.8."""
    pd_ = PortData(spark, base_dir)
    model = trained(pd_, "forest")
    rows = filled(request_features(valid_requests(pd_), model.features), model.features, model.medians)
    return perturbation_scores(model, rows, "request_id")


def global_attribution(spark: SparkSession, base_dir: str, top: int = 15) -> DataFrame:
    """Mean absolute perturbation attribution over the validation split (top 15),
    plus the attributions of one low-risk and one high-risk example row."""
    pd_ = PortData(spark, base_dir)
    feats, model = pd_.features(), trained(pd_, "forest")
    val = filled(dealt_out(feats.where(F.col("split") == "validation")), model.features, model.medians)
    # Three steps read the attributions.
    rows = materialize(with_drivers(model, val).select("port_call_id", "predicted_risk_class", "drivers"))
    per_row = rows.select("port_call_id", "predicted_risk_class", F.inline("drivers")).select(
        "port_call_id", "predicted_risk_class", "feature", F.abs("k").alias("importance"))
    glob = per_row.groupBy("feature").agg(F.avg("importance").alias("importance"))
    glob = glob.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))
    out = glob.where(F.col("rank") <= top).select(F.lit("global").alias("kind"),
                                                  F.lit(None).cast("string").alias("port_call_id"),
                                                  "feature", "importance", F.col("rank").cast("int"))
    for cls, kind in [(0, "example_low"), (2, "example_high")]:
        pick = rows.where(F.col("predicted_risk_class") == cls).agg(F.min("port_call_id").alias("port_call_id"))
        ex = per_row.join(F.broadcast(pick), "port_call_id")
        ex = ex.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("importance"), "feature")))
        out = out.unionByName(ex.where(F.col("rank") <= 5).select(
            F.lit(kind).alias("kind"), "port_call_id", "feature", "importance", F.col("rank").cast("int")))
    return out


def feature_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest importances grouped into five feature families and ranked within each."""
    model = trained(PortData(spark, base_dir), "forest")
    imp = spark.createDataFrame(model.importances(), "feature string, importance double")
    g = imp.withColumn("family", family_of(F.col("feature")))
    w = Window.partitionBy("family").orderBy(F.desc(F.abs("importance")), "feature")
    return g.withColumn("rank", F.row_number().over(w).cast("int")).select("family", "feature", "importance", "rank")


def request_feature_mapping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid request's feature vector: value and whether it came from the request or a default."""
    pd_ = PortData(spark, base_dir)
    feats_df = pd_.features()
    feats = feature_columns(feats_df)
    med = train_medians(feats_df, feats)
    rf = request_features(valid_requests(pd_), feats)
    items = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("raw")) for f in feats])
    long = rf.select("request_id", F.inline(items))
    table = spark.createDataFrame([(f, med[f]) for f in feats], "feature string, default double")
    return long.join(F.broadcast(table), "feature").select(
        "request_id", "feature", F.coalesce("raw", "default").alias("value"),
        F.when(F.col("raw").isNotNull(), "request").otherwise("default").alias("source"))


def explanation_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Plain-language explanation per scored request: label, top five drivers, interpretations."""
    pd_ = PortData(spark, base_dir)
    model = trained(pd_, "forest")
    rows = filled(request_features(valid_requests(pd_), model.features), model.features, model.medians)
    scored = with_drivers(model, rows, keep=5)
    lines = F.transform("drivers", lambda d: F.format_string(
        "%s = %.2f (%s, moves the probability by %.1f points)", F.replace(d["feature"], F.lit("_"), F.lit(" ")),
        d["value"], family_of(d["feature"]), -100 * d["k"]))
    text = F.concat_ws(" ", F.format_string("Delay risk is %s.", F.lower(risk_label("predicted_risk_class"))),
                       F.concat(F.lit("It depends most on "), F.array_join(lines, "; "), F.lit(".")))
    return scored.select("request_id", risk_label("predicted_risk_class").alias("predicted_risk_label"), text.alias("explanation"))


# Sequences ---------------------------------------------------------------

SEQUENCE_FEATURES = ["yard_yard_utilization_ratio", "wx_wind_speed_mps", "wx_wave_height_m",
                     "wx_visibility_km", "hour"]


def build_sequences(rows: DataFrame, group: str | None, w: int, feats: list[str]) -> DataFrame:
    """Rows i with at least w earlier rows in their group: features of rows i-w..i-1.

    Positions come from ``rank_in_order`` (split across tasks even for a
    vessel holding most calls); each row is copied to the w rows that need
    it and gathered by an equi-join on (group, position), so every gathered
    list holds exactly w items.
    """
    g = group or "_all"
    if group is None:
        rows = rows.withColumn(g, F.lit(""))
    ranked = rank_in_order(rows, micros("berth_start"), ["port_call_id"], group_col=g)
    vec = F.array(*[F.col(f).cast("double") for f in feats])
    src = ranked.select(g, "pos", vec.alias("vec"))
    copies = src.select(g, F.explode(F.sequence(F.lit(1), F.lit(w))).alias("j"), "pos", "vec") \
        .select(g, (F.col("pos") + F.col("j")).alias("pos"), (F.lit(w) - F.col("j")).alias("slot"), "vec")
    targets = ranked.where(F.col("pos") >= w).select("port_call_id", g, "pos", F.col(TARGET).alias("label"))
    j = targets.join(copies, [g, "pos"])
    return j.groupBy("port_call_id", g, "label").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("slot", "vec"))), lambda x: x["vec"]).alias("seq")) \
        .select("port_call_id", (F.col(g) if group else F.lit(None).cast("string")).alias("vessel_id"), "seq", F.col("label").cast("int"))


def sequence_rows(pd_: PortData) -> DataFrame:
    vessels = pd_.aligned().select("port_call_id", "vessel_id")
    return pd_.features().join(vessels, "port_call_id")


def sequence_dataset(spark: SparkSession, base_dir: str, w: int = 8, feats: list[str] | None = None) -> DataFrame:
    """Eight-step call sequences per vessel labelled with the next call's delay risk."""
    rows = sequence_rows(PortData(spark, base_dir))
    feats = feats or SEQUENCE_FEATURES
    seq = build_sequences(rows, "vessel_id", w, feats)
    if seq.isEmpty():
        seq = build_sequences(rows.drop("vessel_id"), None, w, feats)
    return seq


def sequence_passes(spark: SparkSession, base_dir: str, w: int = 8, passes: int = 6) -> DataFrame:
    """Scores per training pass and split of a weighted classifier over flattened sequences, split by
    position. ``kept`` marks the pass with the best validation score; the first of equals.

    The optimiser takes the same steps each time, so a fit with p steps is the p-th pass of one training.
    """
    pd_ = PortData(spark, base_dir)
    seq = sequence_dataset(spark, base_dir, w)
    starts = pd_.features().select("port_call_id", "berth_start")
    d = seq.join(starts, "port_call_id")
    n = d.count()
    n_test = n * 15 // 100
    n_val = (n - n_test) * 15 // 100
    ranked = rank_in_order(d, micros("berth_start"), ["port_call_id"], out="pos")
    split = F.when(F.col("pos") >= n - n_test, "test").when(F.col("pos") >= n - n_test - n_val, "validation") \
        .otherwise("train")
    width = w * len(SEQUENCE_FEATURES)
    flat = F.flatten("seq")
    data = materialize(ranked.select(F.col("label").cast("double").alias("label"), split.alias("split"),
                                     *[F.coalesce(F.get(flat, i), F.lit(0.0)).alias(f"f{i}") for i in range(width)]))
    data = VectorAssembler(inputCols=[f"f{i}" for i in range(width)], outputCol="features").transform(data)
    train_rows = with_class_weights(data.where(F.col("split") == "train"), "label")
    history = []
    for p in range(1, passes + 1):
        model = LogisticRegression(labelCol="label", weightCol="w", maxIter=p, family="multinomial",
                                   standardization=True).fit(train_rows)
        scores = accuracy_macro_f1(model.transform(data).select(
            "split", F.col("label").cast("int").alias("true_class"),
            F.col("prediction").cast("int").alias("pred_class")), ["split"])
        history += [(p, r["split"], r["rows"], r["accuracy"], r["macro_f1"]) for r in scores.collect()]
    best = max(range(1, passes + 1), key=lambda p: (sum(r[4] for r in history if r[:2] == (p, "validation")), -p))
    return spark.createDataFrame([(*r, r[0] == best) for r in history],
                                 "pass int, split string, rows long, accuracy double, macro_f1 double, kept boolean")


def sequence_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of the best of six passes over the vessels' call sequences, per split."""
    return sequence_passes(spark, base_dir).where("kept").select("split", "rows", "accuracy", "macro_f1")
