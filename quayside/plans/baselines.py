"""Baseline models for every wait and congestion target, to see which can be predicted.

All least-squares and ridge fits of a table come from one pass over its train
rows, which sums the products of all features and targets; the small systems
that follow are solved at once. Predictions are plain column expressions, so
one more pass scores all of them on all splits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.context import PortData
from quayside.plans.features import HORIZONS, build_refined_table, build_wait_table
from quayside.plans.ml import SEED, filled
from quayside.plans.risk import metric_rows, numeric_features, train_medians
from quayside.session import materialize
from quayside.sources.sinks import write_table

NUMERIC_TARGETS = [f"wait_{kind}_{h}h" for kind in ("time", "delta") for h in HORIZONS]
CLASS_TARGETS = ["congestion_level", "future_congestion_level"]
LEVELS = ["Low", "Medium", "High"]
SPLITS = ["train", "validation"]
SCORES = ["dataset", "target", "model", "split", "rows", "mae", "rmse", "precision", "recall", "f1"]


def tables_by_target(tables: dict[str, DataFrame]) -> dict[str, str]:
    """For each target the first table that has it, found from the schemas alone."""
    return {t: next(name for name, df in tables.items() if t in df.columns)
            for t in NUMERIC_TARGETS + CLASS_TARGETS if any(t in df.columns for df in tables.values())}


def sums_of_products(rows: DataFrame, columns: list[str]) -> np.ndarray:
    """The matrix of sums of products of a constant 1 and all columns, in one pass."""
    width = len(columns) + 1

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for df in batches:
            x = np.column_stack([np.ones(len(df)), df.to_numpy(float)])
            total += x.T @ x
        yield pd.DataFrame({"cell": np.arange(width * width), "total": total.ravel()})

    cells = rows.select(*columns).mapInPandas(products, "cell int, total double").groupBy("cell").agg(F.sum("total"))
    out = np.zeros(width * width)
    for cell, total in cells.collect():
        out[cell] = total
    return out.reshape(width, width)


def line_fits(rows: DataFrame, features: list[str], targets: list[str], alpha: float = 1.0
              ) -> dict[tuple[str, str], tuple[float, np.ndarray]]:
    """(intercept, coefficients) of the linear and the ridge fit of each target. ``alpha`` weighs
    the squared coefficients of the features as they are; the intercept isn't weighed."""
    sums = sums_of_products(rows, features + targets)
    n, k = sums[0, 0], len(features)
    if not n:
        return {(t, m): (0.0, np.zeros(k)) for t in targets for m in ("linear", "ridge")}
    mean = sums[0, 1:] / n
    spread = sums[1:, 1:] - n * np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spread)[:k], 0))
    # Features that don't vary, but for rounding, get no coefficient.
    scale[scale <= 1e-7 * np.sqrt(np.maximum(np.diag(sums)[1:k + 1], 1))] = np.inf
    xx = spread[:k, :k]
    inverse = np.linalg.pinv(xx / np.outer(scale, scale), rcond=1e-12, hermitian=True)
    fits = {}
    for i, t in enumerate(targets, k):
        xy = spread[:k, i]
        for model, b in (("linear", inverse @ (xy / scale) / scale),
                         ("ridge", np.linalg.solve(xx + alpha * np.eye(k), xy))):
            fits[t, model] = float(mean[i] - mean[:k] @ b), b
    return fits


def numeric_scores(rows: DataFrame, features: list[str], centres: dict[str, float], targets: list[str]) -> DataFrame:
    """Errors of both line fits per target and split. Features are taken from their medians, which keeps sums exact."""
    rows = rows.withColumns({f: F.col(f) - centres[f] for f in features})
    errors = [F.struct(F.lit(t).alias("target"), F.lit(m).alias("model"), (
        F.aggregate(F.array(*[F.col(f) * float(x) for f, x in zip(features, b)]), F.lit(float(start)), lambda a, x: a + x)
        - F.col(t)).alias("e")) for (t, m), (start, b) in line_fits(rows.where("split = 'train'"), features, targets).items()]
    return rows.select("split", F.inline(F.array(*errors))).groupBy("target", "model", "split").agg(
        F.count("*").alias("rows"), F.avg(F.abs("e")).alias("mae"), F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"))


def class_guesses(rows: DataFrame, features: list[str], target: str) -> DataFrame:
    """True and predicted class of each row by a logistic regression and a shallow tree."""
    level = F.array_position(F.array(*[F.lit(x) for x in LEVELS]), F.col(target)) - 1
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(rows.withColumn("label", level.cast("double")))
    models = {"logistic": LogisticRegression(family="multinomial", maxIter=200),
              "tree": DecisionTreeClassifier(maxDepth=5, seed=SEED)}
    train, parts = rows.where("split = 'train'"), []
    for name, estimator in models.items():
        scored = Pipeline(stages=[estimator]).fit(train).transform(rows)
        parts.append(scored.select(F.lit(target).alias("target"), F.lit(name).alias("model"), "split",
                                   F.col("label").cast("int").alias("true_class"), F.col("prediction").cast("int").alias("pred_class")))
    return parts[0].unionByName(parts[1])


def run_baselines(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Scores of all baselines on train and validation rows, and the class models' confusion on
    validation rows (target, model, true_class, pred_class, rows)."""
    spark = next(iter(tables.values())).sparkSession
    where = tables_by_target(tables)
    errors, guesses = [], []
    for name, table in tables.items():
        own = [t for t, at in where.items() if at == name]
        features = numeric_features(table, [*NUMERIC_TARGETS, *CLASS_TARGETS, "congestion_score"])
        medians = {f: m if m is not None else 0.0 for f, m in train_medians(table, features).items()}
        rows = materialize(filled(table, features, medians).where(F.col("split").isin(*SPLITS)))
        numeric = [t for t in own if t in NUMERIC_TARGETS]
        errors.append(numeric_scores(rows, features, medians, numeric))
        if not rows.where("split = 'train'").isEmpty():
            guesses += [class_guesses(rows, features, t) for t in own if t in CLASS_TARGETS]
    none = spark.createDataFrame([], "target string, model string, split string, true_class int, pred_class int")
    for g in guesses:
        none = none.unionByName(g)
    guesses = materialize(none)
    weighted = metric_rows(guesses, ["target", "model", "split"]).where("label = 'weighted'").select(
        "target", "model", "split", F.col("support").alias("rows"), "precision", "recall", "f1")
    scores = errors[0]
    for e in errors[1:]:
        scores = scores.unionByName(e)
    scores = scores.unionByName(weighted, allowMissingColumns=True)
    grid = [(where[t], t, m, s) for t in where for m in (("linear", "ridge") if t in NUMERIC_TARGETS else ("logistic", "tree"))
            for s in SPLITS]
    out = spark.createDataFrame(grid, "dataset string, target string, model string, split string") \
        .join(scores, ["target", "model", "split"], "left").withColumn("rows", F.coalesce("rows", F.lit(0).cast("long")))
    confusion = guesses.where("split = 'validation'").groupBy("target", "model", "true_class", "pred_class").agg(
        F.count("*").alias("rows"))
    return out.select(*SCORES), confusion


def model_tables(pd_: PortData) -> dict[str, DataFrame]:
    """The tables that hold wait and congestion targets."""
    return {"original": materialize(build_wait_table(pd_.aligned(), pd_.targets())),
            "refined": materialize(build_refined_table(pd_.targets()))}


def write_baseline_run(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write both model tables, the baselines' scores and their confusion below a folder."""
    tables = model_tables(PortData(spark, base_dir))
    scores, confusion = run_baselines(tables)
    for name, df in {**tables, "baseline_scores": scores, "baseline_confusion": confusion}.items():
        write_table(df, f"{out_dir}/{name}")
    return {"scores": scores, "confusion": confusion}


def baseline_training_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of simple models for every wait and congestion target."""
    return run_baselines(model_tables(PortData(spark, base_dir)))[0]
