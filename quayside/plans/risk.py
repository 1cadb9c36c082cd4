"""Delay-risk scoring, its evaluation, and model-input preparation.

Evaluation tables (confusion, per-class metrics) are grouped aggregates
with conditional sums, so they work for any number of rows and models.
Per-feature statistics (medians, means) are computed once over the train
split and joined back as a table with one row per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.exprs import (argmax3, fixed_probability, risk_class, risk_label,
                                      risk_score)
from quayside.operators.ordered import rank_in_order
from quayside.operators.stats import exact_quantiles
from quayside.plans.context import PortData
from quayside.plans.oracle_ctes import YARD_CLEAN, YARD_SCORED
from quayside.plans.oracle_ctes import FEATURES

CLASSES = [0, 1, 2]


def heuristic_scores(yard: DataFrame) -> DataFrame:
    """Heuristic risk per cleaned yard reading with both inputs present."""
    s = yard.where(F.col("yard_utilization_ratio").isNotNull()
                   & F.col("avg_truck_wait_min").isNotNull()).select(
        "timestamp", risk_score("yard_utilization_ratio", "avg_truck_wait_min").alias("risk_score"))
    s = s.withColumn("predicted_risk_class", risk_class("risk_score"))
    c = F.col("predicted_risk_class")
    return s.select("timestamp", "risk_score", "predicted_risk_class",
                    risk_label(c).alias("predicted_risk_label"),
                    fixed_probability(c, 0).alias("probability_low"),
                    fixed_probability(c, 1).alias("probability_medium"),
                    fixed_probability(c, 2).alias("probability_high")) \
        .withColumn("max_probability", F.greatest("probability_low", "probability_medium",
                                                  "probability_high"))


def smooth_risk(z: F.Column) -> list[F.Column]:
    """Probabilities of low, medium and high risk from utilisation z in [0, 1]."""
    low = F.greatest(F.lit(0.0), 1 - 2 * z) + 1e-6
    med = F.greatest(F.lit(0.0), 1 - F.abs(2 * z - 1)) + 1e-6
    high = F.greatest(F.lit(0.0), 2 * z - 1) + 1e-6
    return [p / (low + med + high) for p in (low, med, high)]


def smooth_probabilities(yard: DataFrame) -> DataFrame:
    """Smooth three-class probabilities per cleaned yard reading with utilisation."""
    z = F.col("yard_utilization_ratio")
    low, med, high = smooth_risk(z)
    out = yard.where(z.isNotNull()).select("timestamp", low.alias("probability_low"), med.alias("probability_medium"),
                                           high.alias("probability_high"))
    return out.withColumn("predicted_risk_class", argmax3(F.col("probability_low"),
                                                          F.col("probability_medium"),
                                                          F.col("probability_high")))


def evaluation_rows(features: DataFrame) -> DataFrame:
    """Feature rows with aligned utilisation and wait: true label and heuristic prediction."""
    return features.where(F.col("yard_yard_utilization_ratio").isNotNull()
                          & F.col("yard_avg_truck_wait_min").isNotNull()).select(
        "port_call_id", "split", F.col("delay_risk_24h").alias("true_class"),
        risk_class(risk_score("yard_yard_utilization_ratio", "yard_avg_truck_wait_min"))
        .alias("pred_class"))


def confusion(rows: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """Counts per (group, true, predicted) over the full 3 x 3 grid, zeros included."""
    group_cols = list(group_cols)
    counts = rows.groupBy(*group_cols, "true_class", "pred_class").agg(F.count("*").alias("n"))
    cells = F.explode(F.sequence(F.lit(0), F.lit(8))).alias("cell")
    base = rows.select(*group_cols).distinct() if group_cols else rows.sparkSession.range(1)
    grid = base.select(*group_cols, cells).select(
        *group_cols, (F.col("cell") / 3).cast("int").alias("true_class"),
        (F.col("cell") % 3).cast("int").alias("pred_class"))
    return grid.join(counts, [*group_cols, "true_class", "pred_class"], "left") \
        .select(*group_cols, "true_class", "pred_class", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def _per_class_sums(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    t, p = F.col("true_class"), F.col("pred_class")
    aggs = [F.count("*").alias("total"), F.count(F.when(t == p, 1)).alias("correct")]
    for c in CLASSES:
        aggs += [F.count(F.when((t == c) & (p == c), 1)).alias(f"tp{c}"),
                 F.count(F.when(p == c, 1)).alias(f"pc{c}"),
                 F.count(F.when(t == c, 1)).alias(f"tc{c}")]
    return rows.groupBy(*group_cols).agg(*aggs)


def _safe_div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def metric_rows(rows: DataFrame, group_cols: list[str] = ()) -> DataFrame:
    """Per-class precision/recall/F1/support plus macro, weighted and accuracy rows."""
    group_cols = list(group_cols)
    s = _per_class_sums(rows, group_cols)
    items = []
    prf = {}
    for c in CLASSES:
        pr = _safe_div(F.col(f"tp{c}"), F.col(f"pc{c}"))
        rc = _safe_div(F.col(f"tp{c}"), F.col(f"tc{c}"))
        f1 = _safe_div(2 * pr * rc, pr + rc)
        prf[c] = (pr, rc, f1)
        items.append(F.struct(F.lit(str(c)).alias("label"), pr.alias("precision"),
                              rc.alias("recall"), f1.alias("f1"),
                              F.col(f"tc{c}").cast("long").alias("support")))
    total = F.col("total")
    macro = [sum(prf[c][i] for c in CLASSES) / 3 for i in range(3)]
    weighted = [_safe_div(sum(prf[c][i] * F.col(f"tc{c}") for c in CLASSES), total) for i in range(3)]
    acc = _safe_div(F.col("correct"), total)
    items.append(F.struct(F.lit("macro").alias("label"), *[m.alias(n) for m, n in
                          zip(macro, ["precision", "recall", "f1"])], total.cast("long").alias("support")))
    items.append(F.struct(F.lit("weighted").alias("label"), *[m.alias(n) for m, n in
                          zip(weighted, ["precision", "recall", "f1"])], total.cast("long").alias("support")))
    items.append(F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                          acc.alias("f1"), total.cast("long").alias("support")))
    return s.select(*group_cols, F.inline(F.array(*items)))


def accuracy_macro_f1(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """rows, accuracy and macro-F1 per group (zero divisions count 0)."""
    m = metric_rows(rows, group_cols)
    return m.groupBy(*group_cols).agg(
        F.max(F.when(F.col("label") == "accuracy", F.col("support"))).alias("rows"),
        F.max(F.when(F.col("label") == "accuracy", F.col("f1"))).alias("accuracy"),
        F.max(F.when(F.col("label") == "macro", F.col("f1"))).alias("macro_f1"))


def numeric_features(df: DataFrame, exclude: list[str]) -> list[str]:
    """Double and integer columns of ``df`` not in ``exclude``, in schema order."""
    keep = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, keep) and f.name not in exclude]


def long_values(df: DataFrame, id_cols: list[str], features: list[str]) -> DataFrame:
    """(id..., feature, value) rows, one per feature of each row."""
    return df.select(*id_cols, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])))


def train_medians(features_df: DataFrame, features: list[str]) -> dict[str, float | None]:
    """Exact medians of each feature over the train split."""
    q = exact_quantiles(features_df.where(F.col("split") == "train"), features, [0.5])
    return {f: q[f][0.5] for f in features}


def impute_long(features_df: DataFrame, exclude: list[str]) -> DataFrame:
    """(port_call_id, split, feature, value, imputed) with train-median fills."""
    feats = numeric_features(features_df, exclude)
    med = train_medians(features_df, feats)
    table = features_df.sparkSession.createDataFrame(
        [(f, m) for f, m in med.items()], "feature string, median double")
    lv = long_values(features_df, ["port_call_id", "split"], feats)
    return lv.join(F.broadcast(table), "feature", "left").select(
        "port_call_id", "split", "feature", F.coalesce("value", "median").alias("value"),
        (F.col("value").isNull() & F.col("median").isNotNull()).alias("imputed"))


MODEL_EXCLUDE = ["delay_risk_24h"]


# Query entry points -------------------------------------------------------

def heuristic_risk_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heuristic delay-risk class and fixed probabilities per yard reading."""
    return heuristic_scores(PortData(spark, base_dir).yard())


def smooth_risk_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smooth fallback probabilities from yard utilisation."""
    return smooth_probabilities(PortData(spark, base_dir).yard())


def confusion_matrix(spark: SparkSession, base_dir: str, split: str | None = None) -> DataFrame:
    """3 x 3 confusion of heuristic predictions against 24 h delay-risk labels."""
    rows = evaluation_rows(PortData(spark, base_dir).features())
    if split:
        rows = rows.where(F.col("split") == split)
    return confusion(rows)


def classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of heuristic predictions."""
    return metric_rows(evaluation_rows(PortData(spark, base_dir).features()))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced class weights N / (k * n_c) over the train split."""
    train = PortData(spark, base_dir).features().where(F.col("split") == "train")
    counts = train.groupBy(F.col("delay_risk_24h").alias("class")).agg(F.count("*").alias("n"))
    total = counts.select(F.sum("n")).scalar()
    k = counts.select(F.count("*")).scalar()
    return counts.select(F.col("class").cast("int"), "n", (total / (k * F.col("n"))).alias("weight"))


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label counts per split and predicted-class counts, with shares."""
    pd_ = PortData(spark, base_dir)
    labels = pd_.features().groupBy("split", F.col("delay_risk_24h").alias("class")).count() \
        .select(F.lit("label").alias("kind"), "split", "class", F.col("count").alias("n"))
    preds = heuristic_scores(pd_.yard()).groupBy(F.col("predicted_risk_class").alias("class")).count() \
        .select(F.lit("predicted").alias("kind"), F.lit("all").alias("split"), "class",
                F.col("count").alias("n"))
    both = labels.unionByName(preds)
    w = Window.partitionBy("kind", "split")
    return both.select("kind", "split", F.col("class").cast("int"), "n",
                       (F.col("n") / F.sum("n").over(w)).alias("share"))


def regression_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAE and RMSE of the persistence forecast of 24 h-ahead berth wait, per split and overall."""
    pd_ = PortData(spark, base_dir)
    t = pd_.targets().select("port_call_id", "wait_time_24h", "berth_wait_hrs")
    rows = pd_.features().select("port_call_id", "split").join(t, "port_call_id") \
        .where(F.col("wait_time_24h").isNotNull() & F.col("berth_wait_hrs").isNotNull())
    err = F.col("wait_time_24h") - F.col("berth_wait_hrs")
    rows = rows.select("split", err.alias("e"))
    aggs = [F.count("*").alias("rows"), F.avg(F.abs("e")).alias("mae"),
            F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse")]
    return rows.groupBy("split").agg(*aggs).unionByName(
        rows.agg(*aggs).select(F.lit("all").alias("split"), "rows", "mae", "rmse"))


def median_imputation_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train-split medians filled into every split, per row and feature."""
    feats = PortData(spark, base_dir).features()
    return impute_long(feats, MODEL_EXCLUDE).select("port_call_id", "feature", "value", "imputed")


def standard_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Imputed features standardised with train mean and population deviation."""
    lv = impute_long(PortData(spark, base_dir).features(), MODEL_EXCLUDE)
    stats = lv.where(F.col("split") == "train").groupBy("feature").agg(
        F.avg("value").alias("m"), F.stddev_pop("value").alias("s"))
    s1 = F.when(F.col("s").isNull() | (F.col("s") == 0), F.lit(1.0)).otherwise(F.col("s"))
    return lv.join(F.broadcast(stats), "feature", "left").select(
        "port_call_id", "feature", ((F.col("value") - F.col("m")) / s1).alias("scaled"))


def stratified_split(spark: SparkSession, base_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Seeded 80/20 holdout that keeps each class's share (floor of 20 % per class)."""
    feats = PortData(spark, base_dir).features().select("port_call_id", "delay_risk_24h")
    key = F.xxhash64("port_call_id", F.lit(seed))
    ranked = rank_in_order(feats, key, ["port_call_id"], group_col="delay_risk_24h")
    counts = feats.groupBy("delay_risk_24h").agg(F.count("*").alias("n_c"))
    j = ranked.join(counts, "delay_risk_24h")
    test = F.col("pos") < F.floor(F.col("n_c") * test_share)
    return j.select("port_call_id", "delay_risk_24h",
                    F.when(test, "test").otherwise("train").alias("holdout"))


# Expected-result SQL (DuckDB, feeds registered as views) ---------------------------


HEURISTIC_RISK_SCORING_SQL = f"""WITH {YARD_CLEAN},{YARD_SCORED}
SELECT "timestamp", risk_score, risk AS predicted_risk_class,
       CASE risk WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' ELSE 'High' END AS predicted_risk_label,
       CASE risk WHEN 0 THEN 0.7 WHEN 1 THEN 0.25 ELSE 0.1 END::DOUBLE AS probability_low,
       CASE risk WHEN 0 THEN 0.25 WHEN 1 THEN 0.6 ELSE 0.3 END::DOUBLE AS probability_medium,
       CASE risk WHEN 0 THEN 0.05 WHEN 1 THEN 0.15 ELSE 0.6 END::DOUBLE AS probability_high,
       CASE risk WHEN 0 THEN 0.7 WHEN 1 THEN 0.6 ELSE 0.6 END::DOUBLE AS max_probability
FROM yard_risk"""

SMOOTH_RISK_PROBABILITIES_SQL = f"""WITH {YARD_CLEAN},
r AS (SELECT "timestamp", greatest(0, 1 - 2 * yard_utilization_ratio) + 1e-6 AS lo,
             greatest(0, 1 - abs(2 * yard_utilization_ratio - 1)) + 1e-6 AS me,
             greatest(0, 2 * yard_utilization_ratio - 1) + 1e-6 AS hi
      FROM yard_clean WHERE yard_utilization_ratio IS NOT NULL),
p AS (SELECT "timestamp", lo / (lo + me + hi) AS probability_low, me / (lo + me + hi) AS probability_medium,
             hi / (lo + me + hi) AS probability_high FROM r)
SELECT *, CASE WHEN probability_low >= probability_medium AND probability_low >= probability_high THEN 0
               WHEN probability_medium >= probability_high THEN 1 ELSE 2 END AS predicted_risk_class
FROM p"""


EVALUATION_ROWS_CTE = f"""{FEATURES},
ev AS (SELECT split, delay_risk_24h AS t,
         CASE WHEN 0.6 * yard_yard_utilization_ratio + 0.4 * least(yard_avg_truck_wait_min / 100.0, 1.0) < 0.4
              THEN 0 WHEN 0.6 * yard_yard_utilization_ratio + 0.4 * least(yard_avg_truck_wait_min / 100.0, 1.0) < 0.7
              THEN 1 ELSE 2 END AS p
       FROM features WHERE yard_yard_utilization_ratio IS NOT NULL AND yard_avg_truck_wait_min IS NOT NULL)"""

CONFUSION_MATRIX_SQL = f"""WITH {EVALUATION_ROWS_CTE},
grid AS (SELECT t.true_class, p.pred_class FROM range(3) t(true_class), range(3) p(pred_class))
SELECT CAST(g.true_class AS INTEGER) AS true_class, CAST(g.pred_class AS INTEGER) AS pred_class,
  count(ev.t) AS n
FROM grid g LEFT JOIN ev ON ev.t = g.true_class AND ev.p = g.pred_class GROUP BY 1, 2"""

CLASS_WEIGHTS_SQL = f"""WITH {FEATURES},
c AS (SELECT delay_risk_24h AS class, count(*) AS n FROM features WHERE split = 'train' GROUP BY 1)
SELECT CAST(class AS INTEGER) AS class, n, (SELECT sum(n) FROM c) / ((SELECT count(*) FROM c) * n) AS weight FROM c"""

REGRESSION_ERRORS_SQL = f"""WITH {FEATURES},
t AS (SELECT a.port_call_id, s.interp AS wait_time_24h, a.berth_wait_hrs FROM f_rows a
      LEFT JOIN fbw_spine s ON s.h = least(CAST(floor((2 * a.us + 3600000000 - 1) / 7200000000) AS BIGINT),
                                           (SELECT lh FROM f_last)) + 24),
e AS (SELECT f.split, t.wait_time_24h - t.berth_wait_hrs AS err FROM features f JOIN t USING (port_call_id)
      WHERE t.wait_time_24h IS NOT NULL AND t.berth_wait_hrs IS NOT NULL)
SELECT split, count(*) AS rows, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse FROM e GROUP BY 1
UNION ALL SELECT 'all', count(*), avg(abs(err)), sqrt(avg(err * err)) FROM e"""


CLASSIFICATION_METRICS_SQL = f"""WITH {EVALUATION_ROWS_CTE},
pc AS (SELECT c, count(*) FILTER (WHERE t = c AND p = c) AS tp, count(*) FILTER (WHERE p = c) AS np,
         count(*) FILTER (WHERE t = c) AS nt FROM ev, range(3) r(c) GROUP BY c),
m AS (SELECT c, CASE WHEN np = 0 THEN 0.0 ELSE tp / np END AS pr, CASE WHEN nt = 0 THEN 0.0 ELSE tp / nt END AS rc,
        nt FROM pc),
f AS (SELECT *, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1 FROM m),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE t = p) AS ok FROM ev)
SELECT CAST(c AS VARCHAR) AS label, pr AS precision, rc AS recall, f1, nt AS support FROM f
UNION ALL SELECT 'macro', avg(pr), avg(rc), avg(f1), (SELECT n FROM tot) FROM f
UNION ALL SELECT 'weighted', sum(pr * nt) / (SELECT n FROM tot), sum(rc * nt) / (SELECT n FROM tot),
  sum(f1 * nt) / (SELECT n FROM tot), (SELECT n FROM tot) FROM f
UNION ALL SELECT 'accuracy', ok / n, ok / n, ok / n, n FROM tot"""

LABEL_DISTRIBUTION_SQL = f"""WITH {FEATURES},{YARD_SCORED},
l AS (SELECT 'label' AS kind, split, delay_risk_24h AS class, count(*) AS n FROM features GROUP BY 2, 3),
p AS (SELECT 'predicted' AS kind, 'all' AS split, risk AS class, count(*) AS n FROM yard_risk GROUP BY 3),
u AS (SELECT * FROM l UNION ALL SELECT * FROM p)
SELECT kind, split, CAST(class AS INTEGER) AS class, n, n / sum(n) OVER (PARTITION BY kind, split) AS share FROM u"""
