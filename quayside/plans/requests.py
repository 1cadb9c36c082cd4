"""Logged scoring and optimisation requests: validation, answers, scenarios.

Requests are handled as tables, not one at a time: validation produces
accepted and quarantined rows, and every answer is a column expression over
the request table, so a day of requests is one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.dedup import first_per_key
from quayside.plans.context import PortData
from quayside.plans.oracle_ctes import OPT_REQUESTS


def first_failure(rules: list[tuple[str, F.Column]]) -> F.Column:
    """Name of the first rule whose failure condition holds, else null."""
    out = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out


def outside(c: str, lo, hi) -> F.Column:
    return (F.col(c) < lo) | (F.col(c) > hi)


def validate_risk_requests(raw: DataFrame) -> DataFrame:
    """One row per request id with valid and the first failed rule."""
    req = first_per_key(raw, ["request_id"])
    rules = [
        ("yard_utilization_ratio", F.col("yard_utilization_ratio").isNull()
         | outside("yard_utilization_ratio", 0, 1)),
        ("avg_truck_wait_min", F.col("avg_truck_wait_min").isNull() | (F.col("avg_truck_wait_min") < 0)),
        ("wind_speed", F.col("wind_speed") < 0),
        ("rainfall", F.col("rainfall") < 0),
        ("wave_height", F.col("wave_height") < 0),
        ("visibility", F.col("visibility") < 0),
        ("hour_of_day", outside("hour_of_day", 0, 23)),
        ("day_of_week", outside("day_of_week", 0, 6)),
        ("month", outside("month", 1, 12)),
        ("available_cranes", F.col("available_cranes") < 0),
        ("berth_utilization", outside("berth_utilization", 0, 1)),
    ]
    reason = first_failure(rules)
    return req.withColumn("reject_reason", reason).withColumn("valid", reason.isNull())


def validate_optimization_requests(raw: DataFrame) -> DataFrame:
    """One row per request id: validity, first failed rule and effective settings."""
    req = first_per_key(raw, ["request_id"]).withColumn(
        "time_window_hours", F.coalesce(F.col("time_window_hours"), F.lit(24)))
    rules = [
        ("time_window_hours", outside("time_window_hours", 1, 168)),
        ("current_yard_utilization", F.col("current_yard_utilization").isNull()
         | outside("current_yard_utilization", 0, 1)),
        ("available_cranes", F.col("available_cranes").isNull() | (F.col("available_cranes") < 1)),
        ("current_delay_risk", F.col("current_delay_risk") < 0),
        ("avg_truck_wait_min", F.col("avg_truck_wait_min") < 0),
        ("max_available_cranes", F.col("max_available_cranes") < 1),
        ("min_cranes_per_window", F.col("min_cranes_per_window") < 1),
        ("safe_yard_utilization", outside("safe_yard_utilization", 0, 1)),
        ("max_yard_utilization", outside("max_yard_utilization", 0, 1)),
    ]
    reason = first_failure(rules)
    return req.select(
        "*", reason.alias("reject_reason"), reason.isNull().alias("valid"),
        F.coalesce("max_available_cranes", "available_cranes").cast("int").alias("max_cranes"),
        F.coalesce(F.col("min_cranes_per_window"), F.lit(2)).cast("int").alias("min_cranes"),
        F.coalesce(F.col("safe_yard_utilization"), F.lit(0.80)).alias("safe_util"),
        F.coalesce(F.col("max_yard_utilization"), F.lit(0.95)).alias("max_util"),
        F.coalesce(F.col("current_delay_risk"), F.lit(0.0)).alias("risk"),
        F.coalesce(F.col("avg_truck_wait_min"), F.lit(0.0)).alias("wait"))


def answer_requests(valid: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Forward 6 h windows per request and the closed-form recommendation,
    followed by the columns of the requests that are to be kept.

    Every window of a request carries the same averages, so one expression
    per request gives the per-window answer and the totals.
    """
    r = F.col("risk")
    u = F.col("current_yard_utilization")
    max_risk = F.least(F.lit(2), F.floor(r) + 1)
    n_windows = F.greatest(F.lit(1), F.floor(F.col("time_window_hours") / 6)).cast("int")
    cranes = F.when(max_risk >= 2, F.col("min_cranes") + 2).otherwise(F.col("min_cranes")).cast("int")
    k = 10 * r
    target = (F.when(k <= 0, 0.7 * F.col("safe_util"))
              .when(k <= 50, F.least("safe_util", "max_util")).otherwise(F.col("max_util")))
    reduction = r * (F.lit(1.0) - target / F.greatest(F.lit(0.01), u))
    infeasible = ((max_risk >= 2) & (F.col("min_cranes") + 2 > F.col("max_cranes"))) | \
        (0.7 * F.col("safe_util") > F.col("max_util"))
    ok = ~infeasible
    return valid.select(
        "request_id", "time_window_hours", "risk", n_windows.alias("n_windows"),
        F.when(infeasible, "infeasible").otherwise("optimal").alias("status"),
        F.when(ok, cranes).alias("recommended_cranes"),
        F.when(ok, target).alias("recommended_yard_util"),
        F.when(ok, reduction).alias("expected_risk_reduction"),
        F.when(ok, r - reduction).alias("after_risk"),
        F.when(ok, n_windows * cranes).cast("int").alias("total_cranes"), *keep)


def answered_requests(pd_: PortData) -> DataFrame:
    v = validate_optimization_requests(pd_.feeds.raw("optimization_requests"))
    return answer_requests(v.where("valid"))


def rule_answers(valid: DataFrame) -> DataFrame:
    """Live-ingest rule: relieve high utilisation, adjust cranes, scale risk by 0.6."""
    u, c, r = F.col("current_yard_utilization"), F.col("available_cranes"), F.col("risk")
    target = (F.when(u > 0.85, F.greatest(F.lit(0.70), u - 0.15))
              .when(u < 0.60, u + 0.10).otherwise(u))
    cranes = (F.when(u > 0.85, F.least(c, F.floor(c * 1.2)))
              .when(u < 0.60, F.greatest(F.lit(2), F.floor(c * 0.9))).otherwise(c)).cast("int")
    after = F.greatest(F.lit(0.0), 0.6 * r)
    improvement = F.when(r == 0, F.lit(0.0)).otherwise((r - after) / r * 100)
    return valid.select("request_id", target.alias("recommended_yard_util"),
                        cranes.alias("recommended_cranes"), after.alias("delay_risk_after"),
                        improvement.alias("improvement_pct"))


def _scenario_frame(valid: DataFrame, proposals: list[int]) -> DataFrame:
    return valid.select("request_id", F.col("current_yard_utilization").alias("u"),
                        F.col("available_cranes").alias("c"), F.col("risk").alias("r"),
                        F.explode(F.array(*[F.lit(int(p)) for p in proposals])).alias("proposed_cranes"))


def _scenario_result(df: DataFrame, scenario: str, util2, cost, saved) -> DataFrame:
    risk2 = F.greatest(F.lit(0.0), F.col("r") - 2 * (F.col("u") - F.col("proposed_yard_util")))
    d = df.withColumn("proposed_yard_util", util2).withColumn("proposed_delay_risk", risk2) \
        .withColumn("additional_cost_usd", cost).withColumn("delay_cost_saved_usd", saved)
    net = F.col("delay_cost_saved_usd") - F.col("additional_cost_usd")
    roi = F.when(F.col("additional_cost_usd") == 0, F.lit(float("inf"))) \
        .otherwise(net / F.greatest(F.lit(1.0), F.col("additional_cost_usd")) * 100)
    return d.select("request_id", F.lit(scenario).alias("scenario"),
                    F.col("proposed_cranes").cast("int").alias("proposed_cranes"),
                    "proposed_yard_util", "proposed_delay_risk", "additional_cost_usd",
                    "delay_cost_saved_usd", net.alias("net_benefit_usd"), roi.alias("roi_percent"),
                    F.when(net > 0, "proceed").otherwise("reconsider").alias("recommendation"))


def berth_scenarios(valid: DataFrame, proposals: list[int] = (8,), horizon_hours: float = 24) -> DataFrame:
    """What-if of a proposed total crane allocation across berths."""
    d = _scenario_frame(valid, list(proposals))
    f = F.least(F.lit(1.5), F.col("proposed_cranes") / F.greatest(F.lit(1), F.col("c")))
    util2 = F.least(F.greatest(F.col("u") * (1 - 0.1 * (f - 1)), F.lit(0.5)), F.lit(0.95))
    cost = F.lit(500.0) * F.greatest(F.lit(0), F.col("proposed_cranes") - F.col("c")) * horizon_hours
    saved = F.lit(4500.0) * (F.col("r") - F.col("proposed_delay_risk"))
    return _scenario_result(d, "berth_allocation", util2, cost, saved)


def crane_scenarios(valid: DataFrame, proposals: list[int] = (25,), horizon_hours: float = 24) -> DataFrame:
    """What-if of changing the deployed crane count over a horizon."""
    d = _scenario_frame(valid, list(proposals))
    delta = F.col("proposed_cranes") - F.col("c")
    pct = 100 * delta / F.greatest(F.lit(1), F.col("c"))
    raw = F.when(delta > 0, F.col("u") * (1 - 0.01 * F.abs(pct))) \
        .otherwise(F.col("u") * (1 + 0.01 * F.abs(pct)))
    util2 = F.least(F.greatest(raw, F.lit(0.5)), F.lit(0.95))
    cost = F.when(delta > 0, F.lit(500.0) * delta * horizon_hours).otherwise(F.lit(0.0))
    saved = F.lit(4500.0) * (F.col("r") - F.col("proposed_delay_risk")) * horizon_hours / 24
    return _scenario_result(d, "crane_deployment", util2, cost, saved)


def _valid_optimization(spark, base_dir):
    v = validate_optimization_requests(PortData(spark, base_dir).feeds.raw("optimization_requests"))
    return v.where("valid")


# Query entry points -------------------------------------------------------

def risk_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and rejected scoring requests with the first failed rule."""
    v = validate_risk_requests(PortData(spark, base_dir).feeds.raw("risk_requests"))
    return v.select("request_id", "received_at", "valid", "reject_reason")


def optimization_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validated optimisation requests with defaults and overrides applied."""
    v = validate_optimization_requests(PortData(spark, base_dir).feeds.raw("optimization_requests"))
    return v.select("request_id", "valid", "reject_reason", "time_window_hours", "max_cranes",
                    "min_cranes", "safe_util", "max_util", "risk", "wait")


def optimization_request_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer for every valid optimisation request."""
    return answered_requests(PortData(spark, base_dir)).select(
        "request_id", "n_windows", "status", "recommended_cranes", "recommended_yard_util",
        "expected_risk_reduction", "after_risk", "total_cranes")


def rule_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based recommendation per valid optimisation request."""
    return rule_answers(_valid_optimization(spark, base_dir))


def berth_scenario(spark: SparkSession, base_dir: str, proposals=(8,), horizon_hours: float = 24) -> DataFrame:
    """Berth allocation what-if per valid request and proposal."""
    return berth_scenarios(_valid_optimization(spark, base_dir), proposals, horizon_hours)


def crane_scenario(spark: SparkSession, base_dir: str, proposals=(25,), horizon_hours: float = 24) -> DataFrame:
    """Crane deployment what-if per valid request and proposal."""
    return crane_scenarios(_valid_optimization(spark, base_dir), proposals, horizon_hours)


def scenario_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Berth and crane scenarios side by side, ranked by net benefit per request."""
    valid = _valid_optimization(spark, base_dir)
    both = berth_scenarios(valid).unionByName(crane_scenarios(valid))
    w = Window.partitionBy("request_id").orderBy(F.desc("net_benefit_usd"), "scenario", "proposed_cranes")
    return both.select("request_id", "scenario", "proposed_cranes", "net_benefit_usd",
                       "recommendation", F.row_number().over(w).cast("int").alias("rank")) \
        .withColumn("best", F.col("rank") == 1)


# Expected-result SQL (DuckDB, feeds registered as views) ---------------------------


OPTIMIZATION_REQUEST_VALIDATION_SQL = f"""WITH {OPT_REQUESTS}
SELECT request_id, reject_reason IS NULL AS valid, reject_reason, twh AS time_window_hours, max_cranes,
       min_cranes, safe_util, max_util, risk, wait
FROM opt_valid"""

RISK_REQUEST_VALIDATION_SQL = """
WITH f AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS _row FROM risk_requests)
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY _row) = 1),
v AS (SELECT request_id, received_at,
  CASE
    WHEN yard_utilization_ratio IS NULL OR yard_utilization_ratio < 0 OR yard_utilization_ratio > 1
      THEN 'yard_utilization_ratio'
    WHEN avg_truck_wait_min IS NULL OR avg_truck_wait_min < 0 THEN 'avg_truck_wait_min'
    WHEN wind_speed < 0 THEN 'wind_speed'
    WHEN rainfall < 0 THEN 'rainfall'
    WHEN wave_height < 0 THEN 'wave_height'
    WHEN visibility < 0 THEN 'visibility'
    WHEN hour_of_day < 0 OR hour_of_day > 23 THEN 'hour_of_day'
    WHEN day_of_week < 0 OR day_of_week > 6 THEN 'day_of_week'
    WHEN month < 1 OR month > 12 THEN 'month'
    WHEN available_cranes < 0 THEN 'available_cranes'
    WHEN berth_utilization < 0 OR berth_utilization > 1 THEN 'berth_utilization'
  END AS reject_reason FROM f)
SELECT request_id, received_at, reject_reason IS NULL AS valid, reject_reason FROM v"""

RULE_RECOMMENDATIONS_SQL = f"""WITH {OPT_REQUESTS},
v AS (SELECT request_id, current_yard_utilization AS u, available_cranes AS c, risk AS r
      FROM opt_valid WHERE reject_reason IS NULL)
SELECT request_id,
  CASE WHEN u > 0.85 THEN greatest(0.70, u - 0.15) WHEN u < 0.60 THEN u + 0.10 ELSE u END AS recommended_yard_util,
  CAST(CASE WHEN u > 0.85 THEN least(c, floor(1.2 * c)) WHEN u < 0.60 THEN greatest(2, floor(0.9 * c)) ELSE c END
       AS INTEGER) AS recommended_cranes,
  greatest(0, 0.6 * r) AS delay_risk_after,
  CASE WHEN r = 0 THEN 0.0 ELSE (r - greatest(0, 0.6 * r)) / r * 100 END AS improvement_pct
FROM v"""

BERTH_SCENARIO_SQL = f"""WITH {OPT_REQUESTS},
v AS (SELECT request_id, current_yard_utilization AS u, available_cranes AS c, risk AS r, 8 AS p
      FROM opt_valid WHERE reject_reason IS NULL),
a AS (SELECT *, least(1.5, p / greatest(1, c)) AS f FROM v),
b AS (SELECT *, least(greatest(u * (1 - 0.1 * (f - 1)), 0.5), 0.95) AS u2 FROM a),
d AS (SELECT *, greatest(0, r - 2 * (u - u2)) AS r2, 500.0 * greatest(0, p - c) * 24 AS cost FROM b),
e AS (SELECT *, 4500 * (r - r2) AS saved FROM d)
SELECT request_id, 'berth_allocation' AS scenario, p AS proposed_cranes, u2 AS proposed_yard_util,
       r2 AS proposed_delay_risk, cost AS additional_cost_usd, saved AS delay_cost_saved_usd,
       saved - cost AS net_benefit_usd,
       CASE WHEN cost = 0 THEN 'Infinity'::DOUBLE ELSE (saved - cost) / greatest(1, cost) * 100 END AS roi_percent,
       CASE WHEN saved - cost > 0 THEN 'proceed' ELSE 'reconsider' END AS recommendation
FROM e"""

CRANE_SCENARIO_SQL = f"""WITH {OPT_REQUESTS},
v AS (SELECT request_id, current_yard_utilization AS u, available_cranes AS c, risk AS r, 25 AS p
      FROM opt_valid WHERE reject_reason IS NULL),
a AS (SELECT *, p - c AS d, 100.0 * (p - c) / greatest(1, c) AS pct FROM v),
b AS (SELECT *, least(greatest(CASE WHEN d > 0 THEN u * (1 - 0.01 * abs(pct)) ELSE u * (1 + 0.01 * abs(pct)) END,
                               0.5), 0.95) AS u2 FROM a),
e AS (SELECT *, greatest(0, r - 2 * (u - u2)) AS r2, CASE WHEN d > 0 THEN 500.0 * d * 24 ELSE 0.0 END AS cost FROM b),
f AS (SELECT *, 4500 * (r - r2) * 24 / 24 AS saved FROM e)
SELECT request_id, 'crane_deployment' AS scenario, p AS proposed_cranes, u2 AS proposed_yard_util,
       r2 AS proposed_delay_risk, cost AS additional_cost_usd, saved AS delay_cost_saved_usd,
       saved - cost AS net_benefit_usd,
       CASE WHEN cost = 0 THEN 'Infinity'::DOUBLE ELSE (saved - cost) / greatest(1, cost) * 100 END AS roi_percent,
       CASE WHEN saved - cost > 0 THEN 'proceed' ELSE 'reconsider' END AS recommendation
FROM f"""


OPTIMIZATION_REQUEST_BATCH_SQL_BASE = f"""WITH {OPT_REQUESTS},
v AS (SELECT request_id, current_yard_utilization AS u, risk AS r, min_cranes, max_cranes, safe_util, max_util,
        twh FROM opt_valid WHERE reject_reason IS NULL),
a AS (SELECT *, least(2, floor(r) + 1) AS mr, CAST(greatest(1, floor(twh / 6)) AS INTEGER) AS n_windows FROM v),
b AS (SELECT *, (mr >= 2 AND min_cranes + 2 > max_cranes) OR 0.7 * safe_util > max_util AS infeasible,
        CASE WHEN mr >= 2 THEN min_cranes + 2 ELSE min_cranes END AS cranes,
        CASE WHEN 10 * r <= 0 THEN 0.7 * safe_util WHEN 10 * r <= 50 THEN least(safe_util, max_util)
             ELSE max_util END AS target FROM a)
SELECT request_id, n_windows, CASE WHEN infeasible THEN 'infeasible' ELSE 'optimal' END AS status,
  CAST(CASE WHEN NOT infeasible THEN cranes END AS INTEGER) AS recommended_cranes,
  CASE WHEN NOT infeasible THEN target END AS recommended_yard_util,
  CASE WHEN NOT infeasible THEN r * (1 - target / greatest(0.01, u)) END AS expected_risk_reduction,
  CASE WHEN NOT infeasible THEN r - r * (1 - target / greatest(0.01, u)) END AS after_risk,
  CAST(CASE WHEN NOT infeasible THEN n_windows * cranes END AS INTEGER) AS total_cranes, r AS risk, twh
FROM b"""

OPTIMIZATION_REQUEST_BATCH_SQL = f"""SELECT * EXCLUDE (risk, twh) FROM ({OPTIMIZATION_REQUEST_BATCH_SQL_BASE})"""


SCENARIO_COMPARISON_SQL = f"""WITH b AS ({BERTH_SCENARIO_SQL}), c AS ({CRANE_SCENARIO_SQL}),
u AS (SELECT request_id, scenario, proposed_cranes, net_benefit_usd, recommendation FROM b
      UNION ALL SELECT request_id, scenario, proposed_cranes, net_benefit_usd, recommendation FROM c)
SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY net_benefit_usd DESC, scenario,
                                  proposed_cranes) AS INTEGER) AS rank,
  row_number() OVER (PARTITION BY request_id ORDER BY net_benefit_usd DESC, scenario, proposed_cranes) = 1 AS best
FROM u"""
