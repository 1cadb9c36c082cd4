"""Dashboard reads, operator decisions, backfill and payload ingest.

The stored predictions of the dashboard are the heuristic scores of yard
readings; decision analytics join the normalised decision log to the
recommendation of its window by an integer window id (equi-join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.exprs import HOUR_MICROS, micros, risk_class, risk_score
from quayside.operators.dedup import first_per_key
from quayside.operators.ordered import asof_lookup
from quayside.plans.context import PortData
from quayside.plans.recommend import recommend_windows, scored_readings, summarize_windows
from quayside.plans.risk import heuristic_scores
from quayside.sources.feeds import ORDER
from quayside.sources.payloads import skipped_payloads, weather_records
from quayside.plans.oracle_ctes import YARD_CLEAN, YARD_SCORED

WHITESPACE_EDGES = r"(?U)^\s+|\s+$"


def strip_ws(c) -> F.Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, WHITESPACE_EDGES, "")


def normalize_decisions(raw: DataFrame) -> DataFrame:
    notes = strip_ws("outcome_notes")
    notes = F.when(notes == "", None).otherwise(notes)
    return raw.select(
        "decision_id", "decision_timestamp", "window_start",
        F.lower(strip_ws("decision_type")).alias("decision_type"),
        F.lower(strip_ws("approval_status")).alias("approval_status"),
        "actual_cranes_allocated", "actual_yard_util_target", "actual_delay_risk", "actual_yard_util",
        "decision_maker", notes.alias("outcome_notes"),
        F.char_length(notes).cast("int").alias("note_chars"))


def with_window_ids(decisions: DataFrame, yard: DataFrame, window_hours: int = 24) -> DataFrame:
    """Normalised decisions with the id of the recommendation window they fall into."""
    origin = scored_readings(yard).select(F.min(micros("timestamp"))).first()[0]
    wid = F.floor((micros("window_start") - F.lit(origin)) / F.lit(window_hours * HOUR_MICROS)).cast("int")
    return normalize_decisions(decisions).withColumn("window_id", wid)


def decisions_with_windows(decisions: DataFrame, yard: DataFrame, window_hours: int = 24) -> DataFrame:
    """Normalised decisions with the recommendation of their window (left join)."""
    recs = recommend_windows(summarize_windows(yard, window_hours))
    return with_window_ids(decisions, yard, window_hours).join(recs, "window_id", "left")


# Query entry points -------------------------------------------------------

def latest_predictions(spark: SparkSession, base_dir: str, n: int = 100, start=None, end=None) -> DataFrame:
    """Most recent n stored predictions, optionally within [start, end]."""
    s = heuristic_scores(PortData(spark, base_dir).yard())
    if start is not None:
        s = s.where(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        s = s.where(F.col("timestamp") <= F.lit(end).cast("timestamp"))
    top = s.orderBy(F.desc("timestamp")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("timestamp"))).cast("int").alias("rank"),
                      "timestamp", "predicted_risk_class", "predicted_risk_label", "max_probability")


def serving_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: predictions, share high risk, mean utilisation, wait and class."""
    s = scored_readings(PortData(spark, base_dir).yard())
    return s.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("predictions"),
        (F.count(F.when(F.col("risk") == 2, 1)) * 100.0 / F.count("*")).alias("pct_high_risk"),
        F.avg("util").alias("avg_util"), F.avg("wait").alias("avg_wait"),
        F.avg("risk").alias("avg_risk_class"))


def risk_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of each predicted class and mean confidence per hour of day."""
    s = heuristic_scores(PortData(spark, base_dir).yard())
    c = F.col("predicted_risk_class")
    return s.groupBy(F.hour("timestamp").cast("int").alias("hour")).agg(
        F.count(F.when(c == 0, 1)).alias("low"), F.count(F.when(c == 1, 1)).alias("medium"),
        F.count(F.when(c == 2, 1)).alias("high"), F.avg("max_probability").alias("avg_max_probability"))


def decision_log_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical decision types and approval states, trimmed notes."""
    return normalize_decisions(PortData(spark, base_dir).feeds.plain("decisions"))


def recommended_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each decision against the recommendation of its window."""
    pd_ = PortData(spark, base_dir)
    j = decisions_with_windows(pd_.feeds.plain("decisions"), pd_.yard())
    crane_gap = (F.col("actual_cranes_allocated") - F.col("recommended_cranes")).cast("int")
    util_gap = F.col("actual_yard_util_target") - F.col("recommended_yard_util")
    nonzero = F.coalesce(crane_gap != 0, F.lit(False)) | F.coalesce(F.abs(util_gap) > 1e-9, F.lit(False))
    any_known = crane_gap.isNotNull() | util_gap.isNotNull()
    followed = F.when(nonzero, False).when(any_known, True)
    matched_id = F.when(F.col("recommended_cranes").isNotNull(), F.col("window_id"))
    return j.select("decision_id", matched_id.alias("window_id"), "decision_type", "approval_status",
                    "recommended_cranes", "actual_cranes_allocated", crane_gap.alias("crane_gap"),
                    "recommended_yard_util", "actual_yard_util_target", util_gap.alias("util_gap"),
                    followed.alias("followed"))


def decision_effectiveness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per decision type and approval state: counts and observed risk after acting."""
    pd_ = PortData(spark, base_dir)
    j = decisions_with_windows(pd_.feeds.plain("decisions"), pd_.yard())
    change = F.col("actual_delay_risk") - F.col("current_delay_risk")
    return j.groupBy("decision_type", "approval_status").agg(
        F.count("*").alias("decisions"), F.count("actual_delay_risk").alias("with_outcome"),
        F.avg("actual_delay_risk").alias("avg_actual_risk"), F.avg(change).alias("avg_risk_change"))


def backfill_grid(yard: DataFrame, step_minutes: int = 15, cranes: int = 20) -> DataFrame:
    """15-minute grid over the readings' span, each point scored from the latest reading."""
    r = yard.where(F.col("yard_utilization_ratio").isNotNull() & F.col("avg_truck_wait_min").isNotNull())
    step = step_minutes * 60_000_000
    span = r.select(F.min(micros("timestamp")).alias("lo"), F.max(micros("timestamp")).alias("hi")).first()
    if span["lo"] is None:
        return yard.sparkSession.createDataFrame(
            [], "grid_time timestamp, grid_index bigint, reading_time timestamp, predicted_risk_class int, "
                "is_run boolean, recommended_yard_util double, recommended_cranes int")
    start = span["lo"] // step * step
    points = (span["hi"] - start) // step + 1
    grid = yard.sparkSession.range(points).select(F.col("id").alias("grid_index"),
                                                  (F.lit(start) + F.col("id") * step).alias("g_us"))
    got = asof_lookup(grid, r, F.col("g_us"), micros("timestamp"),
                      right_cols=["timestamp", "yard_utilization_ratio", "avg_truck_wait_min"], prefix="r_",
                      tolerance_us=step, direction="backward")
    got = got.where(F.col("r_timestamp").isNotNull())
    u = F.col("r_yard_utilization_ratio")
    is_run = F.col("grid_index") % 4 == 0
    target = F.when(u > 0.85, F.greatest(F.lit(0.70), u - 0.15)).when(u < 0.60, u + 0.10).otherwise(u)
    crane_n = F.when(u > 0.85, min(cranes, int(1.2 * cranes))) \
        .when(u < 0.60, max(2, int(0.9 * cranes))).otherwise(cranes)
    return got.select(F.timestamp_micros("g_us").alias("grid_time"), "grid_index",
                      F.col("r_timestamp").alias("reading_time"),
                      risk_class(risk_score(u, "r_avg_truck_wait_min")).alias("predicted_risk_class"),
                      is_run.alias("is_run"), F.when(is_run, target).alias("recommended_yard_util"),
                      F.when(is_run, crane_n).cast("int").alias("recommended_cranes"))


def historical_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfilled predictions on a 15-minute grid with an hourly rule-based run."""
    return backfill_grid(PortData(spark, base_dir).yard())


def weather_payload_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One weather record per parseable payload of either provider layout."""
    raw = PortData(spark, base_dir).feeds.raw("weather_payloads")
    return weather_records(first_per_key(raw, ["payload_id"]).drop(ORDER))


def weather_payload_skips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payloads skipped by the ingest (invalid JSON or unknown layout)."""
    raw = PortData(spark, base_dir).feeds.raw("weather_payloads")
    return skipped_payloads(first_per_key(raw, ["payload_id"]).drop(ORDER))


# Expected-result SQL (DuckDB, feeds registered as views) ---------------------------

RISK_BY_HOUR_SQL = f"""WITH {YARD_CLEAN},{YARD_SCORED}
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, count(*) FILTER (WHERE risk = 0) AS low,
  count(*) FILTER (WHERE risk = 1) AS medium, count(*) FILTER (WHERE risk = 2) AS high,
  avg(CASE risk WHEN 0 THEN 0.7 ELSE 0.6 END) AS avg_max_probability
FROM yard_risk GROUP BY 1"""

SERVING_KPIS_SQL = f"""WITH {YARD_CLEAN},{YARD_SCORED}
SELECT CAST("timestamp" AS DATE) AS day, count(*) AS predictions,
  count(*) FILTER (WHERE risk = 2) * 100.0 / count(*) AS pct_high_risk, avg(u) AS avg_util, avg(w) AS avg_wait,
  avg(risk) AS avg_risk_class
FROM yard_risk GROUP BY 1"""

LATEST_PREDICTIONS_SQL = f"""WITH {YARD_CLEAN},{YARD_SCORED}
SELECT CAST(row_number() OVER (ORDER BY "timestamp" DESC) AS INTEGER) AS rank, "timestamp",
  risk AS predicted_risk_class, CASE risk WHEN 0 THEN 'Low' WHEN 1 THEN 'Medium' ELSE 'High' END
  AS predicted_risk_label, CAST(CASE risk WHEN 0 THEN 0.7 ELSE 0.6 END AS DOUBLE) AS max_probability
FROM yard_risk ORDER BY "timestamp" DESC LIMIT 100"""

DECISION_LOG_NORMALIZE_SQL = """
WITH d AS (SELECT *, regexp_replace(outcome_notes, '^\\s+|\\s+$', '', 'g') AS n FROM decisions)
SELECT decision_id, decision_timestamp, window_start,
  lower(regexp_replace(decision_type, '^\\s+|\\s+$', '', 'g')) AS decision_type,
  lower(regexp_replace(approval_status, '^\\s+|\\s+$', '', 'g')) AS approval_status,
  actual_cranes_allocated, actual_yard_util_target, actual_delay_risk, actual_yard_util, decision_maker,
  CASE WHEN n = '' THEN NULL ELSE n END AS outcome_notes,
  CAST(length(CASE WHEN n = '' THEN NULL ELSE n END) AS INTEGER) AS note_chars
FROM d"""

WEATHER_PAYLOAD_INGEST_SQL = """
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER () AS _row FROM weather_payloads)
           QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY _row) = 1),
j AS (SELECT payload_id, received_at, try_cast(body AS JSON) AS b FROM p),
k AS (SELECT *, json_type(b, '$.main') = 'OBJECT' AND json_type(b, '$.wind') = 'OBJECT' AS is_a,
        json_type(b, '$.current') = 'OBJECT' AS has_current FROM j WHERE b IS NOT NULL),
r AS (SELECT payload_id, received_at, CASE WHEN is_a THEN 'A' ELSE 'B' END AS layout,
        CASE WHEN is_a THEN to_timestamp(CAST(b->>'$.dt' AS BIGINT))
             ELSE to_timestamp(CAST(b->>'$.current.last_updated_epoch' AS BIGINT)) END AS observed_at,
        CASE WHEN is_a THEN coalesce(CAST(b->>'$.wind.speed' AS DOUBLE) * 3.6, 0.0)
             ELSE coalesce(CAST(b->>'$.current.wind_kph' AS DOUBLE), 0.0) END AS wind_speed_kmh,
        CASE WHEN is_a THEN coalesce(CAST(b->>'$.main.temp' AS DOUBLE), 20.0)
             ELSE coalesce(CAST(b->>'$.current.temp_c' AS DOUBLE), 20.0) END AS temperature_c,
        CASE WHEN is_a THEN CASE WHEN coalesce(CAST(b->>'$.visibility' AS DOUBLE), 0) = 0 THEN 10.0
                                 ELSE CAST(b->>'$.visibility' AS DOUBLE) / 1000 END
             ELSE coalesce(CAST(b->>'$.current.vis_km' AS DOUBLE), 10.0) END AS visibility_km,
        CASE WHEN is_a THEN coalesce(CAST(b->>'$.rain."1h"' AS DOUBLE), 0.0)
             ELSE coalesce(CAST(b->>'$.current.precip_mm' AS DOUBLE), 0.0) END AS rainfall_mm
      FROM k WHERE is_a OR has_current)
SELECT *, greatest(0.5, least(4.0, 0.3 * wind_speed_kmh / 3.6)) AS wave_height_m FROM r"""


DECISIONS_MATCHED_CTE = f"""{YARD_CLEAN},{YARD_SCORED},
win AS (SELECT CAST(floor((us - min(us) OVER ()) / (24 * 3600e6)) AS INTEGER) AS window_id, * FROM yard_risk),
summary AS (SELECT window_id, avg(u) AS cu, avg(risk) AS cr, max(risk) AS mr FROM win GROUP BY window_id),
recs AS (SELECT window_id, cr AS current_delay_risk,
           CAST(CASE WHEN 10 * cr <= 0 THEN 0.56 WHEN 10 * cr <= 50 THEN 0.80 ELSE 0.95 END AS DOUBLE)
             AS recommended_yard_util,
           CASE WHEN mr >= 2 THEN 4 ELSE 2 END AS recommended_cranes FROM summary),
origin AS (SELECT min(us) AS o FROM yard_risk),
d AS (SELECT decision_id, lower(regexp_replace(decision_type, '^\\s+|\\s+$', '', 'g')) AS decision_type,
        lower(regexp_replace(approval_status, '^\\s+|\\s+$', '', 'g')) AS approval_status,
        actual_cranes_allocated, actual_yard_util_target, actual_delay_risk,
        CAST(floor((epoch_us(window_start) - o) / (24 * 3600e6)) AS INTEGER) AS wid
      FROM decisions, origin),
m AS (SELECT d.*, r.window_id, r.current_delay_risk, r.recommended_yard_util, r.recommended_cranes
      FROM d LEFT JOIN recs r ON r.window_id = d.wid)"""

RECOMMENDED_VS_ACTUAL_SQL = f"""WITH {DECISIONS_MATCHED_CTE},
g AS (SELECT *, CAST(actual_cranes_allocated - recommended_cranes AS INTEGER) AS crane_gap,
        actual_yard_util_target - recommended_yard_util AS util_gap FROM m)
SELECT decision_id, window_id, decision_type, approval_status, recommended_cranes, actual_cranes_allocated,
  crane_gap, recommended_yard_util, actual_yard_util_target, util_gap,
  CASE WHEN coalesce(crane_gap <> 0, false) OR coalesce(abs(util_gap) > 1e-9, false) THEN false
       WHEN crane_gap IS NOT NULL OR util_gap IS NOT NULL THEN true END AS followed
FROM g"""

DECISION_EFFECTIVENESS_SQL = f"""WITH {DECISIONS_MATCHED_CTE}
SELECT decision_type, approval_status, count(*) AS decisions, count(actual_delay_risk) AS with_outcome,
  avg(actual_delay_risk) AS avg_actual_risk, avg(actual_delay_risk - current_delay_risk) AS avg_risk_change
FROM m GROUP BY 1, 2"""
