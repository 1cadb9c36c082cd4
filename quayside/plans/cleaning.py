"""Cleaning of the raw feeds into typed, deduplicated, flagged tables.

Order of steps matters and follows the feed rules: outlier caps use the
statistics of all input rows, keep-first dedup follows, and missing-value
medians are taken over the surviving rows, which are stored first, as they are
read again to fill the gaps. Every cleaned frame keeps the
hidden ``_order`` of its first raw row for later tie-breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.exprs import anonymize, hours_between, nan_to_null, trimmed_upper, util_ratio
from quayside.operators.dedup import distinct_rows, first_per_key
from quayside.operators.stats import cap_outliers, exact_medians, fill_with_flags, moments, zscore
from quayside.session import materialize
from quayside.sources.feeds import ORDER, Feeds
from quayside.plans.oracle_ctes import CALLS_CLEAN, WEATHER_CLEAN, YARD_CLEAN

YARD_DOUBLES = ["yard_capacity_teu", "yard_occupied_teu", "gate_in_trucks", "gate_out_trucks",
                "avg_truck_wait_min"]
WEATHER_MEASURES = ["wind_speed_mps", "wave_height_m", "rainfall_mm", "visibility_km",
                    "temperature_c"]
CALL_HOURS = ["berth_wait_hrs", "service_hrs", "turnaround_hrs"]
AIS_MEASURES = ["latitude", "longitude", "speed_knots", "heading", "eta_hours"]
COST_MEASURES = ["idle_hours", "fuel_cost_per_hour_usd", "co2_emission_kg_per_hour",
                 "total_delay_cost_usd"]


YARD_CORE = ["yard_capacity_teu", "yard_occupied_teu", "avg_truck_wait_min"]


def clean_yard_readings(raw: DataFrame, gate_capacity_per_hour: float | None = None,
                        measures: list[str] | None = None) -> DataFrame:
    """One row per timestamp with utilisation ratios and a wait z-score.

    ``measures`` limits the raw columns carried (default all); keep-first
    packs the carried columns into one aggregate, so carrying only what a
    job uses lets the parquet scan read just those columns.
    """
    measures = list(measures or YARD_DOUBLES)
    if gate_capacity_per_hour is not None:
        measures += [c for c in ("gate_in_trucks", "gate_out_trucks") if c not in measures]
    df = raw.select("timestamp", *[nan_to_null(c).alias(c) for c in measures], ORDER)
    df = materialize(first_per_key(df, ["timestamp"]))
    m, s = moments(df, ["avg_truck_wait_min"])["avg_truck_wait_min"]
    if gate_capacity_per_hour is None:
        gate = F.lit(None).cast("double")
    else:
        trucks = F.coalesce(F.col("gate_in_trucks"), F.lit(0.0)) + \
            F.coalesce(F.col("gate_out_trucks"), F.lit(0.0))
        gate = F.greatest(trucks / F.lit(float(gate_capacity_per_hour)), F.lit(0.0))
    return df.select(
        "timestamp", *measures,
        util_ratio("yard_occupied_teu", "yard_capacity_teu").alias("yard_utilization_ratio"),
        gate.alias("gate_utilization"),
        zscore("avg_truck_wait_min", m, s).alias("congestion_index"),
        ORDER)


def clean_weather_readings(raw: DataFrame) -> DataFrame:
    """NaN as null, measures capped at mean +/- 4 sd of all rows, one row per timestamp."""
    df = raw.select("timestamp", *[nan_to_null(c).alias(c) for c in WEATHER_MEASURES], ORDER)
    df = cap_outliers(df, WEATHER_MEASURES)
    return first_per_key(df, ["timestamp"]).select("timestamp", *WEATHER_MEASURES, ORDER)


def _call_hours(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "berth_wait_hrs": hours_between("berth_start", "actual_arrival"),
        "service_hrs": hours_between("departure_time", "berth_start"),
        "turnaround_hrs": hours_between("departure_time", "actual_arrival"),
    })


def clean_call_records(raw: DataFrame) -> DataFrame:
    """Trimmed calls with wait/service/turnaround hours, capped, keep-first per
    call id, numeric nulls filled with medians and text nulls with 'unknown'."""
    df = raw.select(
        *[F.trim(c).alias(c) for c in ["port_call_id", "vessel_id", "vessel_type", "berth_id"]],
        "scheduled_arrival", "actual_arrival", "berth_start", "departure_time",
        nan_to_null("gross_tonnage").alias("gross_tonnage"),
        nan_to_null("length_overall_m").alias("length_overall_m"), ORDER)
    df = cap_outliers(_call_hours(df), CALL_HOURS)
    df = materialize(first_per_key(df, ["port_call_id"]))
    numeric = CALL_HOURS + ["gross_tonnage", "length_overall_m"]
    medians = exact_medians(df, numeric)
    df = df.select("port_call_id", "vessel_id", "vessel_type", "berth_id", "scheduled_arrival",
                   "actual_arrival", "berth_start", "departure_time", *numeric, ORDER)
    out = fill_with_flags(df, medians, {"vessel_type": "unknown", "berth_id": "unknown"})
    flags = [f"{c}_was_missing" for c in numeric + ["vessel_type", "berth_id"]]
    return out.select(*[c for c in df.columns if c != ORDER], *flags, ORDER)


def clean_crane_spells(raw: DataFrame) -> DataFrame:
    """Normalised ids, exact repeats once, spell hours, handling rate, validity."""
    df = raw.select(trimmed_upper("crane_id").alias("crane_id"),
                    trimmed_upper("berth_id").alias("berth_id"),
                    "operation_start", "operation_end", "containers_handled",
                    nan_to_null("crane_hours").alias("crane_hours"), ORDER)
    df = distinct_rows(df)
    span = hours_between("operation_end", "operation_start")
    rate = F.when(F.col("crane_hours") > 0,
                  F.col("containers_handled") / F.col("crane_hours"))
    valid = (F.col("operation_end").isNotNull()
             & (F.col("operation_end") >= F.col("operation_start"))
             & (F.col("containers_handled").isNull() | (F.col("containers_handled") >= 0))
             & (F.col("crane_hours").isNull() | (F.col("crane_hours") >= 0)))
    return df.select("crane_id", "berth_id", "operation_start", "operation_end",
                     "containers_handled", "crane_hours", span.alias("span_hrs"),
                     rate.alias("moves_per_hour"), F.coalesce(valid, F.lit(False)).alias("valid"),
                     ORDER)


def clean_ais_reports(raw: DataFrame, salt: str) -> DataFrame:
    """Speed capped over all rows, keep-first per (mmsi, timestamp), medians
    filled with flags, vessel id replaced by a salted hash."""
    df = raw.select("mmsi", "timestamp", *[nan_to_null(c).alias(c) for c in AIS_MEASURES], ORDER)
    df = cap_outliers(df, ["speed_knots"])
    df = materialize(first_per_key(df, ["mmsi", "timestamp"]))
    medians = exact_medians(df, AIS_MEASURES)
    df = df.select(anonymize("mmsi", salt).alias("vessel_hash"), "timestamp", *AIS_MEASURES, ORDER)
    out = fill_with_flags(df, medians)
    return out.select("vessel_hash", "timestamp", *AIS_MEASURES,
                      *[f"{c}_was_missing" for c in AIS_MEASURES], ORDER)


def clean_cost_records(raw: DataFrame) -> DataFrame:
    """Trimmed vessel ids, exact repeats once, medians filled with flags."""
    df = raw.select(F.trim("vessel_id").alias("vessel_id"),
                    *[nan_to_null(c).alias(c) for c in COST_MEASURES], ORDER)
    df = materialize(distinct_rows(df))
    out = fill_with_flags(df, exact_medians(df, COST_MEASURES))
    return out.select("vessel_id", *COST_MEASURES,
                      *[f"{c}_was_missing" for c in COST_MEASURES], ORDER)


def session_salt(spark: SparkSession, salt: str | None) -> str:
    """The caller's salt, else the session setting quayside.anonymize.salt, else empty."""
    if salt is not None:
        return salt
    return spark.conf.get("quayside.anonymize.salt", "") or ""


# Query entry points -------------------------------------------------------

def clean_yard_gate(spark: SparkSession, base_dir: str,
                    gate_capacity_per_hour: float | None = None) -> DataFrame:
    """Cleaned yard and gate readings: one per timestamp, ratios, congestion index."""
    return clean_yard_readings(Feeds(spark, base_dir).raw("yard_gate"),
                               gate_capacity_per_hour).drop(ORDER)


def clean_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned weather readings: NaN as null, capped, one per timestamp."""
    return clean_weather_readings(Feeds(spark, base_dir).raw("weather_obs")).drop(ORDER)


def clean_port_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned port calls with derived hours, flags and median fills."""
    return clean_call_records(Feeds(spark, base_dir).raw("port_calls")).drop(ORDER)


def clean_crane_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned crane spells, invalid ones flagged rather than dropped."""
    return clean_crane_spells(Feeds(spark, base_dir).raw("crane_ops")).drop(ORDER)


def clean_ais_feed(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Cleaned AIS positions with hashed vessel ids (salt from the caller)."""
    return clean_ais_reports(Feeds(spark, base_dir).raw("ais_positions"),
                             session_salt(spark, salt)).drop(ORDER)


def clean_vessel_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned per-vessel cost and emission rates."""
    return clean_cost_records(Feeds(spark, base_dir).raw("vessel_costs")).drop(ORDER)


# Expected-result SQL (DuckDB, feeds registered as views) ---------------------------


CLEAN_YARD_GATE_SQL = f"""
WITH {YARD_CLEAN}
SELECT "timestamp", yard_capacity_teu, yard_occupied_teu, gate_in_trucks, gate_out_trucks, avg_truck_wait_min,
       yard_utilization_ratio, gate_utilization, congestion_index
FROM yard_clean"""

CLEAN_WEATHER_SQL = f"""
WITH {WEATHER_CLEAN}
SELECT "timestamp", wind_speed_mps, wave_height_m, rainfall_mm, visibility_km, temperature_c FROM wx_clean"""

CLEAN_CRANE_OPS_SQL = """
WITH c AS (
  SELECT DISTINCT upper(trim(crane_id)) AS crane_id, upper(trim(berth_id)) AS berth_id, operation_start,
         operation_end, containers_handled,
         CASE WHEN isnan(crane_hours) THEN NULL ELSE crane_hours END AS crane_hours
  FROM crane_ops)
SELECT crane_id, berth_id, operation_start, operation_end, containers_handled, crane_hours,
       (epoch_us(operation_end) - epoch_us(operation_start)) / 3.6e9 AS span_hrs,
       CASE WHEN crane_hours > 0 THEN containers_handled / crane_hours END AS moves_per_hour,
       coalesce(operation_end IS NOT NULL AND operation_end >= operation_start
                AND (containers_handled IS NULL OR containers_handled >= 0)
                AND (crane_hours IS NULL OR crane_hours >= 0), false) AS valid
FROM c"""


CLEAN_PORT_CALLS_SQL = f"""WITH {CALLS_CLEAN}
SELECT * EXCLUDE (_row) FROM calls_clean"""


CLEAN_VESSEL_COSTS_SQL = """
WITH d AS (SELECT DISTINCT trim(vessel_id) AS vessel_id,
             CASE WHEN isnan(idle_hours) THEN NULL ELSE idle_hours END AS idle_hours,
             CASE WHEN isnan(fuel_cost_per_hour_usd) THEN NULL ELSE fuel_cost_per_hour_usd END AS fuel_cost_per_hour_usd,
             CASE WHEN isnan(co2_emission_kg_per_hour) THEN NULL ELSE co2_emission_kg_per_hour END
               AS co2_emission_kg_per_hour,
             CASE WHEN isnan(total_delay_cost_usd) THEN NULL ELSE total_delay_cost_usd END AS total_delay_cost_usd
           FROM vessel_costs),
m AS (SELECT median(idle_hours) a, median(fuel_cost_per_hour_usd) b, median(co2_emission_kg_per_hour) c,
             median(total_delay_cost_usd) e FROM d)
SELECT vessel_id, coalesce(idle_hours, a) AS idle_hours, coalesce(fuel_cost_per_hour_usd, b) AS fuel_cost_per_hour_usd,
  coalesce(co2_emission_kg_per_hour, c) AS co2_emission_kg_per_hour, coalesce(total_delay_cost_usd, e)
  AS total_delay_cost_usd, CAST(idle_hours IS NULL AS INTEGER) AS idle_hours_was_missing,
  CAST(fuel_cost_per_hour_usd IS NULL AS INTEGER) AS fuel_cost_per_hour_usd_was_missing,
  CAST(co2_emission_kg_per_hour IS NULL AS INTEGER) AS co2_emission_kg_per_hour_was_missing,
  CAST(total_delay_cost_usd IS NULL AS INTEGER) AS total_delay_cost_usd_was_missing
FROM d, m"""

# With the empty salt (the default when the caller gives none).
CLEAN_AIS_FEED_SQL = """
WITH r AS (SELECT mmsi, "timestamp", row_number() OVER () AS _row,
             CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
             CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
             CASE WHEN isnan(speed_knots) THEN NULL ELSE speed_knots END AS speed_knots,
             CASE WHEN isnan(heading) THEN NULL ELSE heading END AS heading,
             CASE WHEN isnan(eta_hours) THEN NULL ELSE eta_hours END AS eta_hours FROM ais_positions),
st AS (SELECT avg(speed_knots) m, stddev_pop(speed_knots) s FROM r),
c AS (SELECT r.* REPLACE (CASE WHEN coalesce(s, 0) = 0 OR speed_knots IS NULL THEN speed_knots
                               ELSE greatest(least(speed_knots, m + 4 * s), m - 4 * s) END AS speed_knots)
      FROM r, st),
f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY mmsi, "timestamp" ORDER BY _row) = 1),
md AS (SELECT median(latitude) a, median(longitude) b, median(speed_knots) c2, median(heading) d,
              median(eta_hours) e FROM f)
SELECT left(sha256('' || CAST(mmsi AS VARCHAR)), 16) AS vessel_hash, "timestamp",
  coalesce(latitude, a) AS latitude, coalesce(longitude, b) AS longitude, coalesce(speed_knots, c2) AS speed_knots,
  coalesce(heading, d) AS heading, coalesce(eta_hours, e) AS eta_hours,
  CAST(latitude IS NULL AS INTEGER) AS latitude_was_missing, CAST(longitude IS NULL AS INTEGER) AS longitude_was_missing,
  CAST(speed_knots IS NULL AS INTEGER) AS speed_knots_was_missing, CAST(heading IS NULL AS INTEGER) AS heading_was_missing,
  CAST(eta_hours IS NULL AS INTEGER) AS eta_hours_was_missing
FROM f, md"""
