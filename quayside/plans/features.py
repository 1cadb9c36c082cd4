"""Time alignment, future-looking targets and the model feature table.

* ``align_calls``: each port call gets the nearest crane spell (2 h), yard
  reading (2 h) and weather reading (3 h) around its berth start.
* ``add_delay_targets``: berth wait 24/48/72 h ahead from the hourly series
  of berth waits, deltas and delay-risk classes.
* ``build_feature_table``: date parts, trailing 24/48/72 h yard statistics,
  previous-row lags and a time-quantile split, without any future column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.exprs import HOUR_MICROS, micros
from quayside.operators.dedup import first_per_key
from quayside.operators.history import add_history
from quayside.operators.hourly import future_values, hourly_series
from quayside.operators.ordered import (asof_lookup, global_row_number, nearest_rows, one_per_instant, previous_row,
                                        trailing_stats)
from quayside.operators.stats import exact_quantiles, moments, zscore
from quayside.plans.context import PortData
from quayside.plans.oracle_ctes import ALIGNED, FEATURES, WEATHER_CLEAN, YARD_CLEAN, hourly_interpolation
from quayside.session import materialize
from quayside.sources.feeds import ORDER

ALIGNED_COLUMNS = [
    "port_call_id", "vessel_id", "berth_start", "berth_wait_hrs", "turnaround_hrs",
    "crane_operation_start", "crane_containers_handled", "crane_crane_hours",
    "yard_timestamp", "yard_yard_utilization_ratio", "yard_avg_truck_wait_min",
    "yard_congestion_index", "wx_timestamp", "wx_wind_speed_mps", "wx_wave_height_m",
    "wx_rainfall_mm", "wx_visibility_km", "wx_temperature_c",
]
HORIZONS = [24, 48, 72]
WEATHER_DEFAULTS = {"wind_speed_mps": 15.0, "wave_height_m": 1.5, "rainfall_mm": 0.0,
                    "visibility_km": 10.0, "temperature_c": 25.0}
TRAILING_HOURS = [24, 48, 72]


def align_calls(calls: DataFrame, cranes: DataFrame, yard: DataFrame, weather: DataFrame) -> DataFrame:
    """Nearest crane spell, yard reading and weather reading per call (by berth_start).

    Each table is reduced to a row per instant, and all are searched together.
    """
    left = materialize(calls.select("port_call_id", "vessel_id", "berth_start", "berth_wait_hrs", "turnaround_hrs")
                       .withColumn("_t", micros("berth_start")))
    sides = [(one_per_instant(table, micros(time), [time, *measures], prefix, ORDER), hours * HOUR_MICROS)
             for table, time, measures, prefix, hours in (
                 (cranes, "operation_start", ["containers_handled", "crane_hours"], "crane_", 2),
                 (yard, "timestamp", ["yard_utilization_ratio", "avg_truck_wait_min", "congestion_index"], "yard_", 2),
                 (weather, "timestamp", [*WEATHER_DEFAULTS], "wx_", 3))]
    instants = left.select("_t").where(F.col("_t").isNotNull()).distinct()
    a = left.join(nearest_rows(instants, sides), "_t", "left").select("*", *[f"_c{i}.r.*" for i in range(len(sides))])
    return a.select(*ALIGNED_COLUMNS)


def risk_bins(delta) -> F.Column:
    """0 if delta <= 0.5, 1 if <= 2, 2 above; null stays null."""
    return (F.when(delta.isNull(), None).when(delta <= 0.5, 0).when(delta <= 2, 1)
            .otherwise(2)).cast("int")


def add_delay_targets(aligned: DataFrame) -> DataFrame:
    """Aligned rows with a berth start, plus wait_time/wait_delta/delay_risk per horizon."""
    rows = aligned.where(F.col("berth_start").isNotNull())
    series = hourly_series(rows, "berth_start", "berth_wait_hrs")
    out = future_values(rows, "berth_start", series, HORIZONS, name="wait_time_{h}h")
    cols = {}
    for h in HORIZONS:
        delta = F.col(f"wait_time_{h}h") - F.col("berth_wait_hrs")
        cols[f"wait_delta_{h}h"] = delta
        cols[f"delay_risk_{h}h"] = risk_bins(delta)
    return out.withColumns(cols)


TARGET_COLUMNS = ["port_call_id", "berth_start"] + [f"wait_time_{h}h" for h in HORIZONS] + \
    [f"wait_delta_{h}h" for h in HORIZONS] + [f"delay_risk_{h}h" for h in HORIZONS]


def split_by_time(df: DataFrame, time_col: str, q_train: float = 0.70, q_val: float = 0.85) -> Column:
    """Train up to the q_train time quantile of df, validation up to q_val, else test."""
    qs = exact_quantiles(df.select(micros(time_col).alias("_us")), ["_us"], [q_train, q_val])["_us"]
    us = micros(time_col)
    split = (F.when(us <= F.lit(qs[q_train]), "train").when(us <= F.lit(qs[q_val]), "validation")
             .otherwise("test"))
    return F.lit(None).cast("string") if qs[q_train] is None else split


def time_quantile_split(df: DataFrame, time_col: str) -> DataFrame:
    """df with its split by time."""
    return df.withColumn("split", split_by_time(df, time_col))


DATE_PARTS = ["hour", "day", "weekday", "month", "is_weekend"]
FEATURE_VALUES = ["yard_yard_utilization_ratio", "yard_avg_truck_wait_min"]
WAIT_VALUES = ["berth_wait_hrs", "turnaround_hrs", "yard_yard_utilization_ratio", "yard_congestion_index"]
REFINED_VALUES = [*FEATURE_VALUES, "wx_wind_speed_mps", "wx_wave_height_m", "wx_rainfall_mm", "wx_visibility_km",
                  "wx_temperature_c"]


def with_history(rows: DataFrame, values: list[str]) -> DataFrame:
    """Date parts of berth_start, and per value its trailing means and deviations and its previous value.

    ``rows`` should be a stored table: several steps read it.
    """
    return add_history(rows, "berth_start", ["port_call_id"], values, TRAILING_HOURS).withColumns({
        "hour": F.hour("berth_start"), "day": F.dayofmonth("berth_start"),
        "weekday": F.weekday("berth_start"), "month": F.month("berth_start"),
        "is_weekend": (F.weekday("berth_start") >= 5).cast("int")})


def history_columns(values: list[str]) -> list[str]:
    """Names of the columns that with_history adds, in order."""
    return [*DATE_PARTS, *[c for v in values for c in (
        *[f"{v}_roll_{s}_{h}h" for h in TRAILING_HOURS for s in ("mean", "std")], f"{v}_lag")]]


def build_feature_table(targets: DataFrame) -> DataFrame:
    """Model-ready rows: targets with a 24 h label, date parts, trailing and lag features, split."""
    now = [c for c in ALIGNED_COLUMNS if c != "vessel_id"]
    rows = targets.where(F.col("delay_risk_24h").isNotNull()).select(*now, "delay_risk_24h")
    rows = with_history(time_quantile_split(rows, "berth_start"), FEATURE_VALUES)
    return rows.select(*now, *history_columns(FEATURE_VALUES), "delay_risk_24h", "split")


def congestion_levels(aligned: DataFrame) -> DataFrame:
    """Per aligned call its congestion score (sum of three z-scores) and level."""
    cols = ["yard_congestion_index", "yard_yard_utilization_ratio", "berth_wait_hrs"]
    mom = moments(aligned, cols)
    score = None
    for c in cols:
        z = zscore(c, *mom[c])
        score = z if score is None else score + z
    level = (F.when(F.col("congestion_score").isNull(), None)
             .when(F.col("congestion_score") <= 0, "Low")
             .when(F.col("congestion_score") <= 1, "Medium").otherwise("High"))
    return aligned.select("port_call_id", score.alias("congestion_score")).withColumn("congestion_level", level)


def level_ahead(now: DataFrame, column: str, ahead: Column) -> Column:
    """Level of a future value against the present distribution: Low and High lie over half a deviation off the mean."""
    m, s = moments(now, [column])[column]
    half = 0.5 * F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
    return F.when(ahead.isNull(), None).when(ahead <= m - half, "Low").when(ahead <= m + half, "Medium").otherwise("High")


def with_all(rows: DataFrame, values: list[str], targets: list[str]) -> DataFrame:
    """Rows that have every target, with the history of all rows and split by time."""
    rows = materialize(rows)
    split = split_by_time(rows.dropna(subset=targets), "berth_start")
    return with_history(rows, values).dropna(subset=targets).withColumn("split", split)


def build_wait_table(aligned: DataFrame, targets: DataFrame) -> DataFrame:
    """Current state, its history, and the berth waits and congestion level to predict."""
    now = [c for c in ALIGNED_COLUMNS if c != "vessel_id"]
    waits = [f"wait_time_{h}h" for h in HORIZONS]
    rows = targets.select(*now, *waits).join(congestion_levels(aligned), "port_call_id", "left")
    return with_all(rows, WAIT_VALUES, [*waits, "congestion_level"]).select(
        *now, *history_columns(WAIT_VALUES), "congestion_score", *waits, "congestion_level", "split")


def build_refined_table(targets: DataFrame) -> DataFrame:
    """Yard and weather state with its history, and what will change: the berth wait against now, and
    the congestion level a day ahead. Present wait, turnaround and congestion, which the targets are made of, stay out."""
    hidden = ("vessel_id", "berth_wait_hrs", "turnaround_hrs", "yard_congestion_index")
    now, deltas = [c for c in ALIGNED_COLUMNS if c not in hidden], [f"wait_delta_{h}h" for h in HORIZONS]
    series = hourly_series(targets, "berth_start", "yard_congestion_index")
    ahead = future_values(targets, "berth_start", series, [24], name="_ahead")
    ahead = ahead.withColumn("future_congestion_level", level_ahead(targets, "yard_congestion_index", F.col("_ahead")))
    rows = ahead.select(*now, *deltas, "future_congestion_level")
    return with_all(rows, REFINED_VALUES, [*deltas, "future_congestion_level"]).select(
        *now, *history_columns(REFINED_VALUES), *deltas, "future_congestion_level", "split")


# Query entry points -------------------------------------------------------

def aligned_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Port calls with their nearest crane spell, yard reading and weather reading."""
    return PortData(spark, base_dir).aligned()


def nearest_weather_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest weather reading (any distance) per distinct scoring request, with defaults."""
    pd_ = PortData(spark, base_dir)
    req = first_per_key(pd_.feeds.raw("risk_requests").select("request_id", "received_at", ORDER),
                        ["request_id"])
    measures = list(WEATHER_DEFAULTS)
    got = asof_lookup(req.select("request_id", "received_at"), pd_.weather(), micros("received_at"),
                      micros("timestamp"), right_cols=["timestamp", *measures], prefix="w_",
                      right_order=ORDER)
    return got.select("request_id", "received_at", F.col("w_timestamp").alias("weather_timestamp"),
                      *[F.coalesce(F.col(f"w_{m}"), F.lit(d)).alias(m)
                        for m, d in WEATHER_DEFAULTS.items()],
                      F.when(F.col("w_timestamp").isNotNull(), "CSV").otherwise("Default").alias("source"))


def delay_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Future berth-wait targets and delay-risk classes per aligned call."""
    return PortData(spark, base_dir).targets().select(*TARGET_COLUMNS)


def delay_risk_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The model-ready delay-risk feature table."""
    return PortData(spark, base_dir).features()


def hourly_interpolated_wait(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly truck-wait series with gaps of up to six hours interpolated."""
    s = hourly_series(PortData(spark, base_dir).yard(), "timestamp", "avg_truck_wait_min")
    return s.select("hour", "raw_mean", F.col("interp").alias("wait_interp"))


def future_congestion_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Congestion level 24 hours ahead relative to the current distribution."""
    yard = PortData(spark, base_dir).yard()
    series = hourly_series(yard, "timestamp", "congestion_index")
    rows = future_values(yard.select("timestamp", "congestion_index"), "timestamp", series, [24],
                         name="future_congestion")
    level = level_ahead(yard, "congestion_index", F.col("future_congestion"))
    return rows.select("timestamp", "congestion_index", "future_congestion",
                       level.alias("future_congestion_level"))


def trailing_yard_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 24/48/72 h mean and std of yard utilisation and truck wait per reading."""
    yard = PortData(spark, base_dir).yard()
    names = {"yard_utilization_ratio": "util", "avg_truck_wait_min": "wait"}
    roll = trailing_stats(yard, "timestamp", list(names), TRAILING_HOURS, names)
    cols = [f"{n}_roll_{s}_{h}h" for n in names.values() for h in TRAILING_HOURS
            for s in ("mean", "std")]
    return yard.select("timestamp").join(roll, "timestamp", "left").select("timestamp", *cols)


def previous_reading_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous yard reading's utilisation and wait, per reading."""
    yard = PortData(spark, base_dir).yard().select("timestamp", "yard_utilization_ratio",
                                                   "avg_truck_wait_min")
    out = previous_row(yard, "timestamp", [], ["yard_utilization_ratio", "avg_truck_wait_min"],
                       ["util_lag", "wait_lag"])
    return out.select("timestamp", "util_lag", "wait_lag")


def congestion_score_level(spark: SparkSession, base_dir: str) -> DataFrame:
    """Congestion score (sum of three z-scores) and level per aligned call."""
    return congestion_levels(PortData(spark, base_dir).aligned())


def wait_time_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model table for future berth waits and the congestion level."""
    pd_ = PortData(spark, base_dir)
    return build_wait_table(pd_.aligned(), pd_.targets())


def refined_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model table for changes of the berth wait and the congestion level a day ahead."""
    return build_refined_table(PortData(spark, base_dir).targets())


def time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train/validation/test by the 0.70 and 0.85 time quantiles of the yard readings."""
    return time_quantile_split(PortData(spark, base_dir).yard().select("timestamp"), "timestamp")


def positional_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last 15 % of readings test, 15 % of the rest validation, by time position."""
    yard = PortData(spark, base_dir).yard().select("timestamp")
    n = F.lit(yard.count())
    n_test = F.floor(n * 0.15)
    n_val = F.floor((n - n_test) * 0.15)
    idx = global_row_number(yard, "timestamp")
    split = (F.when(F.col("row_idx") >= n - n_test, "test")
             .when(F.col("row_idx") >= n - n_test - n_val, "validation").otherwise("train"))
    return idx.select("timestamp", split.alias("split"))


# Expected-result SQL (DuckDB, feeds registered as views) ---------------------------

ALIGNED_DATASET_SQL = f"WITH {ALIGNED} SELECT * FROM aligned"

NEAREST_WEATHER_LOOKUP_SQL = f"""WITH {WEATHER_CLEAN},
req AS (SELECT request_id, received_at FROM (SELECT *, row_number() OVER () AS _row FROM risk_requests)
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY _row) = 1),
m AS (SELECT r.request_id, x.* FROM req r JOIN wx_clean x ON true
      QUALIFY row_number() OVER (PARTITION BY r.request_id
        ORDER BY abs(epoch_us(x."timestamp") - epoch_us(r.received_at)), x."timestamp") = 1)
SELECT r.request_id, r.received_at, m."timestamp" AS weather_timestamp,
  coalesce(m.wind_speed_mps, 15.0) AS wind_speed_mps, coalesce(m.wave_height_m, 1.5) AS wave_height_m,
  coalesce(m.rainfall_mm, 0.0) AS rainfall_mm, coalesce(m.visibility_km, 10.0) AS visibility_km,
  coalesce(m.temperature_c, 25.0) AS temperature_c,
  CASE WHEN m."timestamp" IS NOT NULL THEN 'CSV' ELSE 'Default' END AS source
FROM req r LEFT JOIN m USING (request_id)"""

TRAILING_YARD_FEATURES_SQL = f"""WITH {YARD_CLEAN},
y AS (SELECT "timestamp", epoch_us("timestamp") AS us, yard_utilization_ratio AS u, avg_truck_wait_min AS w
      FROM yard_clean)
SELECT "timestamp",
  avg(u) OVER (ORDER BY us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS util_roll_mean_24h,
  stddev_samp(u) OVER (ORDER BY us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS util_roll_std_24h,
  avg(u) OVER (ORDER BY us RANGE BETWEEN 172799999999 PRECEDING AND CURRENT ROW) AS util_roll_mean_48h,
  stddev_samp(u) OVER (ORDER BY us RANGE BETWEEN 172799999999 PRECEDING AND CURRENT ROW) AS util_roll_std_48h,
  avg(u) OVER (ORDER BY us RANGE BETWEEN 259199999999 PRECEDING AND CURRENT ROW) AS util_roll_mean_72h,
  stddev_samp(u) OVER (ORDER BY us RANGE BETWEEN 259199999999 PRECEDING AND CURRENT ROW) AS util_roll_std_72h,
  avg(w) OVER (ORDER BY us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS wait_roll_mean_24h,
  stddev_samp(w) OVER (ORDER BY us RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS wait_roll_std_24h,
  avg(w) OVER (ORDER BY us RANGE BETWEEN 172799999999 PRECEDING AND CURRENT ROW) AS wait_roll_mean_48h,
  stddev_samp(w) OVER (ORDER BY us RANGE BETWEEN 172799999999 PRECEDING AND CURRENT ROW) AS wait_roll_std_48h,
  avg(w) OVER (ORDER BY us RANGE BETWEEN 259199999999 PRECEDING AND CURRENT ROW) AS wait_roll_mean_72h,
  stddev_samp(w) OVER (ORDER BY us RANGE BETWEEN 259199999999 PRECEDING AND CURRENT ROW) AS wait_roll_std_72h
FROM y"""

PREVIOUS_READING_LAG_SQL = f"""WITH {YARD_CLEAN}
SELECT "timestamp", lag(yard_utilization_ratio) OVER (ORDER BY "timestamp") AS util_lag,
       lag(avg_truck_wait_min) OVER (ORDER BY "timestamp") AS wait_lag
FROM yard_clean"""

HOURLY_INTERPOLATED_WAIT_SQL = f"""WITH {YARD_CLEAN},{hourly_interpolation("yard_clean", '"timestamp"',
                                                                       "avg_truck_wait_min", "wt")}
SELECT make_timestamp(h * 3600000000) AS hour, raw_mean, interp AS wait_interp FROM wt_spine"""

TIME_SPLIT_SQL = f"""WITH {YARD_CLEAN},
q AS (SELECT quantile_cont(epoch_us("timestamp"), 0.70) AS q70, quantile_cont(epoch_us("timestamp"), 0.85) AS q85
      FROM yard_clean)
SELECT "timestamp", CASE WHEN epoch_us("timestamp") <= q70 THEN 'train'
                         WHEN epoch_us("timestamp") <= q85 THEN 'validation' ELSE 'test' END AS split
FROM yard_clean, q"""

POSITIONAL_SPLIT_SQL = f"""WITH {YARD_CLEAN},
r AS (SELECT "timestamp", row_number() OVER (ORDER BY "timestamp") - 1 AS i, count(*) OVER () AS n FROM yard_clean),
c AS (SELECT *, floor(0.15 * n) AS nt FROM r),
d AS (SELECT *, floor(0.15 * (n - nt)) AS nv FROM c)
SELECT "timestamp", CASE WHEN i >= n - nt THEN 'test' WHEN i >= n - nt - nv THEN 'validation' ELSE 'train' END
  AS split FROM d"""

DELAY_TARGETS_SQL = f"""WITH {ALIGNED},
rows_ AS (SELECT * FROM aligned WHERE berth_start IS NOT NULL),
{hourly_interpolation("rows_", "berth_start", "berth_wait_hrs", "bw")},
last_h AS (SELECT max(h) AS lh FROM bw_spine),
matched AS (SELECT r.*, least(CAST(floor((2 * epoch_us(berth_start) + 3600000000 - 1) / 7200000000) AS BIGINT), lh)
              AS mh FROM rows_ r, last_h),
t AS (SELECT m.port_call_id, m.berth_start, m.berth_wait_hrs, f24.interp AS wait_time_24h,
             f48.interp AS wait_time_48h, f72.interp AS wait_time_72h
      FROM matched m LEFT JOIN bw_spine f24 ON f24.h = m.mh + 24 LEFT JOIN bw_spine f48 ON f48.h = m.mh + 48
      LEFT JOIN bw_spine f72 ON f72.h = m.mh + 72),
d AS (SELECT *, wait_time_24h - berth_wait_hrs AS wait_delta_24h, wait_time_48h - berth_wait_hrs AS wait_delta_48h,
             wait_time_72h - berth_wait_hrs AS wait_delta_72h FROM t)
SELECT port_call_id, berth_start, wait_time_24h, wait_time_48h, wait_time_72h, wait_delta_24h, wait_delta_48h,
  wait_delta_72h,
  CASE WHEN wait_delta_24h IS NULL THEN NULL WHEN wait_delta_24h <= 0.5 THEN 0 WHEN wait_delta_24h <= 2 THEN 1
       ELSE 2 END AS delay_risk_24h,
  CASE WHEN wait_delta_48h IS NULL THEN NULL WHEN wait_delta_48h <= 0.5 THEN 0 WHEN wait_delta_48h <= 2 THEN 1
       ELSE 2 END AS delay_risk_48h,
  CASE WHEN wait_delta_72h IS NULL THEN NULL WHEN wait_delta_72h <= 0.5 THEN 0 WHEN wait_delta_72h <= 2 THEN 1
       ELSE 2 END AS delay_risk_72h
FROM d"""


DELAY_RISK_FEATURE_TABLE_SQL = f"WITH {FEATURES} SELECT * FROM features"


CONGESTION_SCORE_LEVEL_SQL = f"""WITH {ALIGNED},
z AS (SELECT port_call_id,
  (yard_congestion_index - avg(yard_congestion_index) OVER ()) / coalesce(nullif(stddev_pop(yard_congestion_index) OVER (), 0), 1)
  + (yard_yard_utilization_ratio - avg(yard_yard_utilization_ratio) OVER ())
    / coalesce(nullif(stddev_pop(yard_yard_utilization_ratio) OVER (), 0), 1)
  + (berth_wait_hrs - avg(berth_wait_hrs) OVER ()) / coalesce(nullif(stddev_pop(berth_wait_hrs) OVER (), 0), 1)
  AS congestion_score FROM aligned)
SELECT port_call_id, congestion_score, CASE WHEN congestion_score IS NULL THEN NULL WHEN congestion_score <= 0
  THEN 'Low' WHEN congestion_score <= 1 THEN 'Medium' ELSE 'High' END AS congestion_level FROM z"""

FUTURE_CONGESTION_LEVEL_SQL = f"""WITH {YARD_CLEAN},
{hourly_interpolation("yard_clean", '"timestamp"', "congestion_index", "ci")},
lh AS (SELECT max(h) AS lh FROM ci_spine),
st AS (SELECT avg(congestion_index) AS m, coalesce(nullif(stddev_pop(congestion_index), 0), 1) AS s FROM yard_clean),
r AS (SELECT y."timestamp", y.congestion_index, f.interp AS future_congestion
      FROM yard_clean y, lh LEFT JOIN ci_spine f ON f.h = least(CAST(floor((2 * epoch_us(y."timestamp") + 3600000000 - 1)
                                                                     / 7200000000) AS BIGINT), lh.lh) + 24)
SELECT "timestamp", congestion_index, future_congestion,
  CASE WHEN future_congestion IS NULL THEN NULL WHEN future_congestion <= m - 0.5 * s THEN 'Low'
       WHEN future_congestion <= m + 0.5 * s THEN 'Medium' ELSE 'High' END AS future_congestion_level
FROM r, st"""

VESSEL_AIS_ENRICHMENT_SQL = f"""WITH {ALIGNED},
ais AS ({{ais}}), ves AS ({{ves}})
SELECT a.*, time_bucket(INTERVAL 1 HOUR, a.berth_start) AS time_window,
  {", ".join(f"coalesce(x.{c}, 0) AS {c}" for c in ["ais_speed_knots_mean", "ais_speed_knots_std",
   "ais_eta_hours_mean", "ais_eta_hours_min", "ais_eta_hours_max", "ais_mmsi_nunique"])},
  {", ".join(f"coalesce(v.{c}, 0) AS {c}" for c in ["vessel_arrival_delay_hours_mean",
   "vessel_arrival_delay_hours_std", "vessel_arrival_delay_hours_count", "vessel_turnaround_hours_mean",
   "vessel_turnaround_hours_std", "vessel_gross_tonnage_mean", "vessel_gross_tonnage_sum",
   "vessel_length_overall_m_mean", "vessel_length_overall_m_max", "vessel_berth_id_nunique",
   "vessel_vessel_type_Container_sum", "vessel_vessel_type_Tanker_sum", "vessel_vessel_type_Bulk_sum"])}
FROM aligned a LEFT JOIN ais x ON x.time_window = time_bucket(INTERVAL 1 HOUR, a.berth_start)
LEFT JOIN ves v ON v.time_window = time_bucket(INTERVAL 1 HOUR, a.berth_start)"""


def _enrichment_sql() -> str:
    from quayside.plans.enrichment import AIS_HOURLY_AGGREGATE_SQL, VESSEL_HOURLY_AGGREGATE_SQL
    return VESSEL_AIS_ENRICHMENT_SQL.replace("{ais}", AIS_HOURLY_AGGREGATE_SQL).replace(
        "{ves}", VESSEL_HOURLY_AGGREGATE_SQL.replace("WITH ", "WITH ", 1))


def _history_sql(source: str, values: list[str], targets: list[str]) -> str:
    """Date parts, trailing statistics, lags and split over a CTE's rows; rows without a target go after the statistics."""
    trailing = [f"{fn}({v}) OVER (ORDER BY epoch_us(berth_start) RANGE BETWEEN {h * 3600000000 - 1} PRECEDING AND CURRENT ROW) "
                f"AS {v}_roll_{name}_{h}h" for v in values for h in TRAILING_HOURS
                for fn, name in (("avg", "mean"), ("stddev_samp", "std"))]
    lags = [f"lag({v}) OVER (ORDER BY berth_start, port_call_id) AS {v}_lag" for v in values]
    return f"""history AS (
  SELECT *, CAST(hour(berth_start) AS INTEGER) AS hour, CAST(day(berth_start) AS INTEGER) AS day,
    CAST(isodow(berth_start) - 1 AS INTEGER) AS weekday, CAST(month(berth_start) AS INTEGER) AS month,
    CAST(isodow(berth_start) >= 6 AS INTEGER) AS is_weekend, {", ".join(trailing + lags)} FROM {source}),
whole AS (SELECT * FROM history WHERE {" AND ".join(f"{t} IS NOT NULL" for t in targets)}),
q AS (SELECT quantile_cont(epoch_us(berth_start), 0.70) AS q70, quantile_cont(epoch_us(berth_start), 0.85) AS q85 FROM whole)
SELECT whole.*, CASE WHEN epoch_us(berth_start) <= q70 THEN 'train' WHEN epoch_us(berth_start) <= q85 THEN 'validation'
  ELSE 'test' END AS split FROM whole, q"""


WAIT_TIME_FEATURE_TABLE_SQL = f"""WITH a AS ({ALIGNED_DATASET_SQL}), t AS ({DELAY_TARGETS_SQL}),
c AS ({CONGESTION_SCORE_LEVEL_SQL}),
now AS (SELECT a.* EXCLUDE (vessel_id), congestion_score, congestion_level, wait_time_24h, wait_time_48h, wait_time_72h
  FROM a JOIN t USING (port_call_id) JOIN c USING (port_call_id)),
{_history_sql("now", WAIT_VALUES, ["wait_time_24h", "wait_time_48h", "wait_time_72h", "congestion_level"])}"""

REFINED_FEATURE_TABLE_SQL = f"""WITH a AS ({ALIGNED_DATASET_SQL}), t AS ({DELAY_TARGETS_SQL}),
placed AS (SELECT * FROM a WHERE berth_start IS NOT NULL),
{hourly_interpolation("placed", "berth_start", "yard_congestion_index", "rc")},
st AS (SELECT avg(yard_congestion_index) AS m, coalesce(nullif(stddev_pop(yard_congestion_index), 0), 1) AS s FROM placed),
lh AS (SELECT max(h) AS lh FROM rc_spine),
f AS (SELECT p.port_call_id, CASE WHEN r.interp IS NULL THEN NULL WHEN r.interp <= m - 0.5 * s THEN 'Low'
    WHEN r.interp <= m + 0.5 * s THEN 'Medium' ELSE 'High' END AS future_congestion_level
  FROM st, lh, placed p LEFT JOIN rc_spine r
    ON r.h = least(CAST(floor((2 * epoch_us(p.berth_start) + 3600000000 - 1) / 7200000000) AS BIGINT), lh) + 24),
now AS (SELECT a.* EXCLUDE (vessel_id, berth_wait_hrs, turnaround_hrs, yard_congestion_index), wait_delta_24h, wait_delta_48h,
    wait_delta_72h, future_congestion_level FROM a JOIN t USING (port_call_id) JOIN f USING (port_call_id)),
{_history_sql("now", REFINED_VALUES, ["wait_delta_24h", "wait_delta_48h", "wait_delta_72h", "future_congestion_level"])}"""
