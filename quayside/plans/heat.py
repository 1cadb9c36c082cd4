"""Congestion heat tables and their summary.

All are grouped aggregates over bounded key spaces (berth x hour,
weekday x hour, hour, day); normalisations use a scalar subquery on the
aggregated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.context import PortData
from quayside.plans.cleaning import WEATHER_MEASURES
from quayside.plans.oracle_ctes import WEATHER_CLEAN, YARD_CLEAN

# English weekday names, Monday first (weekday 0..6).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def berth_hour_counts(cranes: DataFrame) -> DataFrame:
    spells = cranes.where(F.col("berth_id").isNotNull())
    cells = spells.groupBy("berth_id", F.hour("operation_start").alias("hour")) \
        .agg(F.count("*").alias("operations"))
    peak = F.lit(cells.select(F.max("operations")).first()[0])
    return cells.select("berth_id", F.col("hour").cast("int"), "operations",
                        (F.col("operations") / peak).alias("intensity"))


def berth_utilisation(cranes: DataFrame) -> DataFrame:
    spells = cranes.where(F.col("valid") & F.col("berth_id").isNotNull())
    util = F.when((F.col("span_hrs") > 0) & F.col("crane_hours").isNotNull(),
                  F.col("crane_hours") / F.col("span_hrs"))
    return spells.groupBy("berth_id").agg(
        F.avg(util).alias("avg_utilization"), F.count("*").alias("spells"),
        F.sum("containers_handled").cast("long").alias("containers"),
        F.sum("crane_hours").alias("crane_hours"),
        F.countDistinct("crane_id").alias("distinct_cranes"))


def weekday_hour_util(yard: DataFrame) -> DataFrame:
    rows = yard.where(F.col("yard_utilization_ratio").isNotNull()).select(
        F.weekday("timestamp").alias("weekday"), F.hour("timestamp").alias("hour"),
        "yard_utilization_ratio")
    names = F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.col("weekday") + 1)
    return rows.groupBy("weekday", "hour").agg(
        F.avg("yard_utilization_ratio").alias("mean_util"), F.count("*").alias("readings")) \
        .select(F.col("weekday").cast("int"), names.alias("day_name"), F.col("hour").cast("int"),
                "mean_util", "readings")


def hourly_wait(yard: DataFrame) -> DataFrame:
    return yard.where(F.col("avg_truck_wait_min").isNotNull()) \
        .groupBy(F.hour("timestamp").cast("int").alias("hour")) \
        .agg(F.avg("avg_truck_wait_min").alias("mean_wait"))


def heat_overview(util_cells: DataFrame, wait_hours: DataFrame) -> DataFrame:
    """One row of scalar aggregates over the two heat tables."""
    col_means = util_cells.groupBy("hour").agg(F.avg("mean_util").alias("m"))
    peak = wait_hours.select(F.min_by("hour", F.struct(-F.col("mean_wait"), F.col("hour"))))
    return util_cells.sparkSession.range(1).select(
        util_cells.select(F.max("mean_util")).scalar().alias("util_max"),
        util_cells.select(F.min("mean_util")).scalar().alias("util_min"),
        col_means.select(F.avg("m")).scalar().alias("util_mean"),
        wait_hours.select(F.max("mean_wait")).scalar().alias("wait_max"),
        wait_hours.select(F.min("mean_wait")).scalar().alias("wait_min"),
        wait_hours.select(F.avg("mean_wait")).scalar().alias("wait_mean"),
        peak.scalar().cast("int").alias("peak_wait_hour"))


# Query entry points -------------------------------------------------------

def berth_hour_heat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Berth x hour-of-day spell counts normalised by the busiest cell."""
    return berth_hour_counts(PortData(spark, base_dir).cranes())


def berth_crane_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean crane utilisation and throughput per berth over valid spells."""
    return berth_utilisation(PortData(spark, base_dir).cranes())


def yard_weekday_hour_heat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekday x hour mean yard utilisation."""
    return weekday_hour_util(PortData(spark, base_dir).yard())


def gate_wait_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean truck wait per hour of day."""
    return hourly_wait(PortData(spark, base_dir).yard())


def heat_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Peak, trough and mean of hourly means of the heat tables (one row)."""
    yard = PortData(spark, base_dir).yard()
    return heat_overview(weekday_hour_util(yard), hourly_wait(yard))


def approx_wait_percentiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per-day truck-wait percentiles from a bounded-memory sketch (rank error <= 1/accuracy)."""
    yard = PortData(spark, base_dir).yard().where(F.col("avg_truck_wait_min").isNotNull())
    ps = [0.05, 0.25, 0.5, 0.75, 0.95]
    q = F.percentile_approx("avg_truck_wait_min", ps, accuracy)
    g = yard.groupBy(F.to_date("timestamp").alias("day")).agg(F.count("*").alias("n"), q.alias("q"))
    return g.select("day", "n", *[F.col("q")[i].alias(f"p{int(p * 100):02d}") for i, p in enumerate(ps)])


def weather_severity(spark: SparkSession, base_dir: str, lo: float | None = None,
                     hi: float | None = None) -> DataFrame:
    """Mean of min-max scaled weather measures per reading, optionally within [lo, hi]."""
    w = PortData(spark, base_dir).weather()
    stats = w.select(*[F.min(c).alias(f"lo_{c}") for c in WEATHER_MEASURES],
                     *[F.max(c).alias(f"hi_{c}") for c in WEATHER_MEASURES]).first()
    scaled = []
    for c in WEATHER_MEASURES:
        mn, mx = F.lit(stats[f"lo_{c}"]).cast("double"), F.lit(stats[f"hi_{c}"]).cast("double")
        scaled.append((F.col(c) - mn) / (mx - mn + F.lit(1e-9)))
    total = sum(F.coalesce(s, F.lit(0.0)) for s in scaled)
    count = sum(F.when(s.isNotNull(), 1).otherwise(0) for s in scaled)
    out = w.select("timestamp", F.when(count > 0, total / count).alias("severity"))
    if lo is not None:
        out = out.where(F.col("severity") >= lo)
    if hi is not None:
        out = out.where(F.col("severity") <= hi)
    return out


# Expected-result SQL (DuckDB, feeds registered as views) ---------------------------

GATE_WAIT_BY_HOUR_SQL = f"""WITH {YARD_CLEAN}
SELECT CAST(hour("timestamp") AS INTEGER) AS hour, avg(avg_truck_wait_min) AS mean_wait
FROM yard_clean WHERE avg_truck_wait_min IS NOT NULL GROUP BY 1"""

YARD_WEEKDAY_HOUR_HEAT_SQL = f"""WITH {YARD_CLEAN}
SELECT CAST(isodow("timestamp") - 1 AS INTEGER) AS weekday,
  ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday'][isodow("timestamp")] AS day_name,
  CAST(hour("timestamp") AS INTEGER) AS hour, avg(yard_utilization_ratio) AS mean_util, count(*) AS readings
FROM yard_clean WHERE yard_utilization_ratio IS NOT NULL GROUP BY 1, 2, 3"""

BERTH_HOUR_HEAT_SQL = """
WITH c AS (SELECT DISTINCT upper(trim(crane_id)) AS crane_id, upper(trim(berth_id)) AS berth_id, operation_start,
             operation_end, containers_handled, crane_hours FROM crane_ops),
g AS (SELECT berth_id, CAST(hour(operation_start) AS INTEGER) AS hour, count(*) AS operations
      FROM c WHERE berth_id IS NOT NULL GROUP BY 1, 2)
SELECT *, operations / max(operations) OVER () AS intensity FROM g"""

BERTH_CRANE_UTILISATION_SQL = """
WITH c AS (SELECT DISTINCT upper(trim(crane_id)) AS crane_id, upper(trim(berth_id)) AS berth_id, operation_start,
             operation_end, containers_handled, CASE WHEN isnan(crane_hours) THEN NULL ELSE crane_hours END AS crane_hours
           FROM crane_ops),
v AS (SELECT *, (epoch_us(operation_end) - epoch_us(operation_start)) / 3.6e9 AS span FROM c
      WHERE operation_end IS NOT NULL AND operation_end >= operation_start
        AND (containers_handled IS NULL OR containers_handled >= 0) AND (crane_hours IS NULL OR crane_hours >= 0)
        AND berth_id IS NOT NULL)
SELECT berth_id, avg(CASE WHEN span > 0 AND crane_hours IS NOT NULL THEN crane_hours / span END) AS avg_utilization,
       count(*) AS spells, CAST(sum(containers_handled) AS BIGINT) AS containers, sum(crane_hours) AS crane_hours,
       count(DISTINCT crane_id) AS distinct_cranes
FROM v GROUP BY 1"""

WEATHER_SEVERITY_SQL = f"""WITH {WEATHER_CLEAN},
mm AS (SELECT min(wind_speed_mps) a1, max(wind_speed_mps) b1, min(wave_height_m) a2, max(wave_height_m) b2,
              min(rainfall_mm) a3, max(rainfall_mm) b3, min(visibility_km) a4, max(visibility_km) b4,
              min(temperature_c) a5, max(temperature_c) b5 FROM wx_clean),
s AS (SELECT "timestamp", (wind_speed_mps - a1) / (b1 - a1 + 1e-9) AS x1, (wave_height_m - a2) / (b2 - a2 + 1e-9) AS x2,
             (rainfall_mm - a3) / (b3 - a3 + 1e-9) AS x3, (visibility_km - a4) / (b4 - a4 + 1e-9) AS x4,
             (temperature_c - a5) / (b5 - a5 + 1e-9) AS x5 FROM wx_clean, mm)
SELECT "timestamp",
  (coalesce(x1, 0) + coalesce(x2, 0) + coalesce(x3, 0) + coalesce(x4, 0) + coalesce(x5, 0)) /
  nullif((x1 IS NOT NULL)::INT + (x2 IS NOT NULL)::INT + (x3 IS NOT NULL)::INT + (x4 IS NOT NULL)::INT
         + (x5 IS NOT NULL)::INT, 0) AS severity
FROM s"""


HEAT_SUMMARY_SQL = f"""WITH {YARD_CLEAN},
c AS (SELECT isodow("timestamp") AS wd, hour("timestamp") AS hr, avg(yard_utilization_ratio) AS mu
      FROM yard_clean WHERE yard_utilization_ratio IS NOT NULL GROUP BY 1, 2),
h AS (SELECT hr, avg(mu) AS cm FROM c GROUP BY 1),
w AS (SELECT CAST(hour("timestamp") AS INTEGER) AS hr, avg(avg_truck_wait_min) AS mw FROM yard_clean
      WHERE avg_truck_wait_min IS NOT NULL GROUP BY 1)
SELECT (SELECT max(mu) FROM c) AS util_max, (SELECT min(mu) FROM c) AS util_min, (SELECT avg(cm) FROM h) AS util_mean,
  (SELECT max(mw) FROM w) AS wait_max, (SELECT min(mw) FROM w) AS wait_min, (SELECT avg(mw) FROM w) AS wait_mean,
  (SELECT hr FROM w ORDER BY mw DESC, hr LIMIT 1) AS peak_wait_hour"""
