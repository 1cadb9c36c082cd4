"""Delay cost and emissions of calls, predictions and optimisation answers.

Per-call rates come from a one-row-per-vessel dimension (first record per
trimmed vessel id) joined to the calls; adaptive execution broadcasts it when
small and splits a hot vessel's partition when one vessel dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.exprs import class_delay_hours, delay_costs, hours_between, nan_to_null
from quayside.operators.dedup import first_per_key
from quayside.plans.context import PortData
from quayside.sources.feeds import ORDER
from quayside.plans.oracle_ctes import YARD_CLEAN, YARD_SCORED
from quayside.plans.requests import OPTIMIZATION_REQUEST_BATCH_SQL_BASE

DEFAULT_FUEL_USD_PER_HOUR = 3000.0
DEFAULT_CO2_KG_PER_HOUR = 500.0


def vessel_rates(costs_raw: DataFrame) -> DataFrame:
    """First cost record per trimmed vessel id: its fuel and CO2 rates."""
    rates = costs_raw.select(F.trim("vessel_id").alias("rate_vessel"),
                             nan_to_null("fuel_cost_per_hour_usd").alias("vessel_fuel_rate"),
                             nan_to_null("co2_emission_kg_per_hour").alias("vessel_co2_rate"), ORDER)
    return first_per_key(rates, ["rate_vessel"]).drop(ORDER)


def call_delay_costs(calls_raw: DataFrame, costs_raw: DataFrame) -> DataFrame:
    """Delay cost per call (first row per call id) with the vessel's or default rates."""
    calls = first_per_key(calls_raw.select("port_call_id", "vessel_id", "vessel_type",
                                           "actual_arrival", "berth_start", ORDER), ["port_call_id"])
    wait = hours_between("berth_start", "actual_arrival")
    h = F.when(wait.isNotNull(), F.greatest(F.lit(0.0), wait))
    j = calls.join(vessel_rates(costs_raw), F.trim(calls["vessel_id"]) == F.col("rate_vessel"), "left")
    fuel = F.coalesce(F.col("vessel_fuel_rate"), F.lit(DEFAULT_FUEL_USD_PER_HOUR))
    co2 = F.coalesce(F.col("vessel_co2_rate"), F.lit(DEFAULT_CO2_KG_PER_HOUR))
    j = j.select("port_call_id", "vessel_id", "vessel_type", h.alias("delay_hours"),
                 fuel.alias("fuel_cost_per_hour_usd"), co2.alias("co2_per_hour_kg"),
                 F.when(F.col("vessel_fuel_rate").isNotNull(), "vessel").otherwise("default")
                 .alias("rate_source"))
    costs = delay_costs("delay_hours", "fuel_cost_per_hour_usd", "co2_per_hour_kg")
    return j.withColumns(costs)


COST_COLUMNS = ["port_call_id", "vessel_id", "delay_hours", "fuel_cost_per_hour_usd",
                "co2_per_hour_kg", "rate_source", "fuel_cost_usd", "penalty_cost_usd",
                "opportunity_cost_usd", "total_delay_cost_usd", "co2_emission_kg",
                "co2_emission_tonnes"]


def summarize_costs(df: DataFrame, by: str | None = None) -> DataFrame:
    """Totals and means of delay cost and CO2, port-wide or per group."""
    aggs = [F.sum("total_delay_cost_usd").alias("total_delay_cost_usd"),
            F.sum("co2_emission_tonnes").alias("total_co2_emission_tonnes"),
            F.avg("delay_hours").alias("avg_delay_hours"),
            F.count("*").alias("vessel_count")]
    if by:
        return df.groupBy(by).agg(*aggs)
    return df.agg(*aggs, F.avg("total_delay_cost_usd").alias("avg_cost_per_vessel_usd"),
                  F.avg("co2_emission_tonnes").alias("avg_co2_per_vessel_tonnes"))


def risk_hours(x) -> F.Column:
    """Delay hours implied by a risk level: 0.25/1.25/3.0 for 0/1/2 (truncated), else 1.5x."""
    t = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))
    return (F.when(t == 0, 0.25).when(t == 1, 1.25).when(t == 2, 3.0)
            .otherwise(F.lit(1.5) * x)).cast("double")


def default_rate_totals(h) -> tuple[F.Column, F.Column]:
    """(total cost, CO2 tonnes) of h delay hours at the default rates."""
    total = F.lit(DEFAULT_FUEL_USD_PER_HOUR) * h + \
        F.when(h > 2, F.lit(5000.0) * (h - 2)).otherwise(F.lit(0.0)) + F.lit(2000.0) * h
    return total, F.lit(DEFAULT_CO2_KG_PER_HOUR / 1000.0) * h


# Query entry points -------------------------------------------------------

def delay_cost_per_call(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay cost and CO2 of each call's berth wait."""
    pd_ = PortData(spark, base_dir)
    return call_delay_costs(pd_.feeds.raw("port_calls"), pd_.feeds.raw("vessel_costs")).select(*COST_COLUMNS)


def cost_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Port-wide delay cost and emission totals."""
    pd_ = PortData(spark, base_dir)
    return summarize_costs(call_delay_costs(pd_.feeds.raw("port_calls"), pd_.feeds.raw("vessel_costs")))


def cost_by_vessel_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay cost and emissions per (trimmed, lower-cased) vessel type."""
    pd_ = PortData(spark, base_dir)
    c = call_delay_costs(pd_.feeds.raw("port_calls"), pd_.feeds.raw("vessel_costs"))
    c = c.withColumn("vessel_type", F.lower(F.trim("vessel_type")))
    return summarize_costs(c, "vessel_type")


def prediction_cost_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected delay cost implied by each heuristic risk prediction (default rates)."""
    from quayside.plans.risk import heuristic_scores
    s = heuristic_scores(PortData(spark, base_dir).yard())
    s = s.select("timestamp", "predicted_risk_class",
                 class_delay_hours("predicted_risk_class").alias("estimated_delay_hours"))
    c = delay_costs("estimated_delay_hours", DEFAULT_FUEL_USD_PER_HOUR, DEFAULT_CO2_KG_PER_HOUR)
    return s.select("*", *[c[k].alias(k) for k in ["fuel_cost_usd", "penalty_cost_usd",
                                                   "opportunity_cost_usd", "total_delay_cost_usd",
                                                   "co2_emission_tonnes"]])


def optimization_cost_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay cost and CO2 saved by each feasible optimisation answer over its horizon."""
    from quayside.plans.requests import answered_requests
    a = answered_requests(PortData(spark, base_dir)).where(F.col("status") != "infeasible")
    scale = F.col("time_window_hours") / F.lit(24.0)
    a = a.select("request_id", (risk_hours(F.col("risk")) * scale).alias("before_delay_hours"),
                 (risk_hours(F.col("after_risk")) * scale).alias("after_delay_hours"))
    bt, bc = default_rate_totals(F.col("before_delay_hours"))
    at, ac = default_rate_totals(F.col("after_delay_hours"))
    return a.select("request_id", "before_delay_hours", "after_delay_hours",
                    bt.alias("before_total_cost_usd"), at.alias("after_total_cost_usd"),
                    (bt - at).alias("cost_saved_usd"), (bc - ac).alias("co2_saved_tonnes"),
                    ((bt - at) / F.greatest(F.lit(0.1), bt) * 100).alias("cost_reduction_pct"),
                    ((bc - ac) / F.greatest(F.lit(0.1), bc) * 100).alias("co2_reduction_pct"))


# Expected-result SQL (DuckDB, feeds registered as views) ---------------------------

CALL_COSTS_CTE = """
calls AS (SELECT * FROM (SELECT *, row_number() OVER () AS _row FROM port_calls)
          QUALIFY row_number() OVER (PARTITION BY port_call_id ORDER BY _row) = 1),
rates AS (SELECT trim(vessel_id) AS rv,
            CASE WHEN isnan(fuel_cost_per_hour_usd) THEN NULL ELSE fuel_cost_per_hour_usd END AS fr,
            CASE WHEN isnan(co2_emission_kg_per_hour) THEN NULL ELSE co2_emission_kg_per_hour END AS cr
          FROM (SELECT *, row_number() OVER () AS _row FROM vessel_costs)
          QUALIFY row_number() OVER (PARTITION BY trim(vessel_id) ORDER BY _row) = 1),
j AS (SELECT c.port_call_id, c.vessel_id, c.vessel_type,
        CASE WHEN c.berth_start IS NOT NULL AND c.actual_arrival IS NOT NULL
             THEN greatest(0.0, (epoch_us(c.berth_start) - epoch_us(c.actual_arrival)) / 3.6e9) END AS h,
        coalesce(r.fr, 3000.0) AS fuel, coalesce(r.cr, 500.0) AS co2,
        CASE WHEN r.fr IS NOT NULL THEN 'vessel' ELSE 'default' END AS rate_source
      FROM calls c LEFT JOIN rates r ON trim(c.vessel_id) = r.rv),
costs AS (SELECT port_call_id, vessel_id, vessel_type, h AS delay_hours, fuel AS fuel_cost_per_hour_usd,
            co2 AS co2_per_hour_kg, rate_source, h * fuel AS fuel_cost_usd,
            CASE WHEN h IS NULL THEN NULL WHEN h > 2 THEN 5000 * (h - 2) ELSE 0.0 END AS penalty_cost_usd,
            2000 * h AS opportunity_cost_usd,
            h * fuel + CASE WHEN h IS NULL THEN NULL WHEN h > 2 THEN 5000 * (h - 2) ELSE 0.0 END + 2000 * h
              AS total_delay_cost_usd,
            h * co2 AS co2_emission_kg, h * co2 / 1000 AS co2_emission_tonnes
          FROM j)"""

DELAY_COST_PER_CALL_SQL = f"WITH {CALL_COSTS_CTE} SELECT * EXCLUDE (vessel_type) FROM costs"

COST_SUMMARY_SQL = f"""WITH {CALL_COSTS_CTE}
SELECT sum(total_delay_cost_usd) AS total_delay_cost_usd, sum(co2_emission_tonnes) AS total_co2_emission_tonnes,
       avg(delay_hours) AS avg_delay_hours, count(*) AS vessel_count,
       avg(total_delay_cost_usd) AS avg_cost_per_vessel_usd, avg(co2_emission_tonnes) AS avg_co2_per_vessel_tonnes
FROM costs"""

COST_BY_VESSEL_TYPE_SQL = f"""WITH {CALL_COSTS_CTE}
SELECT lower(trim(vessel_type)) AS vessel_type, sum(total_delay_cost_usd) AS total_delay_cost_usd,
       sum(co2_emission_tonnes) AS total_co2_emission_tonnes, avg(delay_hours) AS avg_delay_hours,
       count(*) AS vessel_count
FROM costs GROUP BY 1"""

PREDICTION_COST_IMPACT_SQL = f"""WITH {YARD_CLEAN},{YARD_SCORED},
h AS (SELECT "timestamp", risk AS predicted_risk_class,
        CAST(CASE risk WHEN 0 THEN 0.25 WHEN 1 THEN 1.25 ELSE 3.0 END AS DOUBLE) AS estimated_delay_hours
      FROM yard_risk)
SELECT *, estimated_delay_hours * 3000 AS fuel_cost_usd,
  CASE WHEN estimated_delay_hours > 2 THEN 5000 * (estimated_delay_hours - 2) ELSE 0.0 END AS penalty_cost_usd,
  2000 * estimated_delay_hours AS opportunity_cost_usd,
  estimated_delay_hours * 3000 + CASE WHEN estimated_delay_hours > 2 THEN 5000 * (estimated_delay_hours - 2)
    ELSE 0.0 END + 2000 * estimated_delay_hours AS total_delay_cost_usd,
  estimated_delay_hours * 500 / 1000 AS co2_emission_tonnes
FROM h"""


OPTIMIZATION_COST_IMPACT_SQL = f"""WITH b AS ({OPTIMIZATION_REQUEST_BATCH_SQL_BASE}),
h AS (SELECT request_id,
        (CASE trunc(risk) WHEN 0 THEN 0.25 WHEN 1 THEN 1.25 WHEN 2 THEN 3.0 ELSE 1.5 * risk END) * twh / 24.0 AS bh,
        (CASE trunc(after_risk) WHEN 0 THEN 0.25 WHEN 1 THEN 1.25 WHEN 2 THEN 3.0 ELSE 1.5 * after_risk END)
          * twh / 24.0 AS ah
      FROM b WHERE status <> 'infeasible'),
t AS (SELECT *, 3000 * bh + CASE WHEN bh > 2 THEN 5000 * (bh - 2) ELSE 0 END + 2000 * bh AS bt,
        3000 * ah + CASE WHEN ah > 2 THEN 5000 * (ah - 2) ELSE 0 END + 2000 * ah AS at_, 0.5 * bh AS bc,
        0.5 * ah AS ac FROM h)
SELECT request_id, CAST(bh AS DOUBLE) AS before_delay_hours, CAST(ah AS DOUBLE) AS after_delay_hours,
  CAST(bt AS DOUBLE) AS before_total_cost_usd, CAST(at_ AS DOUBLE) AS after_total_cost_usd,
  CAST(bt - at_ AS DOUBLE) AS cost_saved_usd, CAST(bc - ac AS DOUBLE) AS co2_saved_tonnes,
  CAST((bt - at_) / greatest(0.1, bt) * 100 AS DOUBLE) AS cost_reduction_pct,
  CAST((bc - ac) / greatest(0.1, bc) * 100 AS DOUBLE) AS co2_reduction_pct
FROM t"""
