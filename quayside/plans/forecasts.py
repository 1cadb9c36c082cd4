"""Hourly forecasts of yard utilisation and truck wait, and how good earlier ones turned out.

Readings are first reduced to one mean per clock hour. A forecast hour gets the
median of the same hour of day over the weeks before, and as its range two outer
percentiles of those hours. All three are moved by how far the last three days
lay off their own hours' medians.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.exprs import HOUR_MICROS
from quayside.operators.hourly import hour_index
from quayside.plans.context import PortData
from quayside.sources.sinks import append_new_rows

SERIES = {"yard_utilization": "yard_utilization_ratio", "truck_wait": "avg_truck_wait_min"}
# Coming hours stray further than past ones: 85 % of the past holds about 80 % of what comes.
RANGE = [0.075, 0.5, 0.925]
LEVEL_HOURS = 72
HOURS_AHEAD = 72


def hourly_means(yard: DataFrame) -> DataFrame:
    """(series, h, mean): one row per series and clock hour with a value; h counts hours since the epoch."""
    means = yard.groupBy(hour_index("timestamp").alias("h")).agg(*[F.avg(c).alias(s) for s, c in SERIES.items()])
    return means.unpivot("h", list(SERIES), "series", "mean").where("mean is not null").select("series", "h", "mean")


def forecast(yard: DataFrame, as_of: dt.datetime | None = None, weeks: int = 8, hours_ahead: int = HOURS_AHEAD) -> DataFrame:
    """One forecast per series for each of the clock hours after the one that holds ``as_of``
    (default: the latest reading), from the ``weeks`` before the series' last known hour.

    Later readings change nothing. An hour of day without any value in those weeks gets the
    percentiles of all their hours; a series without values gets no forecast.
    """
    if as_of is not None:
        yard = yard.where(F.col("timestamp") <= F.lit(as_of))
    now = yard.agg(F.max("timestamp").alias("as_of")).where("as_of is not null")
    means = hourly_means(yard).withColumn("last", F.max("h").over(Window.partitionBy("series")))
    recent = means.where(F.col("h") > F.col("last") - 7 * 24 * weeks).withColumn("hour", F.col("h") % 24)
    ranges = recent.groupBy("series", "hour").agg(F.percentile("mean", RANGE).alias("q"))
    always = recent.groupBy("series").agg(F.percentile("mean", [0.0, *RANGE, 1.0]).alias("all"))
    level = (recent.where(F.col("h") > F.col("last") - LEVEL_HOURS).join(ranges, ["series", "hour"])
             .groupBy("series").agg(F.median(F.col("mean") - F.col("q")[1]).alias("level")))
    # A table of two series by 72 hours.
    ahead = now.select(F.lit(as_of).cast("timestamp").alias("as_of") if as_of is not None else "as_of").select(
        "as_of", F.explode(F.sequence(F.lit(1), F.lit(hours_ahead))).alias("horizon_hours"))
    ahead = ahead.withColumn("h", hour_index("as_of") + F.col("horizon_hours")).withColumn("hour", F.col("h") % 24)
    hours = ahead.select("*", F.explode(F.array(*[F.lit(s) for s in SERIES])).alias("series"))
    usual = F.coalesce("q", F.slice("all", 2, len(RANGE)))
    # Never beyond what was seen in those weeks.
    value = lambda i: F.greatest(F.col("all")[0], F.least(F.col("all")[len(RANGE) + 1], usual[i] + F.col("level")))
    return hours.join(always, "series").join(level, "series").join(ranges, ["series", "hour"], "left").select(
        "as_of", "series", F.timestamp_micros(F.col("h") * HOUR_MICROS).alias("hour_start"), "horizon_hours",
        value(1).alias("forecast"), value(0).alias("lower"), value(2).alias("upper"))


def append_forecasts(forecasts: DataFrame, path: str) -> str:
    """Store forecasts with the time they were made for; those already stored are not added again."""
    return append_new_rows(forecasts, path, ["as_of", "series", "hour_start"])


def forecast_errors(stored: DataFrame, yard: DataFrame) -> DataFrame:
    """Per stored forecast run and series, over the hours that have passed since: their number, the
    mean absolute error, and the share of hours whose mean lay in the forecast range."""
    last = yard.agg(hour_index(F.max("timestamp")).alias("last"))
    passed = hourly_means(yard).join(F.broadcast(last), F.col("h") < F.col("last")).drop("last")
    inside = F.col("mean").between(F.col("lower"), F.col("upper"))
    return (stored.withColumn("h", hour_index("hour_start")).join(passed, ["series", "h"]).groupBy("as_of", "series")
            .agg(F.count("*").alias("hours"), F.avg(F.abs(F.col("mean") - F.col("forecast"))).alias("mean_abs_error"),
                 F.avg(inside.cast("int")).alias("share_in_range")))


# Query entry points -------------------------------------------------------

def congestion_forecast(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Yard utilisation and truck wait over the next three days, to plan cranes and yard space."""
    return forecast(PortData(spark, base_dir).yard(), as_of).drop("as_of")
