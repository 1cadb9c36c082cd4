"""Berth waits of arriving vessels, predicted from their own earlier calls and the state of the port.

Inputs are what was known when the vessel arrived: its earlier waits, the waits of
all vessels that berthed the day before, the latest yard and weather readings, and
the call's own data. Weather readings are taken as they were sent, because limits
worked out over the whole feed would already know the future.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.exprs import HOUR_MICROS, hours_between, micros, nan_to_null, trimmed_lower
from quayside.operators.dedup import first_per_key
from quayside.operators.ordered import asof_lookup
from quayside.operators.stretches import sums_until
from quayside.plans.context import PortData
from quayside.plans.features import time_quantile_split
from quayside.plans.ml import SEED, PipelineScorer, filled, tree_memory_mb
from quayside.plans.risk import train_medians
from quayside.session import materialize
from quayside.sources.feeds import ORDER

KIND = "vessel_wait"
VESSEL_TYPES = ["container", "bulk", "tanker", "roro", "general cargo"]
WEATHER = ["wind_speed_mps", "wave_height_m", "rainfall_mm", "visibility_km", "temperature_c"]
YARD = ["yard_utilization_ratio", "avg_truck_wait_min"]
OWN = ["hours_late", "hour", "weekday", "gross_tonnage", "length_overall_m", *[f"is_{t.replace(' ', '_')}" for t in VESSEL_TYPES]]
INPUTS = ["past_calls", "past_wait_hours", "waits_day_before", *[f"yard_{c}" for c in YARD], *[f"wx_{c}" for c in WEATHER], *OWN]


class WaitForest(PipelineScorer):
    """A trained regression forest for waits in hours."""

    def score(self, df: DataFrame) -> DataFrame:
        inputs = filled(df.select("port_call_id", *self.features), self.features, self.medians)
        predicted = self.model.transform(inputs).select("port_call_id", F.greatest("prediction", F.lit(0.0)).alias("predicted_wait_hours"))
        return df.join(predicted, "port_call_id")


def berthed_calls(raw: DataFrame) -> DataFrame:
    """Calls that berthed after they arrived, the first row in table order per call id, with their wait and split."""
    calls = first_per_key(raw.select(
        F.trim("port_call_id").alias("port_call_id"), F.trim("vessel_id").alias("vessel_id"),
        trimmed_lower("vessel_type").alias("vessel_type"), "scheduled_arrival", "actual_arrival", "berth_start",
        nan_to_null("gross_tonnage").alias("gross_tonnage"), nan_to_null("length_overall_m").alias("length_overall_m"), ORDER),
        ["port_call_id"]).drop(ORDER)
    calls = calls.where("actual_arrival <= berth_start").withColumn("wait_hours", hours_between("berth_start", "actual_arrival"))
    return time_quantile_split(calls, "actual_arrival")


def with_past_waits(calls: DataFrame) -> DataFrame:
    """Add past_calls and past_wait_hours: the vessel's other calls that had berthed when it arrived."""
    # A call without a vessel has no others.
    vessel = F.coalesce("vessel_id", F.concat(F.lit("call "), "port_call_id")).alias("_vessel")
    berthings = calls.select(vessel, F.col("berth_start").alias("_time"), (micros("berth_start") - micros("actual_arrival")).alias("_wait"))
    arrivals = calls.select("*", vessel, F.col("actual_arrival").alias("_time"))
    seen = sums_until(arrivals.unionByName(berthings, allowMissingColumns=True), "_vessel", "_time", {
        "_berthed": F.when(F.col("_wait").isNotNull(), 1), "_waited": F.col("_wait")}).where("port_call_id is not null")
    # A call that berths at once has itself among them, with a wait of 0.
    past = (F.col("_berthed") - (F.col("berth_start") == F.col("actual_arrival")).cast("int")).cast("long")
    return seen.select(*calls.columns, past.alias("past_calls"),
                       F.when(past > 0, F.col("_waited").cast("double") / past / HOUR_MICROS).alias("past_wait_hours"))


def wait_inputs(calls: DataFrame, yard: DataFrame, weather: DataFrame) -> DataFrame:
    """Calls with all inputs of the model."""
    day = F.date_add(F.to_date("berth_start"), 1)
    waits = calls.groupBy(day.alias("_day")).agg(F.avg("wait_hours").alias("waits_day_before"))
    rows = with_past_waits(calls).withColumn("_day", F.to_date("actual_arrival")).join(waits, "_day", "left").drop("_day")
    at = micros("actual_arrival")
    rows = asof_lookup(rows, yard, at, micros("timestamp"), right_cols=YARD, prefix="yard_", direction="backward")
    weather = weather.select("timestamp", *[nan_to_null(c).alias(c) for c in WEATHER], ORDER)
    rows = asof_lookup(rows, weather, at, micros("timestamp"), right_cols=WEATHER, prefix="wx_", direction="backward",
                       right_order=ORDER)
    return rows.withColumns({
        "hours_late": hours_between("actual_arrival", "scheduled_arrival"), "hour": F.hour("actual_arrival"),
        "weekday": F.weekday("actual_arrival"),
        **{f"is_{t.replace(' ', '_')}": F.coalesce((F.col("vessel_type") == t).cast("int"), F.lit(0)) for t in VESSEL_TYPES}})


def fit_waits(rows: DataFrame) -> WaitForest:
    """A forest over the train rows. Its trees are shallow and every leaf averages at least 100 calls:
    waits vary so much that smaller leaves learn single long waits."""
    medians = train_medians(rows, INPUTS)
    forest = RandomForestRegressor(labelCol="wait_hours", featuresCol="features", predictionCol="prediction", numTrees=60, maxDepth=5,
                                   minInstancesPerNode=100, seed=SEED, maxMemoryInMB=tree_memory_mb(rows.sparkSession))
    stages = [VectorAssembler(inputCols=INPUTS, outputCol="features"), forest]
    return WaitForest(Pipeline(stages=stages).fit(filled(rows.where("split = 'train'"), INPUTS, medians)), INPUTS, medians)


# Query entry points -------------------------------------------------------

def vessel_wait_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted and actual berth wait of later calls. The model is fitted on earlier ones, stored, and loaded from then on."""
    data = PortData(spark, base_dir)
    rows = materialize(wait_inputs(berthed_calls(data.feeds.raw("port_calls")), data.yard(), data.feeds.raw("weather_obs")))
    out = ["port_call_id", "vessel_id", "actual_arrival", "past_calls", "past_wait_hours", "wait_hours", "predicted_wait_hours", "split"]
    if rows.isEmpty():
        return rows.withColumn("predicted_wait_hours", F.lit(None).cast("double")).select(*out)
    model = data.models().load(KIND, {"WaitForest": WaitForest})
    if model is None:
        model = fit_waits(rows)
        data.models().save(KIND, model)
    return model.score(rows.where("split <> 'train'")).select(*out)
