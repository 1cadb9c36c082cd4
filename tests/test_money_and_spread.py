"""Delay costs of unknown waits, deviations after an outlier, ridge penalty and pooled sequences."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.operators.ordered import trailing_stats
from quayside.plans import costs, ml

START = datetime(2026, 1, 1)


def test_unknown_waits_have_no_cost(spark):
    calls = spark.createDataFrame(
        [("a", "v", "Bulk", START, None, 0), ("b", "v", "Bulk", START, START + timedelta(hours=1), 1)],
        "port_call_id string, vessel_id string, vessel_type string, actual_arrival timestamp, berth_start timestamp, _order long")
    rates = spark.createDataFrame([], "vessel_id string, fuel_cost_per_hour_usd double, co2_emission_kg_per_hour double, _order long")
    got = {r.port_call_id: r for r in costs.call_delay_costs(calls, rates).collect()}
    assert got["a"].delay_hours is None and got["a"].total_delay_cost_usd is None and got["a"].co2_emission_kg is None
    assert got["b"].total_delay_cost_usd == 3000 + 2000


def test_an_early_outlier_leaves_later_deviations_alone(spark):
    values = [1e7] + [0.5 + 0.05 * (-1) ** i for i in range(200)]
    rows = [(START + timedelta(hours=i), v) for i, v in enumerate(values)]
    got = trailing_stats(spark.createDataFrame(rows, "t timestamp, x double"), "t", ["x"], [24]).orderBy("t").collect()
    for i in range(30, len(values)):
        assert got[i].x_roll_std_24h == pytest.approx(np.std(values[i - 23:i + 1], ddof=1), rel=1e-3)


def test_sequences_over_all_rows_as_one_group(spark):
    rows = spark.createDataFrame([(f"c{i:02}", START + timedelta(hours=i), float(i), 1) for i in range(20)],
                                 f"port_call_id string, berth_start timestamp, x double, {ml.TARGET} int")
    got = {r.port_call_id: r for r in ml.build_sequences(rows, None, 8, ["x"]).collect()}
    assert len(got) == 12 and got["c08"].seq == [[float(i)] for i in range(8)] and got["c08"].vessel_id is None


def test_feature_families(spark):
    names = ["yard_avg_truck_wait_min_lag", "wx_wind_speed_mps", "crane_hours", "hour", "gross_tonnage"]
    got = spark.createDataFrame([(n,) for n in names], "f string").select(ml.family_of(F.col("f"))).collect()
    assert [r[0] for r in got] == ["Yard & Gate", "Weather", "Crane & Berth", "Temporal", "Other"]
