"""The feature table: its split by time, the history of its rows and the readings beside them."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from quayside.operators import history, ordered
from quayside.plans import features
from quayside.session import materialize


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_split_is_found_without_computing_the_history(spark, monkeypatch):
    start = dt.datetime(2024, 1, 1)
    columns = ", ".join(f"{c} {'string' if c.endswith('_id') else 'timestamp' if c.endswith(('start', 'timestamp')) else 'double'}"
                        for c in features.ALIGNED_COLUMNS)
    rows = []
    for i in range(20):
        at = start + dt.timedelta(hours=i)
        rows.append(tuple(f"{c}{i:02d}" if c.endswith("_id") else at if c.endswith(("start", "timestamp")) else float(i)
                          for c in features.ALIGNED_COLUMNS) + (i % 3,))
    targets = spark.createDataFrame(rows, f"{columns}, delay_risk_24h int")
    plans, quantiles = [], features.exact_quantiles
    monkeypatch.setattr(features, "exact_quantiles", lambda df, *args: plans.append(plan_of(df)) or quantiles(df, *args))
    got = features.build_feature_table(targets).orderBy("port_call_id").collect()
    assert len(plans) == 1 and "Window" not in plans[0] and "Join" not in plans[0]
    assert [r.split for r in got] == ["train"] * 14 + ["validation"] * 3 + ["test"] * 3
    assert [r.yard_avg_truck_wait_min_lag for r in got] == [None, *map(float, range(19))]
    assert got[3].yard_avg_truck_wait_min_roll_mean_24h == 1.5


def test_history_of_one_bucket_needs_no_running_windows(spark):
    start = dt.datetime(2024, 1, 1)
    rows = spark.createDataFrame([(start + dt.timedelta(hours=i), float(i % 5)) for i in range(60)], "t timestamp, x double")
    got = ordered.trailing_stats(rows, "t", ["x"], [24])
    assert "Window" not in plan_of(got)
    assert got.orderBy("t").collect()[59].x_roll_mean_24h == sum(i % 5 for i in range(36, 60)) / 24


def test_all_tables_are_aligned_in_one_ordering_of_the_calls(spark):
    at = [dt.datetime(2024, 1, 1, h) for h in range(6)]
    calls = spark.createDataFrame([("a", "v", at[2], 1.0, 2.0), ("b", "v", at[5], 1.0, 2.0), ("c", "v", None, 1.0, 2.0)],
                                  "port_call_id string, vessel_id string, berth_start timestamp, berth_wait_hrs double, turnaround_hrs double")
    cranes = spark.createDataFrame([(at[1], 7, 1.0, 0), (at[1], 8, 1.0, 1)],
                                   "operation_start timestamp, containers_handled long, crane_hours double, _order long")
    yard = spark.createDataFrame([(at[3], 0.5, 9.0, 0.1, 0)], "timestamp timestamp, yard_utilization_ratio double, "
                                 "avg_truck_wait_min double, congestion_index double, _order long")
    weather = spark.createDataFrame([(at[2], 3.0, 1.0, 0.0, 9.0, 20.0, 0)], "timestamp timestamp, "
                                    + ", ".join(f"{m} double" for m in features.WEATHER_DEFAULTS) + ", _order long")
    got = features.align_calls(calls, cranes, yard, weather)
    # One for the rows before each call, one for those after it, and two over the totals of the buckets.
    assert plan_of(got).count("Window [") == 4
    assert [(r.port_call_id, r.crane_containers_handled, r.yard_avg_truck_wait_min, r.wx_wind_speed_mps)
            for r in got.orderBy("port_call_id").collect()] == [("a", 7, 9.0, 3.0), ("b", None, 9.0, 3.0), ("c", None, None, None)]


@pytest.mark.parametrize("target_rows", [1000, 7])
def test_history_moves_the_rows_once(spark, target_rows):
    start, rnd = dt.datetime(2024, 1, 1), random.Random(4)
    rows = [(f"c{i:03}", start + dt.timedelta(hours=rnd.choice([rnd.uniform(0, 300), 24, 48])), rnd.choice([None, 0.5, rnd.uniform(0, 9)]))
            for i in range(120)] + [("late", start + dt.timedelta(hours=900), 3.0)]
    df = materialize(spark.createDataFrame([*rows, ("never", None, 5.0)], "id string, t timestamp, x double"))
    got = history.add_history(df, "t", ["id"], ["x"], [24, 72], target_rows)
    # One to the buckets, and one for the few rows before each of them.
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange ") == (1 if target_rows == 1000 else 2)
    assert "Join" not in plan_of(got)
    got = {r.id: r for r in got.collect()}
    assert len(got) == 122 and got["never"][3:] == (None,) * 5
    rows.sort(key=lambda r: (r[1], r[0]))
    for before, (key, t, x) in zip([(None,) * 3, *rows], rows):
        assert (got[key].x, got[key].x_lag) == (x, before[2])
        for h in (24, 72):
            frame = [v for _, at, v in rows if t - dt.timedelta(hours=h) < at <= t and v is not None]
            assert got[key][f"x_roll_mean_{h}h"] == (pytest.approx(statistics.mean(frame)) if frame else None)
            assert got[key][f"x_roll_std_{h}h"] == (pytest.approx(statistics.stdev(frame), abs=1e-9) if len(frame) > 1 else None)
