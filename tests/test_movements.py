"""Berth, crane and vessel movements against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from quayside.plans import follow_up, movements
from quayside.plans.cleaning import clean_crane_spells
from quayside.sources.feeds import Feeds
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]
HOUR, DAY = pd.Timedelta(hours=1), pd.Timedelta(days=1)


def rows_in_order(spark, folder, name):
    return Feeds(spark, data_dir(folder)).raw(name).orderBy("_order").drop("_order").toPandas()


def union(stretches):
    """Disjoint stretches that cover the same time."""
    out = []
    for start, end in sorted(stretches):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def split(start, end, unit):
    at = start.floor(unit)
    while at < end:
        yield at, (min(end, at + unit) - max(start, at)) / HOUR
        at += unit


def calls_of(spark, folder):
    calls = rows_in_order(spark, folder, "port_calls")
    for c in ("port_call_id", "berth_id", "vessel_type"):
        calls[c] = calls[c].str.strip(" ")
    return calls.drop_duplicates("port_call_id")


@pytest.mark.parametrize("folder", FOLDERS)
def test_berth_occupancy(spark, folder):
    want, there = defaultdict(lambda: [0.0, 0.0, 0.0]), defaultdict(list)
    for r in calls_of(spark, folder).itertuples():
        if isinstance(r.berth_id, str) and r.berth_id:
            berth = r.berth_id.upper()
            if r.berth_start < r.departure_time:
                there[berth].append((r.berth_start, r.departure_time))
            for k, (start, end) in ((0, (r.berth_start, r.departure_time)), (2, (r.actual_arrival, r.berth_start))):
                if start < end:
                    for hour, inside in split(start, end, HOUR):
                        want[berth, hour][k] += inside
    for berth, stretches in there.items():
        for start, end in union(stretches):
            for hour, inside in split(start, end, HOUR):
                want[berth, hour][1] += inside
    got = {(r[0], pd.Timestamp(r[1])): r[2:] for r in movements.berth_occupancy_hourly(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k]) for k in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_weekly_waits(spark, folder):
    calls = calls_of(spark, folder)
    calls = calls[calls["actual_arrival"].notna()]
    week = calls["actual_arrival"].dt.normalize() - pd.to_timedelta(calls["actual_arrival"].dt.weekday, unit="D")
    known = lambda c: c.where(c.notna() & (c != ""), "unknown")
    calls = calls.assign(week=week.dt.date, kind=known(calls["vessel_type"].str.lower()), berth=known(calls["berth_id"].str.upper()),
                         wait=(calls["berth_start"] - calls["actual_arrival"]) / HOUR,
                         turnaround=(calls["departure_time"] - calls["actual_arrival"]) / HOUR)
    want = {}
    for key, g in calls.groupby(["week", "kind", "berth"]):
        numbers = [len(g)]
        for c in ("wait", "turnaround"):
            x = g[c].dropna()
            numbers += [len(x), x.mean(), *(x.quantile(q) for q in (0.25, 0.5, 0.75, 0.95))]
        want[key] = numbers
    got = {tuple(r[:3]): [math.nan if x is None else x for x in r[3:]]
           for r in movements.berth_wait_by_vessel_type(spark, data_dir(folder)).collect()}
    assert got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k], equal_nan=True) for k in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_crane_idle_days(spark, folder):
    spells = defaultdict(list)
    for r in movements.busy_spells(Feeds(spark, data_dir(folder)).raw("crane_ops")).toPandas().itertuples():
        spells[r.crane_id].append((r.start, r.end))
    want = {}
    for crane, stretches in spells.items():
        busy = union(stretches)
        for day, inside in split(busy[0][0], busy[-1][1], DAY):
            want[crane, day.date()] = [inside, 0.0, 0, math.nan]
        for (_, start), (end, _) in zip(busy, busy[1:]):
            for day, inside in split(start, end, DAY):
                want[crane, day.date()][1] += inside
            first = want[crane, start.date()]
            first[2:] = [first[2] + 1, np.fmax(first[3], (end - start) / HOUR)]
    rows = movements.crane_idle_gaps(spark, data_dir(folder)).collect()
    got = {(r.crane_id, r.day): [r.span_hours, r.idle_hours, r.gaps_started,
                                 math.nan if r.longest_gap_hours is None else r.longest_gap_hours] for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k], equal_nan=True) for k in want)
    assert all(0 <= r.idle_share <= 1 for r in rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_turnaround_parts(spark, folder):
    at_berth, of_crane = defaultdict(list), defaultdict(list)
    spells = clean_crane_spells(Feeds(spark, data_dir(folder)).raw("crane_ops")).where("valid").toPandas()
    for r in spells[spells["operation_start"] < spells["operation_end"]].itertuples():
        at_berth[r.berth_id].append((r.operation_start, r.operation_end))
        of_crane[r.berth_id, r.crane_id].append((r.operation_start, r.operation_end))
    cover = lambda stretches, a, b: sum(max(0.0, (min(e, b) - max(s, a)) / HOUR) for s, e in union(stretches))
    calls = rows_in_order(spark, folder, "port_calls")
    for c in ("port_call_id", "berth_id", "vessel_id"):
        calls[c] = calls[c].str.strip(" ")
    want = {}
    for r in calls.drop_duplicates("port_call_id", keep="last").itertuples():
        if isinstance(r.berth_id, str) and r.berth_id and r.actual_arrival <= r.berth_start < r.departure_time:
            berth, stay = r.berth_id.upper(), (r.berth_start, r.departure_time)
            worked = cover(at_berth[berth], *stay)
            lifted = sum(cover(s, *stay) for (b, _), s in of_crane.items() if b == berth)
            wait, there = (r.berth_start - r.actual_arrival) / HOUR, (r.departure_time - r.berth_start) / HOUR
            want[r.port_call_id] = [wait, worked, there - worked, wait + there, lifted, lifted / worked if worked else math.nan]
    rows = movements.turnaround_breakdown(spark, data_dir(folder)).collect()
    got = {r.port_call_id: [math.nan if x is None else x for x in r[3:]] for r in rows}
    assert len(rows) == len(got) > 0 and got.keys() == want.keys()
    assert all(np.allclose(got[k], want[k], equal_nan=True) for k in want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_vessel_visits(spark, folder):
    reports = rows_in_order(spark, folder, "ais_positions")
    lat, lon = reports["latitude"], reports["longitude"]
    reports = reports[lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))]
    want = {}
    for mmsi, g in reports.drop_duplicates(["mmsi", "timestamp"]).sort_values("timestamp").groupby("mmsi"):
        last = None
        for r in g.itertuples():
            if last is None or r.timestamp - last.timestamp > 5 * HOUR:
                visit = want[mmsi, r.timestamp] = [r.timestamp, 0, 0.0]
            else:
                a, b, c, d = map(math.radians, (last.latitude, last.longitude, r.latitude, r.longitude))
                h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
                visit[2] += 2 * 6371 * math.asin(math.sqrt(h))
            visit[:2], last = [r.timestamp, visit[1] + 1], r
    rows = movements.ais_vessel_visits(spark, data_dir(folder), gap_hours=5).collect()
    got = {(r.mmsi, pd.Timestamp(r.visit_start)): r for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for (mmsi, start), (end, n, km) in want.items():
        r = got[mmsi, start]
        assert (pd.Timestamp(r.visit_end), r.reports) == (end, n)
        assert math.isclose(r.distance_km, km, rel_tol=1e-6, abs_tol=1e-6)
        assert math.isclose(r.duration_hours, (end - start) / HOUR, abs_tol=1e-9)


def test_risk_by_band_keeps_every_call_in_the_range(spark):
    at = dt.datetime(2024, 5, 1, 12)
    calls = spark.createDataFrame(
        [(at, at, 0.70, 2, 4.0), (at, at, 0.79, 0, 2.0), (at, at, 1.0, 1, None), (at, at, None, 2, 9.0),
         (at + dt.timedelta(days=1), at, 0.75, 2, 9.0)],
        "berth_start timestamp, wx_timestamp timestamp, yard_yard_utilization_ratio double, delay_risk_24h int, berth_wait_hrs double")
    severity = spark.createDataFrame([(at, 0.25)], "timestamp timestamp, severity double")
    got = movements.risk_by_band(calls, severity, end=at.date()).orderBy("util_band").collect()
    assert [tuple(r) for r in got] == [(7, 2, 2, 1, 50.0, 1.0, 3.0), (9, 2, 1, 0, 0.0, 1.0, None)]


def test_follow_up_counts_matched_decisions(spark):
    at = dt.datetime(2024, 5, 1)
    recommended = spark.createDataFrame([(i, at + i * dt.timedelta(days=1), at, 2, 0.8, 0.1) for i in range(3)], (
        "window_id int, start_time timestamp, end_time timestamp, recommended_cranes int, recommended_yard_util double, "
        "expected_risk_reduction double"))
    # Made-up decisions: window 9 has no recommendation, and "no_action" carries nothing out.
    decisions = spark.createDataFrame(
        [(0, "accept", "approved"), (0, "accept", None), (1, "no_action", "approved"), (1, "modify", "rejected"), (9, "accept", "approved")],
        "window_id int, decision_type string, approval_status string").selectExpr("*", "timestamp'2024-05-02' as decision_timestamp")
    followed = follow_up.follow_up(recommended, decisions)
    got = {r.window_id: (r.decisions, r.approved, r.pending, r.rejected, r.implemented) for r in followed.collect()}
    assert got == {0: (2, 1, 0, 0, True), 1: (2, 1, 0, 1, False), 2: (0, 0, 0, 0, False)}
    assert [r.window_id for r in follow_up.open_recommendations(followed).collect()] == [1, 2]


def test_runs_and_decisions_are_stored_once(spark, tmp_path):
    feeds = Feeds(spark, data_dir("sf0.001"))
    runs = follow_up.request_runs(feeds.raw("optimization_requests"))
    path = f"{tmp_path}/runs"
    for _ in range(2):
        follow_up.append_runs(runs, path)
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("request_id").distinct().count() == runs.count() > 0
    newest = follow_up.newest_runs(stored, 5).collect()
    times = sorted((r.received_at for r in stored.collect()), reverse=True)
    assert [r.received_at for r in newest] == times[:5]

    yard = feeds.raw("yard_gate").selectExpr("timestamp", "0.5D as yard_utilization_ratio", "avg_truck_wait_min")
    for _ in range(2):
        follow_up.append_decisions(feeds.plain("decisions"), yard, f"{tmp_path}/decisions")
    assert spark.read.parquet(f"{tmp_path}/decisions").count() == feeds.plain("decisions").count()


def test_runs_per_day(spark):
    at = dt.datetime(2024, 5, 1, 23, 59)
    runs = spark.createDataFrame(
        [(at, "optimal", 4, 1.0, 0.5, 0.5), (at, "optimal", 2, 0.0, 0.001, -0.001), (at, "infeasible", 4, 2.0, None, None),
         (at + dt.timedelta(minutes=1), "infeasible", 1, 1.0, None, None)],
        "received_at timestamp, status string, n_windows int, risk double, after_risk double, expected_risk_reduction double")
    first, second = follow_up.runs_per_day(runs).orderBy("day").collect()
    assert tuple(first)[1:4] == (3, 1, 6) and first.worse_runs == 1
    assert np.allclose([first.avg_risk_before, first.avg_risk_after, first.avg_reduction_pct], [0.5, 0.2505, 20.0])
    assert tuple(second)[1:] == (1, 1, 0, None, None, None, 0)
