"""Hourly forecasts against what came, and against always answering the mean."""

from __future__ import annotations

import datetime as dt

import pytest

from quayside.plans import forecasts
from quayside.plans.context import PortData
from tests.conftest import data_dir

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def yard(spark):
    return PortData(spark, data_dir("sf0.1")).yard().select("timestamp", *forecasts.SERIES.values()).persist()


def test_forecasts_beat_the_mean_and_ranges_hold(spark, yard, tmp_path):
    path = f"{tmp_path}/forecasts"
    means = forecasts.hourly_means(yard).toPandas()
    runs = [dt.datetime(2026, 3, 1, 5, 20) + i * dt.timedelta(days=37, hours=5) for i in range(8)]
    for as_of in runs:
        forecasts.append_forecasts(forecasts.forecast(yard, as_of), path)
    forecasts.append_forecasts(forecasts.forecast(yard, runs[0]), path)
    stored = spark.read.parquet(path)
    assert stored.count() == len(runs) * 2 * 72
    errors = forecasts.forecast_errors(stored, yard).toPandas()
    for series, rows in errors.groupby("series"):
        known = means[means["series"] == series].set_index("h")["mean"]
        plain = hours = 0
        for as_of in runs:
            now = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
            coming = known[(known.index > now) & (known.index <= now + 72)]
            plain, hours = plain + (coming - known[known.index < now].mean()).abs().sum(), hours + len(coming)
        assert rows["hours"].sum() == hours
        own = (rows["mean_abs_error"] * rows["hours"]).sum() / hours
        held = (rows["share_in_range"] * rows["hours"]).sum() / hours
        assert own < plain / hours and 0.65 <= held <= 0.95


def test_forecast_ignores_later_readings_and_needs_earlier_ones(spark):
    at = dt.datetime(2024, 5, 1, 10, 30)
    rows = [(at + i * HOUR, 0.5 + 0.01 * i, None) for i in range(5)]
    yard = spark.createDataFrame(rows, "timestamp timestamp, yard_utilization_ratio double, avg_truck_wait_min double")
    got = forecasts.forecast(yard, at + HOUR).orderBy("hour_start").collect()
    assert got == forecasts.forecast(yard.limit(2)).orderBy("hour_start").collect()
    assert [r.horizon_hours for r in got] == list(range(1, 73)) and {r.series for r in got} == {"yard_utilization"}
    assert got[0].hour_start == dt.datetime(2024, 5, 1, 12)
    # Ten o'clock is known from one reading, noon from none.
    assert got[22].forecast == 0.5 and got[0].forecast == pytest.approx(0.505)
    assert all(r.lower <= r.forecast <= r.upper for r in got)
    assert forecasts.forecast(yard, at - HOUR).count() == 0
