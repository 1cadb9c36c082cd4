"""Edge rules of the generic operators on small hand-made tables.

Multi-bucket runs (tiny ``target_rows``) are compared with single-bucket runs
and with brute-force pandas versions, so the bucket edges and carry tables
are exercised.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.functions.exprs import micros, right_closed_bins, util_ratio
from quayside.operators import ordered
from quayside.operators.dedup import distinct_rows, first_per_key
from quayside.operators.hourly import future_values, hourly_series
from quayside.operators.ordered import asof_lookup, previous_row, rank_in_order, trailing_stats
from quayside.operators.stats import exact_quantiles

T0 = dt.datetime(2026, 1, 1)
HOUR = 3_600_000_000


def ts(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def test_nearest_tie_goes_to_earlier_and_tolerance_is_inclusive(spark):
    left = spark.createDataFrame([(1, ts(1)), (2, ts(10)), (3, None)], "id int, t timestamp")
    right = spark.createDataFrame([(ts(0.5), 1.0, 0), (ts(1.5), 2.0, 1), (ts(12), 3.0, 2)],
                                  "rt timestamp, v double, o int")
    out = asof_lookup(left, right, micros("t"), micros("rt"), right_cols=["rt", "v"], prefix="r_",
                      tolerance_us=2 * HOUR, right_order="o")
    got = {r["id"]: r["r_v"] for r in out.collect()}
    assert got == {1: 1.0, 2: 3.0, 3: None}


def test_right_rows_sharing_a_time_keep_first_in_order(spark):
    left = spark.createDataFrame([(1, ts(1))], "id int, t timestamp")
    right = spark.createDataFrame([(ts(1), 2.0, 5), (ts(1), 1.0, 3)], "rt timestamp, v double, o int")
    out = asof_lookup(left, right, micros("t"), micros("rt"), right_cols=["v"], right_order="o")
    assert out.first()["v"] == 1.0


def test_backward_lookup_never_takes_a_later_row(spark):
    left = spark.createDataFrame([(1, ts(5))], "id int, t timestamp")
    right = spark.createDataFrame([(ts(5.1), 9.0), (ts(4.9), 1.0)], "rt timestamp, v double")
    out = asof_lookup(left, right, micros("t"), micros("rt"), right_cols=["v"], direction="backward")
    assert out.first()["v"] == 1.0


def _brute_nearest(lp: pd.DataFrame, rp: pd.DataFrame, tol):
    res = {}
    for _, row in lp.iterrows():
        if pd.isna(row.t):
            res[row.id] = None
            continue
        d = (rp.rt - row.t).abs()
        ok = rp[d <= tol] if tol is not None else rp
        if ok.empty:
            res[row.id] = None
            continue
        ok = ok.assign(d=(ok.rt - row.t).abs()).sort_values(["d", "rt"])
        res[row.id] = float(ok.iloc[0].v)
    return res


@pytest.mark.parametrize("target_rows", [10_000_000, 7])
def test_nearest_matches_brute_force_across_buckets(spark, target_rows):
    rnd = random.Random(7)
    lrows = [(i, ts(rnd.uniform(0, 200)) if i % 17 else None) for i in range(120)]
    rtimes = sorted({round(rnd.uniform(0, 200), 3) for _ in range(60)})
    rrows = [(ts(h), float(k)) for k, h in enumerate(rtimes)]
    left = spark.createDataFrame(lrows, "id int, t timestamp")
    right = spark.createDataFrame(rrows, "rt timestamp, v double")
    for tol in (3 * HOUR, None):
        out = asof_lookup(left, right, micros("t"), micros("rt"), right_cols=["v"], tolerance_us=tol,
                          target_rows=target_rows)
        got = {r["id"]: r["v"] for r in out.collect()}
        lp = pd.DataFrame(lrows, columns=["id", "t"])
        rp = pd.DataFrame(rrows, columns=["rt", "v"])
        want = _brute_nearest(lp, rp, pd.Timedelta(microseconds=tol) if tol else None)
        assert got == want


@pytest.mark.parametrize("target_rows", [10_000_000, 5])
def test_trailing_stats_match_brute_force_with_peers_and_nulls(spark, target_rows):
    rnd = random.Random(3)
    rows = []
    for i in range(80):
        h = rnd.choice([rnd.uniform(0, 150), 24.0, 48.0])
        v = None if i % 9 == 0 else rnd.uniform(0, 10)
        rows.append((ts(h), v))
    df = spark.createDataFrame(rows, "t timestamp, x double")
    out = trailing_stats(df, "t", ["x"], [24, 48], target_rows=target_rows).collect()
    pdf = pd.DataFrame(rows, columns=["t", "x"])
    for r in out:
        for w in (24, 48):
            frame = pdf[(pdf.t > r["t"] - pd.Timedelta(hours=w)) & (pdf.t <= r["t"])].x.dropna()
            mean = frame.mean() if len(frame) else None
            std = frame.std(ddof=1) if len(frame) > 1 else None
            got_m, got_s = r[f"x_roll_mean_{w}h"], r[f"x_roll_std_{w}h"]
            assert (got_m is None) == (mean is None) and (mean is None or math.isclose(got_m, mean, abs_tol=1e-9))
            assert (got_s is None) == (std is None) and (std is None or math.isclose(got_s, std, abs_tol=1e-7))


def test_trailing_frame_is_open_on_the_left(spark):
    df = spark.createDataFrame([(ts(0), 1.0), (ts(0), 2.0), (ts(24), 4.0), (ts(25), 8.0)], "t timestamp, x double")
    got = {r["t"]: (r["x_roll_mean_24h"], r["x_roll_std_24h"]) for r in
           trailing_stats(df, "t", ["x"], [24]).collect()}
    assert got[ts(0)][0] == pytest.approx(1.5)
    assert got[ts(24)] == (pytest.approx(4.0), None)
    assert got[ts(25)][0] == pytest.approx(6.0) and got[ts(25)][1] == pytest.approx(2.8284271, rel=1e-6)


@pytest.mark.parametrize("target_rows", [10_000_000, 3])
def test_previous_row_carries_across_buckets(spark, target_rows):
    rows = [(ts(i * 1.5), f"k{i % 3}", float(i) if i % 4 else None) for i in range(30)]
    rows.append((None, "z", 5.0))
    df = spark.createDataFrame(rows, "t timestamp, k string, v double")
    out = previous_row(df, "t", ["k"], ["v"], ["v_lag"], target_rows=target_rows)
    got = {(r["t"], r["k"]): r["v_lag"] for r in out.collect()}
    ordered = sorted([r for r in rows if r[0] is not None], key=lambda r: (r[0], r[1]))
    for i, r in enumerate(ordered):
        assert got[(r[0], r[1])] == (ordered[i - 1][2] if i else None)
    assert got[(None, "z")] is None


def test_rank_within_group_across_buckets(spark):
    rnd = random.Random(5)
    rows = [(f"g{rnd.randint(0, 2)}", rnd.randint(0, 1000), i) for i in range(90)]
    df = spark.createDataFrame(rows, "g string, key long, id int")
    out = rank_in_order(df, F.col("key"), ["id"], group_col="g", target_rows=4).collect()
    pdf = pd.DataFrame(rows, columns=["g", "key", "id"]).sort_values(["g", "key", "id"])
    pdf["pos"] = pdf.groupby("g").cumcount()
    want = dict(zip(pdf.id, pdf.pos))
    assert {r["id"]: r["pos"] for r in out} == want


def test_interpolation_fills_at_most_six_hours(spark):
    values = [None, 0.0] + [None] * 9 + [10.0] + [None] * 8
    df = spark.createDataFrame([(ts(i), v) for i, v in enumerate(values)], "t timestamp, v double")
    got = [r["interp"] for r in hourly_series(df, "t", "v").orderBy("h").collect()]
    want = [None, 0, 1, 2, 3, 4, 5, 6, None, None, None, 10, 10, 10, 10, 10, 10, 10, None, None]
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or g == pytest.approx(w)


def test_future_value_uses_rounded_hour_with_halves_down(spark):
    series_src = spark.createDataFrame([(ts(i), float(i)) for i in range(30)], "t timestamp, v double")
    s = hourly_series(series_src, "t", "v")
    rows = spark.createDataFrame([(1, ts(2.5)), (2, ts(2.5001)), (3, ts(29))], "id int, t timestamp")
    got = {r["id"]: r["f"] for r in future_values(rows, "t", s, [3], name="f").collect()}
    assert got == {1: 5.0, 2: 6.0, 3: None}


def test_exact_quantiles_refine_to_numpy_values(spark):
    rnd = np.random.default_rng(11)
    a = np.concatenate([rnd.normal(0, 1, 400), np.full(150, 2.5)])
    b = rnd.exponential(3, 550)
    rows = [(float(x), float(y) if i % 10 else None) for i, (x, y) in enumerate(zip(a, b))]
    rows.append((float("nan"), None))
    df = spark.createDataFrame(rows, "a double, b double")
    probs = [0.0, 0.05, 0.5, 0.5001, 0.95, 1.0]
    got = exact_quantiles(df, ["a", "b"], probs, bins=4, small=7)
    bb = np.array([y for _, y in rows if y is not None])
    for p in probs:
        assert got["a"][p] == pytest.approx(float(np.quantile(a, p)), abs=1e-12)
        assert got["b"][p] == pytest.approx(float(np.quantile(bb, p)), abs=1e-12)


def test_first_per_key_and_distinct_rows(spark):
    df = spark.createDataFrame([("a", 1.0, 2), ("a", 2.0, 1), ("b", None, 3), ("b", None, 4)],
                               "k string, v double, _order int")
    assert {r["k"]: r["v"] for r in first_per_key(df, ["k"]).collect()} == {"a": 2.0, "b": None}
    assert distinct_rows(df).count() == 3


def test_right_closed_bins_and_ratio_guards(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (0.5,), (0.51,), (2.0,), (2.1,), (None,)], "x double")
    labels = [r["c"] for r in df.select(right_closed_bins("x", [0, 0.5, 2], ["a", "b", "c"]).alias("c")).collect()]
    assert labels == [None, None, "a", "b", "b", "c", None]
    r = spark.createDataFrame([(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (3.0, 2.0), (None, 1.0)], "n double, d double")
    assert [x[0] for x in r.select(util_ratio("n", "d")).collect()] == [1.0, 0.0, None, 1.0, None]


def test_trailing_stats_look_up_only_frames_that_leave_their_bucket(spark, monkeypatch):
    start, looked, lookup = dt.datetime(2024, 1, 1), [], ordered.asof_lookup
    monkeypatch.setattr(ordered, "asof_lookup", lambda left, *a, **kw: looked.append(left.count()) or lookup(left, *a, **kw))
    df = spark.createDataFrame([(start + dt.timedelta(hours=i), float(i % 7)) for i in range(400)], "t timestamp, x double")
    whole = ordered.trailing_stats(df, "t", ["x"], [24, 48]).orderBy("t").collect()
    assert looked == []
    # Four buckets, three of which begin after others: at most 24 + 48 frames leave each.
    cut = ordered.trailing_stats(df, "t", ["x"], [24, 48], target_rows=100).orderBy("t").collect()
    assert len(looked) == 1 and 0 < looked[0] <= 4 * 72
    assert [r.x_roll_mean_48h for r in cut] == pytest.approx([r.x_roll_mean_48h for r in whole])
    assert [r.x_roll_n_24h for r in cut] == [min(i + 1, 24) for i in range(400)]
