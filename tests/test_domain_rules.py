"""Domain formulas on hand-made rows, and laws of queries without expected-result SQL."""

from __future__ import annotations

import datetime as dt
import math
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quayside.functions.exprs import delay_costs
from quayside.plans import heat, ml, requests, risk
from tests.conftest import data_dir


def _summary(spark, rows):
    return spark.createDataFrame(rows, "window_id int, start_time timestamp, end_time timestamp, "
                                       "avg_yard_util double, avg_truck_wait double, avg_delay_risk double, "
                                       "max_delay_risk int")


def test_delay_cost_at_default_rates(spark):
    df = spark.createDataFrame([(2.5,)], "h double")
    c = delay_costs("h", 3000.0, 500.0)
    r = df.select(*[v.alias(k) for k, v in c.items()]).first()
    assert (r["fuel_cost_usd"], r["penalty_cost_usd"], r["opportunity_cost_usd"]) == (7500, 2500, 5000)
    assert r["total_delay_cost_usd"] == 15000 and r["co2_emission_kg"] == 1250 and r["co2_emission_tonnes"] == 1.25


def test_scenarios_on_a_hand_state(spark):
    state = spark.createDataFrame([("r1", 0.85, 20, 1.5)],
                                  "request_id string, current_yard_utilization double, available_cranes int, "
                                  "risk double")
    b = requests.berth_scenarios(state, [8]).first()
    assert b["proposed_yard_util"] == pytest.approx(0.901) and b["proposed_delay_risk"] == pytest.approx(1.602)
    assert b["additional_cost_usd"] == 0 and b["delay_cost_saved_usd"] == pytest.approx(-459)
    assert math.isinf(b["roi_percent"]) and b["recommendation"] == "reconsider"
    c = requests.crane_scenarios(state, [25]).first()
    assert c["proposed_yard_util"] == pytest.approx(0.6375) and c["proposed_delay_risk"] == pytest.approx(1.075)
    assert c["additional_cost_usd"] == 60000 and c["delay_cost_saved_usd"] == pytest.approx(1912.5)
    assert c["net_benefit_usd"] == pytest.approx(-58087.5) and c["roi_percent"] == pytest.approx(-96.8125)


def test_classification_report_laws(spark):
    base = data_dir("sf0.01")
    conf = risk.confusion_matrix(spark, base).collect()
    assert len(conf) == 9
    m = {r["label"]: r for r in risk.classification_metrics(spark, base).collect()}
    total = sum(r["n"] for r in conf)
    correct = sum(r["n"] for r in conf if r["true_class"] == r["pred_class"])
    assert m["accuracy"]["f1"] == pytest.approx(correct / total)
    assert m["macro"]["f1"] == pytest.approx(sum(m[c]["f1"] for c in "012") / 3)
    w = risk.class_weights(spark, base).collect()
    assert sum(r["weight"] * r["n"] for r in w) == pytest.approx(sum(r["n"] for r in w))


def test_stratified_split_keeps_class_shares(spark):
    base = data_dir("sf0.01")
    out = risk.stratified_split(spark, base, seed=7)
    per = out.groupBy("delay_risk_24h").agg(F.count("*").alias("n"),
                                            F.count(F.when(F.col("holdout") == "test", 1)).alias("t")).collect()
    for r in per:
        assert r["t"] in (math.floor(0.2 * r["n"]), math.ceil(0.2 * r["n"]))
    again = risk.stratified_split(spark, base, seed=7)
    assert out.exceptAll(again).count() == 0


def test_forest_scores_are_probabilities(spark):
    out = ml.train_delay_risk_forest(spark, data_dir("sf0.01"))
    bad = out.where(F.abs(F.col("probability_low") + F.col("probability_medium") + F.col("probability_high") - 1)
                    > 1e-6).count()
    assert bad == 0 and out.count() > 0
    assert set(r[0] for r in out.select("split").distinct().collect()) <= {"validation", "test"}


def test_approx_percentiles_are_values_within_rank_tolerance(spark):
    base = data_dir("sf0.01")
    got = {r["day"]: r for r in heat.approx_wait_percentiles(spark, base).collect()}
    from quayside.plans.context import PortData
    rows = PortData(spark, base).yard().where(F.col("avg_truck_wait_min").isNotNull()) \
        .select(F.to_date("timestamp").alias("day"), "avg_truck_wait_min").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r["day"], []).append(r["avg_truck_wait_min"])
    assert set(by_day) == set(got)
    for day, vals in by_day.items():
        vals.sort()
        n = len(vals)
        assert got[day]["n"] == n
        for p, col in [(0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            v = got[day][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (day, col)
            tol = max(1, 0.01 * n)
            assert min(abs(k - p * n) for k in ranks) <= tol + 1, (day, col, v)



def test_sequences_match_brute_force(spark):
    from quayside.plans.context import PortData
    base = data_dir("sf0.01")
    got = {r["port_call_id"]: (r["vessel_id"], r["label"], [list(v) for v in r["seq"]])
           for r in ml.sequence_dataset(spark, base).collect()}
    rows = ml.sequence_rows(PortData(spark, base)).select(
        "port_call_id", "vessel_id", "berth_start", "delay_risk_24h", *ml.SEQUENCE_FEATURES).toPandas()
    rows = rows.sort_values(["vessel_id", "berth_start", "port_call_id"])
    want = {}
    for vessel, g in rows.groupby("vessel_id", dropna=False):
        g = g.reset_index(drop=True)
        for i in range(8, len(g)):
            prev = g.iloc[i - 8:i]
            seq = [[None if v != v else float(v) for v in rec] for rec in prev[ml.SEQUENCE_FEATURES].itertuples(index=False)]
            want[g.loc[i, "port_call_id"]] = (vessel, int(g.loc[i, "delay_risk_24h"]), seq)
    assert set(got) == set(want)
    for k, (v, lab, seq) in want.items():
        gv, glab, gseq = got[k]
        assert gv == v and glab == lab
        for a, b in zip(gseq, seq):
            assert all((x is None and y is None) or math.isclose(x, y, abs_tol=1e-12) for x, y in zip(a, b))


def test_horizons_with_one_label_class_keep_their_row(spark):
    rows = spark.range(50).selectExpr("cast(id as string) as port_call_id", "1 as delay_risk_24h", "1 as delay_risk_48h",
                                      "cast(null as int) as delay_risk_72h")
    data = SimpleNamespace(targets=lambda: rows, features=lambda: rows.select("port_call_id", "delay_risk_24h"))
    got = {r.horizon_hours: r for r in ml.horizon_scores(data).collect()}
    assert set(got) == {24, 48, 72} and all(r.accuracy is None and r.macro_f1 is None for r in got.values())
    assert got[24].train_rows > got[24].test_rows > 0 and got[72].train_rows == 0
