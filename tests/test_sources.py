"""Loading fallbacks, tolerant readers and name helpers."""

from __future__ import annotations

import json
import os
import random
import tempfile

from pyspark.sql import functions as F

from quayside.functions.names import resolve, snake, snake_case_columns, to_number, to_timestamp_or_null
from quayside.sources.feeds import load_table, read_feed_csv
from quayside.sources.payloads import parse_payloads
from quayside.sources.sinks import read_impact, write_table


def test_missing_csv_gives_an_empty_typed_table(spark):
    df = read_feed_csv(spark, "/tmp/does-not-exist-quayside/yard_gate.csv", "yard_gate")
    assert df.count() == 0 and dict(df.dtypes)["avg_truck_wait_min"] == "double"


def test_parquet_first_then_csv(spark):
    work = tempfile.mkdtemp(prefix="load-", dir="/tmp")
    rows = spark.createDataFrame([("2026-01-01 00:00:00", "1.5")], "timestamp string, x string")
    rows.write.option("header", True).csv(os.path.join(work, "t.csv"))
    assert load_table(spark, os.path.join(work, "t")).count() == 1
    rows.write.parquet(os.path.join(work, "t.parquet"))
    assert dict(load_table(spark, os.path.join(work, "t")).dtypes)["x"] == "string"


def test_impact_documents_of_both_layouts(spark):
    work = tempfile.mkdtemp(prefix="impact-", dir="/tmp")
    with open(os.path.join(work, "a.json"), "w") as fh:
        fh.write(json.dumps({"run_id": "r1", "impact": {"before": {"risk": 1.0}, "after": {"risk": 0.5},
                                                       "improvements": {"pct": 50.0}}}) + "\n")
        fh.write(json.dumps({"run_id": "r2", "before": {"risk": 2.0}, "after": {"risk": 1.0},
                             "improvements": {"pct": 50.0}}) + "\n")
    got = {r["run_id"]: r["before"]["risk"] for r in read_impact(spark, work).collect()}
    assert got == {"r1": 1.0, "r2": 2.0}


def test_names_and_coercion(spark):
    assert snake("  Yard / Gate-In  Trucks ") == "yard_gate_in_trucks"
    df = spark.createDataFrame([("x", "12.5", "2026-01-02 03:04:05")], "`A b` string, val string, ts string")
    df = snake_case_columns(df)
    assert df.columns == ["a_b", "val", "ts"]
    assert resolve(df, ["ata", "val", "ts"]) == "val" and resolve(df, ["nope"]) is None
    r = df.select(to_number("val").alias("v"), to_number("a_b").alias("bad"),
                  to_timestamp_or_null("ts").alias("t"), to_timestamp_or_null("a_b").alias("badt")).first()
    assert r["v"] == 12.5 and r["bad"] is None and r["t"] is not None and r["badt"] is None


def test_only_whole_json_bodies_are_parsed(spark):
    # Made-up bodies; the later ones are damaged on purpose.
    good = '{"main": {"temp": 20}, "wind": {"speed": 1.0}, "dt": 0}'
    bodies = [good, f" {good}\n", good + " and more", good + good, f"{good},{good}", good[:-1], "", "[]", None]
    df = spark.createDataFrame(list(enumerate(bodies)), "payload_id int, body string")
    assert [r.layout for r in parse_payloads(df).orderBy("payload_id").collect()] == ["A", "A"] + [None] * 7


def test_an_empty_result_replaces_an_earlier_one(spark, tmp_path):
    rows, path = spark.range(3), f"{tmp_path}/report"
    assert write_table(rows.where("id < 0"), path) is None
    write_table(rows, path)
    write_table(rows.where("id < 0"), path)
    assert spark.read.parquet(f"{path}.parquet").count() == 0


def test_all_formats_of_a_table_hold_the_same_rows(spark, tmp_path):
    # Rows that would differ if they were worked out again.
    dice = F.udf(lambda i: random.random(), "double").asNondeterministic()
    write_table(spark.range(20).withColumn("x", dice("id")), f"{tmp_path}/t")
    stored = spark.read.parquet(f"{tmp_path}/t.parquet").orderBy("id").collect()
    text = spark.read.schema("id long, x double").option("header", True).csv(f"{tmp_path}/t.csv").orderBy("id").collect()
    assert len(stored) == 20 and stored == text
