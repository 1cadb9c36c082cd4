"""Alerts for spells of high delay risk, raised while yard readings arrive.

Every batch writes the alerts that it opened or changed, so an alert is out with
its first high reading and is corrected when it grows. Readings that arrive late
count where they belong in time; if they join two alerts, the later one is
written once more with no readings, which takes it back. ``current_alerts`` gives
the newest version of each. Both writes of a batch replace only its own files, so a
batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.exprs import micros, nan_to_null, risk_class, risk_score, util_ratio
from quayside.operators.dedup import first_per_key
from quayside.operators.stretches import largest_before
from quayside.plans.oracle_ctes import YARD_CLEAN, YARD_SCORED
from quayside.session import materialize, scratch_path
from quayside.sources.feeds import feed_path, path_exists, read_feed_stream
from quayside.streaming.jobs import BATCH, DAY, read_fresh, replay, start_stream, unseen, write_batch

ALERT = ("alert_start timestamp, alert_end timestamp, high_readings bigint, peak_score double, peak_at timestamp, "
         "max_yard_util double, max_truck_wait double")
COLUMNS = [c.split()[0] for c in ALERT.split(", ")]


def join_alerts(spells: DataFrame, quiet_minutes: int) -> DataFrame:
    """Alerts and single high readings, joined where at most ``quiet_minutes`` lie between them."""
    order = ["alert_start", "alert_end"]
    rows = largest_before(spells.withColumn("_port", F.lit(0)), "_port", order, F.col("alert_end"), "_reach")
    near = F.coalesce(micros("alert_start") - micros("_reach") <= quiet_minutes * 60_000_000, F.lit(False))
    rows = largest_before(rows.withColumn("_begin", F.when(~near, F.col("alert_start"))), "_port", order, F.col("_begin"), "_begun")
    # The highest peak, the earliest of equal ones.
    peak = F.max(F.struct("peak_score", (-micros("peak_at")).alias("before")))
    return rows.groupBy(F.coalesce("_begin", "_begun").alias("alert_start")).agg(
        F.max("alert_end").alias("alert_end"), F.sum("high_readings").alias("high_readings"), peak.alias("peak"),
        F.max("max_yard_util").alias("max_yard_util"), F.max("max_truck_wait").alias("max_truck_wait")).withColumns(
        {"peak_score": F.col("peak.peak_score"), "peak_at": F.timestamp_micros(-F.col("peak.before"))}).select(*COLUMNS)


def current_alerts(spark: SparkSession, sink: str, before_batch: int | None = None) -> DataFrame:
    """The newest version of every alert, as all batches (or those before one) left it."""
    path = f"{sink}/alerts"
    if not path_exists(spark, path):
        return spark.createDataFrame([], ALERT)
    spark.catalog.refreshByPath(path)
    rows = spark.read.schema(f"{ALERT}, {BATCH} bigint").parquet(path)
    if before_batch is not None:
        rows = rows.where(F.col(BATCH) < before_batch)
    newest = rows.groupBy("alert_start").agg(F.max_by(F.struct(*COLUMNS[1:]), BATCH).alias("v"))
    return newest.select("alert_start", "v.*").where("high_readings > 0")


def raise_alerts(spark: SparkSession, sink: str, batch_id: int, quiet_minutes: int) -> None:
    """Write the alerts that the high readings of a batch open, extend or join."""
    read = read_fresh(spark, f"{sink}/readings").where((F.col(BATCH) == batch_id) & (F.col("risk") == 2))
    new = read.select(F.col("timestamp").alias("alert_start"), F.col("timestamp").alias("alert_end"),
                      F.lit(1).cast("long").alias("high_readings"), F.col("score").alias("peak_score"),
                      F.col("timestamp").alias("peak_at"), F.col("u").alias("max_yard_util"), F.col("w").alias("max_truck_wait"))
    quiet = F.expr(f"interval {quiet_minutes} minutes")
    first, last = new.agg(F.min("alert_start") - quiet, F.max("alert_end") + quiet).first()
    if first is None:
        return
    near = materialize(current_alerts(spark, sink, batch_id).where(
        (F.col("alert_end") >= F.lit(first)) & (F.col("alert_start") <= F.lit(last))))
    joined = join_alerts(near.unionByName(new), quiet_minutes)
    changed = joined.join(near, ["alert_start", "high_readings"], "left_anti")
    taken_back = near.join(joined, "alert_start", "left_anti").withColumn("high_readings", F.lit(0).cast("long"))
    write_batch(changed.unionByName(taken_back), f"{sink}/alerts", batch_id, partition_cols=())


def start_alert_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: str | None = "5 minutes",
                       quiet_minutes: int = 60, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch yard readings and keep the alerts below ``<sink>/alerts``. The first reading of a time
    counts. No reading is too late: what a batch reads again depends on its own readings' times only."""
    stream = read_feed_stream(spark, source, "yard_gate", max_files_per_trigger)

    def process(df: DataFrame, batch_id: int) -> None:
        first = first_per_key(df, ["timestamp"]).withColumn(DAY, F.to_date("timestamp"))
        u = util_ratio(nan_to_null("yard_occupied_teu"), nan_to_null("yard_capacity_teu"))
        rows = unseen(first, f"{sink}/readings", batch_id, ["timestamp"]).select(
            "timestamp", u.alias("u"), nan_to_null("avg_truck_wait_min").alias("w"), DAY)
        # Without one of both inputs there is no score, although the least of a null and 1 is 1.
        score = F.when(F.col("u").isNotNull() & F.col("w").isNotNull(), risk_score("u", "w"))
        write_batch(rows.withColumn("score", score).withColumn("risk", risk_class("score")), f"{sink}/readings", batch_id)
        raise_alerts(spark, sink, batch_id, quiet_minutes)

    return start_stream(stream, checkpoint, trigger, foreachBatch=process)


# Query entry points -------------------------------------------------------

def delay_risk_alerts(spark: SparkSession, base_dir: str, quiet_minutes: int = 60) -> DataFrame:
    """One alert per spell of high delay risk, from the streamed yard readings."""
    root = scratch_path(spark, "stream-alerts")
    replay(start_alert_stream(spark, feed_path(base_dir, "yard_gate"), root, f"{root}/checkpoint", trigger=None,
                              quiet_minutes=quiet_minutes))
    return current_alerts(spark, root)


# Expected-result SQL (DuckDB, feeds registered as views) ---------------------------

DELAY_RISK_ALERTS_SQL = f"""WITH {YARD_CLEAN},{YARD_SCORED},
high AS (SELECT *, coalesce(us - lag(us) OVER (ORDER BY us) <= 3600000000, false) AS near FROM yard_risk WHERE risk = 2),
numbered AS (SELECT *, count(*) FILTER (WHERE NOT near) OVER (ORDER BY us) AS alert FROM high)
SELECT min("timestamp") AS alert_start, max("timestamp") AS alert_end, count(*) AS high_readings, max(risk_score) AS peak_score,
  first("timestamp" ORDER BY risk_score DESC, us) AS peak_at, max(u) AS max_yard_util, max(w) AS max_truck_wait
FROM numbered GROUP BY alert"""
