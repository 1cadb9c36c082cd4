"""Port movements over time: berth queues, crane idle time and vessel visits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.exprs import HOUR_MICROS, hours_between, micros, trimmed_lower, trimmed_upper
from quayside.operators.dedup import first_per_key, last_per_key
from quayside.operators.stretches import DAY_MICROS, covered_time, largest_before, per_clock_unit
from quayside.plans.cleaning import clean_crane_spells
from quayside.plans.context import PortData
from quayside.plans.heat import weather_severity
from quayside.session import materialize
from quayside.sources.feeds import ORDER, Feeds

EARTH_RADIUS_KM = 6371.0
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def calls_once(raw: DataFrame) -> DataFrame:
    """Port calls with trimmed texts, the first row in table order per call id."""
    return first_per_key(raw.select(
        F.trim("port_call_id").alias("port_call_id"), trimmed_lower("vessel_type").alias("vessel_type"),
        trimmed_upper("berth_id").alias("berth_id"), "actual_arrival", "berth_start", "departure_time", ORDER),
        ["port_call_id"]).drop(ORDER)


def weekly_waits(calls: DataFrame) -> DataFrame:
    """Distribution of wait and turnaround per week, vessel type and berth. The exact
    quantiles hold one count per distinct value, which a week of a berth bounds."""
    known = lambda c: F.when(F.col(c) != "", F.col(c)).otherwise("unknown").alias(c)
    rows = calls.where(F.col("actual_arrival").isNotNull()).select(
        F.to_date(F.date_trunc("week", "actual_arrival")).alias("week_start"), known("vessel_type"), known("berth_id"),
        hours_between("berth_start", "actual_arrival").alias("wait"),
        hours_between("departure_time", "actual_arrival").alias("turnaround"))
    keys, out = ["week_start", "vessel_type", "berth_id"], []
    measures = [x for c in ("wait", "turnaround") for x in (
        F.count(c).alias(f"{c}s"), F.avg(c).alias(f"{c}_mean"),
        F.percentile(c, list(QUANTILES.values())).alias(f"{c}_q"))]
    for c in ("wait", "turnaround"):
        out += [f"{c}s", f"{c}_mean", *[F.get(f"{c}_q", F.lit(i)).alias(f"{c}_{q}") for i, q in enumerate(QUANTILES)]]
    return rows.groupBy(*keys).agg(F.count("*").alias("calls"), *measures).select(*keys, "calls", *out)


def occupancy(calls: DataFrame) -> DataFrame:
    """Per berth and hour: vessel-hours at the berth, the share of the hour with at
    least one vessel there, and vessel-hours of waiting for it."""
    calls = calls.where(F.col("berth_id") != "")
    stretch = lambda start, end: calls.select("berth_id", F.col(start).alias("start"), F.col(end).alias("end")).where("start < end")
    there = stretch("berth_start", "departure_time")
    # What each vessel adds to the time covered by those that came before it.
    added = (largest_before(there, "berth_id", ["start", "end"], F.col("end"), "reach")
             .select("berth_id", F.greatest("start", "reach").alias("start"), "end"))
    kinds = {"vessels_at_berth": there, "occupied_share": added, "vessels_waiting": stretch("actual_arrival", "berth_start")}
    every = None
    for kind, rows in kinds.items():
        rows = rows.withColumn("kind", F.lit(kind))
        every = rows if every is None else every.union(rows)
    hours = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("inside"))), F.lit(0)) / HOUR_MICROS
    return (per_clock_unit(every, "start", "end", HOUR_MICROS).groupBy("berth_id", "slot")
            .agg(*[hours(kind).alias(kind) for kind in kinds])
            .select("berth_id", F.timestamp_micros(F.col("slot") * HOUR_MICROS).alias("hour_start"), *kinds))


def busy_spells(raw: DataFrame) -> DataFrame:
    """(crane_id, start, end) of the valid crane spells that last."""
    return clean_crane_spells(raw).where("valid and operation_end > operation_start").select(
        "crane_id", F.col("operation_start").alias("start"), F.col("operation_end").alias("end"))


def idle_gaps(spells: DataFrame) -> DataFrame:
    """The stretches between a crane's spells in which none runs: crane_id, start, end, hours."""
    return (largest_before(spells, "crane_id", ["start", "end"], F.col("end"), "reach").where("reach < start")
            .select("crane_id", F.col("reach").alias("start"), F.col("start").alias("end"),
                    hours_between("start", "reach").alias("hours")))


def idle_days(spells: DataFrame) -> DataFrame:
    """Per crane and day between its first and last work: idle time and the gaps that begin."""
    spans = spells.groupBy("crane_id").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    days = per_clock_unit(spans, "start", "end", DAY_MICROS).select("crane_id", "slot", F.col("inside").alias("span"))
    begins = F.col("slot") == F.floor(micros("start") / DAY_MICROS)
    idle = (per_clock_unit(idle_gaps(spells), "start", "end", DAY_MICROS).groupBy("crane_id", "slot")
            .agg(F.sum("inside").alias("idle"), F.count(F.when(begins, 1)).alias("gaps"),
                 F.max(F.when(begins, F.col("hours"))).alias("longest_gap_hours")))
    none = F.coalesce("idle", F.lit(0))
    return days.join(idle, ["crane_id", "slot"], "left").select(
        "crane_id", F.date_from_unix_date(F.col("slot").cast("int")).alias("day"),
        (F.col("span") / HOUR_MICROS).alias("span_hours"), (none / HOUR_MICROS).alias("idle_hours"),
        (none / F.col("span")).alias("idle_share"), F.coalesce("gaps", F.lit(0)).alias("gaps_started"), "longest_gap_hours")


def corrected_calls(raw: DataFrame) -> DataFrame:
    """Port calls with trimmed texts; of a call's rows the last counts, as it carries corrections."""
    return last_per_key(raw.select(
        F.trim("port_call_id").alias("port_call_id"), F.trim("vessel_id").alias("vessel_id"),
        trimmed_upper("berth_id").alias("berth_id"), "actual_arrival", "berth_start", "departure_time", ORDER),
        ["port_call_id"]).drop(ORDER)


def turnaround_parts(calls: DataFrame, cranes: DataFrame) -> DataFrame:
    """Each call's time in port, split into waiting, being worked and lying idle at the berth.

    ``cranes`` are cleaned spells. Vessels that share a berth each get all its work. Calls
    without a berth, and those whose times are missing or out of order, are left out.
    """
    calls = calls.where("berth_id <> '' and actual_arrival <= berth_start and berth_start < departure_time")
    spells = cranes.where("valid and operation_end > operation_start and berth_id <> ''").select(
        "berth_id", F.struct("berth_id", "crane_id").alias("crane"), F.col("operation_start").alias("start"),
        F.col("operation_end").alias("end"))
    # What each spell adds to the time covered by earlier ones, of the same berth and of the same crane there.
    added = lambda key: (largest_before(spells, key, ["start", "end"], F.col("end"), "reach")
                         .select("berth_id", F.greatest("start", "reach").alias("start"), "end").where("start < end"))
    ends = calls.select("berth_id", F.struct(*calls.columns).alias("call"), F.explode(F.array(
        F.struct(F.col("berth_start").alias("time"), F.lit(-1).alias("sign")),
        F.struct(F.col("departure_time").alias("time"), F.lit(1).alias("sign")))).alias("at")).select("berth_id", "call", "at.*")
    work = covered_time(ends, {"worked": added("berth_id"), "lifted": added("crane")}, "berth_id")
    hours = lambda name: F.sum(F.col("sign") * F.col(name)) / HOUR_MICROS
    waiting, worked = F.col("waiting_hours"), F.col("worked_hours")
    at_berth = hours_between("call.departure_time", "call.berth_start")
    return (work.groupBy("call").agg(hours("worked").alias("worked_hours"), hours("lifted").alias("crane_hours"))
            .withColumn("waiting_hours", hours_between("call.berth_start", "call.actual_arrival"))
            .select("call.port_call_id", "call.vessel_id", "call.berth_id", waiting, worked,
                    (at_berth - worked).alias("idle_hours"), (waiting + at_berth).alias("turnaround_hours"), "crane_hours",
                    F.when(worked > 0, F.col("crane_hours") / worked).alias("avg_cranes")))


def great_circle_km(lat1, lon1, lat2, lon2):
    """Distance on a sphere between two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def visits(reports: DataFrame, gap_hours: float = 72) -> DataFrame:
    """Visits of each vessel: position reports at most gap_hours apart, with duration and distance.
    Reports without a usable position are left out; of those at one time the first counts."""
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    rows = materialize(first_per_key(reports.where(usable).select("mmsi", "timestamp", "latitude", "longitude", ORDER),
                                     ["mmsi", "timestamp"]).drop(ORDER))
    rows = largest_before(rows, "mmsi", ["timestamp"], F.struct("timestamp", "latitude", "longitude"), "last")
    near = F.coalesce(micros("timestamp") - micros("last.timestamp") <= gap_hours * HOUR_MICROS, F.lit(False))
    km = great_circle_km(F.col("last.latitude"), F.col("last.longitude"), lat, lon)
    rows = materialize(rows.select("mmsi", "timestamp", F.when(~near, F.col("timestamp")).alias("begin"),
                                   F.when(near, km).otherwise(0.0).alias("km")))
    rows = largest_before(rows, "mmsi", ["timestamp"], F.col("begin"), "begun")
    return (rows.groupBy("mmsi", F.coalesce("begin", "begun").alias("visit_start"))
            .agg(F.max("timestamp").alias("visit_end"), F.count("*").alias("reports"), F.sum("km").alias("distance_km"))
            .select("mmsi", "visit_start", "visit_end", "reports",
                    hours_between("visit_end", "visit_start").alias("duration_hours"), "distance_km"))


def risk_by_band(calls: DataFrame, severity: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Delay risk and berth wait by tenths of yard utilisation and weather severity, for
    calls that berth from start to end (both included)."""
    rows = calls.join(severity.select(F.col("timestamp").alias("wx_timestamp"), "severity"), "wx_timestamp")
    day = F.to_date("berth_start")
    if start is not None:
        rows = rows.where(day >= F.lit(start))
    if end is not None:
        rows = rows.where(day <= F.lit(end))
    band = lambda c: F.least(F.floor(10 * F.col(c)), F.lit(9)).cast("int")
    high = F.count(F.when(F.col("delay_risk_24h") == 2, 1))
    return (rows.where("yard_yard_utilization_ratio is not null and severity is not null")
            .groupBy(band("yard_yard_utilization_ratio").alias("util_band"), band("severity").alias("severity_band"))
            .agg(F.count("*").alias("calls"), high.alias("high_risk_calls"), (100 * high / F.count("*")).alias("high_risk_pct"),
                 F.avg("delay_risk_24h").alias("avg_delay_risk"), F.avg("berth_wait_hrs").alias("avg_berth_wait_hrs")))


# Query entry points -------------------------------------------------------

def berth_wait_by_vessel_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which berths queue which vessel classes, week by week."""
    return weekly_waits(calls_once(Feeds(spark, base_dir).raw("port_calls")))


def berth_occupancy_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """How full each berth is and how many vessels wait for it, hour by hour."""
    return occupancy(calls_once(Feeds(spark, base_dir).raw("port_calls")))


def crane_idle_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each day that a crane stands idle between its spells."""
    return idle_days(busy_spells(Feeds(spark, base_dir).raw("crane_ops")))


def turnaround_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """What prolongs each vessel's turnaround: waiting, crane work or lying idle at the berth."""
    feeds = Feeds(spark, base_dir)
    return turnaround_parts(corrected_calls(feeds.raw("port_calls")), clean_crane_spells(feeds.raw("crane_ops")))


def ais_vessel_visits(spark: SparkSession, base_dir: str, gap_hours: float = 72) -> DataFrame:
    """Each vessel's visits to the port's waters."""
    return visits(Feeds(spark, base_dir).raw("ais_positions"), gap_hours)


def delay_risk_by_conditions(spark: SparkSession, base_dir: str, start: dt.date | None = None,
                             end: dt.date | None = None) -> DataFrame:
    """Delay risk and berth wait under given yard and weather conditions."""
    return risk_by_band(PortData(spark, base_dir).features(), weather_severity(spark, base_dir), start, end)
