"""Parsing of landed weather-provider payloads (two JSON layouts).

Bodies are parsed with ``from_json`` against both layouts in one pass;
invalid or unknown bodies give null structs and are routed to a quarantine
output instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Layout A: objects main and wind, visibility in metres, rain.1h, dt epoch seconds.
LAYOUT_A = ("struct<main: struct<temp: double>, wind: struct<speed: double>, visibility: double, "
            "rain: struct<`1h`: double>, dt: bigint>")
# Layout B: object current with temp_c, wind_kph, vis_km, precip_mm, last_updated_epoch.
LAYOUT_B = ("struct<current: struct<temp_c: double, wind_kph: double, vis_km: double, "
            "precip_mm: double, last_updated_epoch: bigint>>")

RECORD_COLUMNS = ["payload_id", "received_at", "layout", "observed_at", "wind_speed_kmh",
                  "temperature_c", "visibility_km", "rainfall_mm", "wave_height_m"]


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """All payload rows with ``layout`` ('A', 'B' or null) and the normalised record fields."""
    a = F.from_json("body", LAYOUT_A, {"mode": "PERMISSIVE"})
    b = F.from_json("body", LAYOUT_B, {"mode": "PERMISSIVE"})
    d = payloads.select("*", a.alias("_a"), b.alias("_b"))
    # from_json ignores what follows the first value; inside brackets the whole body must be one value.
    values = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), "array<string>")
    whole = F.coalesce(F.size(values) == 1, F.lit(False))
    is_a = whole & F.col("_a.main").isNotNull() & F.col("_a.wind").isNotNull()
    is_b = whole & F.col("_b.current").isNotNull() & ~is_a
    layout = F.when(is_a, "A").when(is_b, "B")
    vis_a = F.col("_a.visibility")
    wind = F.when(is_a, F.coalesce(F.col("_a.wind.speed") * 3.6, F.lit(0.0))) \
        .otherwise(F.coalesce(F.col("_b.current.wind_kph"), F.lit(0.0)))
    temp = F.when(is_a, F.coalesce(F.col("_a.main.temp"), F.lit(20.0))) \
        .otherwise(F.coalesce(F.col("_b.current.temp_c"), F.lit(20.0)))
    vis = F.when(is_a, F.when(vis_a.isNull() | (vis_a == 0), F.lit(10.0)).otherwise(vis_a / 1000.0)) \
        .otherwise(F.coalesce(F.col("_b.current.vis_km"), F.lit(10.0)))
    rain = F.when(is_a, F.coalesce(F.col("_a.rain.1h"), F.lit(0.0))) \
        .otherwise(F.coalesce(F.col("_b.current.precip_mm"), F.lit(0.0)))
    observed = F.when(is_a, F.timestamp_seconds(F.col("_a.dt"))) \
        .otherwise(F.timestamp_seconds(F.col("_b.current.last_updated_epoch")))
    out = d.select("*", layout.alias("layout"), observed.alias("observed_at"),
                   wind.alias("wind_speed_kmh"), temp.alias("temperature_c"),
                   vis.alias("visibility_km"), rain.alias("rainfall_mm"))
    wave = F.greatest(F.lit(0.5), F.least(F.lit(4.0), 0.3 * F.col("wind_speed_kmh") / 3.6))
    return out.withColumn("wave_height_m", wave).drop("_a", "_b")


def weather_records(payloads: DataFrame) -> DataFrame:
    """Parsed records of known layouts only."""
    return parse_payloads(payloads).where(F.col("layout").isNotNull()).select(*RECORD_COLUMNS)


def skipped_payloads(payloads: DataFrame) -> DataFrame:
    """Payloads that are not valid JSON or match neither layout."""
    return parse_payloads(payloads).where(F.col("layout").isNull()).select(
        "payload_id", "received_at", "provider", "body")
