"""Declared schemas of the source feeds and an order-preserving reader.

Every feed is read with a hidden ``_order`` column (file path, row index) so
that "first in table order" rules stay exact after shuffles, without a global
sort: keep-first becomes ``min_by(..., _order)`` inside a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = "_order"

# Declared column types of each source feed, as published for the feeds.
FEED_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "ais_positions": [
        ("mmsi", "bigint"), ("timestamp", "timestamp"), ("latitude", "double"),
        ("longitude", "double"), ("speed_knots", "double"), ("heading", "double"),
        ("eta_hours", "double"),
    ],
    "yard_gate": [
        ("timestamp", "timestamp"), ("yard_capacity_teu", "double"),
        ("yard_occupied_teu", "double"), ("gate_in_trucks", "double"),
        ("gate_out_trucks", "double"), ("avg_truck_wait_min", "double"),
    ],
    "crane_ops": [
        ("crane_id", "string"), ("berth_id", "string"), ("operation_start", "timestamp"),
        ("operation_end", "timestamp"), ("containers_handled", "bigint"),
        ("crane_hours", "double"),
    ],
    "weather_obs": [
        ("timestamp", "timestamp"), ("wind_speed_mps", "double"), ("wave_height_m", "double"),
        ("rainfall_mm", "double"), ("visibility_km", "double"), ("temperature_c", "double"),
    ],
    "port_calls": [
        ("port_call_id", "string"), ("vessel_id", "string"), ("vessel_type", "string"),
        ("scheduled_arrival", "timestamp"), ("actual_arrival", "timestamp"),
        ("berth_start", "timestamp"), ("departure_time", "timestamp"), ("berth_id", "string"),
        ("gross_tonnage", "double"), ("length_overall_m", "double"),
    ],
    "vessel_costs": [
        ("vessel_id", "string"), ("idle_hours", "double"), ("fuel_cost_per_hour_usd", "double"),
        ("co2_emission_kg_per_hour", "double"), ("total_delay_cost_usd", "double"),
    ],
    "risk_requests": [
        ("request_id", "string"), ("received_at", "timestamp"),
        ("yard_utilization_ratio", "double"), ("avg_truck_wait_min", "double"),
        ("wind_speed", "double"), ("rainfall", "double"), ("wave_height", "double"),
        ("temperature", "double"), ("visibility", "double"), ("hour_of_day", "int"),
        ("day_of_week", "int"), ("month", "int"), ("is_weekend", "boolean"),
        ("available_cranes", "int"), ("berth_utilization", "double"),
    ],
    "optimization_requests": [
        ("request_id", "string"), ("received_at", "timestamp"), ("time_window_hours", "int"),
        ("current_yard_utilization", "double"), ("available_cranes", "int"),
        ("current_delay_risk", "double"), ("avg_truck_wait_min", "double"),
        ("max_available_cranes", "int"), ("min_cranes_per_window", "int"),
        ("safe_yard_utilization", "double"), ("max_yard_utilization", "double"),
    ],
    "weather_payloads": [
        ("payload_id", "string"), ("received_at", "timestamp"), ("provider", "string"),
        ("body", "string"),
    ],
    "decisions": [
        ("decision_id", "bigint"), ("decision_timestamp", "timestamp"),
        ("window_start", "timestamp"), ("decision_type", "string"),
        ("actual_cranes_allocated", "int"), ("actual_yard_util_target", "double"),
        ("decision_maker", "string"), ("approval_status", "string"),
        ("actual_delay_risk", "double"), ("actual_yard_util", "double"),
        ("outcome_notes", "string"),
    ],
}


def feed_path(base_dir: str, name: str) -> str:
    """Location of a feed below a base folder (one parquet file or folder per feed)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, path: str, with_order: bool = True) -> DataFrame:
    """Read one parquet feed; add ``_order`` = (file path, row index) when asked."""
    df = spark.read.parquet(path)
    if with_order:
        df = df.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                     F.col("_metadata.row_index").alias("row")).alias(ORDER))
    return df


def ddl(name: str) -> str:
    """DDL schema string of a declared feed, for streaming readers."""
    return ", ".join(f"`{c}` {t}" for c, t in FEED_SCHEMAS[name])


class Feeds:
    """Reads the raw feeds below one base folder, once per session object."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return feed_path(self.base_dir, name)

    def raw(self, name: str) -> DataFrame:
        """The feed as stored plus ``_order``."""
        if name not in self._cache:
            self._cache[name] = read_feed(self.spark, self.path(name))
        return self._cache[name]

    def plain(self, name: str) -> DataFrame:
        """The feed as stored, without the order column."""
        return self.raw(name).drop(ORDER)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a
    one-file glob (file streams need a folder or a pattern)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_feed_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """A feed as a stream with its declared schema and ``_order`` (file, row index)."""
    reader = spark.readStream.schema(ddl(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(stream_path(spark, path))
    return df.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                   F.col("_metadata.row_index").alias("row")).alias(ORDER))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_feed_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A CSV feed with a header, read with its declared schema; a missing
    path gives an empty table of that schema instead of an error."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], ddl(name))
    return spark.read.schema(ddl(name)).option("header", True).option("enforceSchema", False).csv(path)


def load_table(spark: SparkSession, base: str, name: str | None = None) -> DataFrame:
    """``base``.parquet when it exists, else ``base``.csv (declared schema when
    ``name`` names a feed, inferred otherwise)."""
    if path_exists(spark, f"{base}.parquet"):
        return spark.read.parquet(f"{base}.parquet")
    if name in FEED_SCHEMAS:
        return read_feed_csv(spark, f"{base}.csv", name)
    return spark.read.option("header", True).option("inferSchema", True).csv(f"{base}.csv")
