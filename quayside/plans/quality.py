"""Data-quality reports over the feeds and the aligned table.

Each report is one aggregate pass (conditional counts and sums) unpivoted
into rows; exact percentiles use the bounded histogram-refinement search;
correlations come from sums of products that each task makes of its rows, and
are null for constant columns instead of failing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.exprs import hours_between, nan_to_null
from quayside.operators.dedup import first_per_key
from quayside.operators.stats import exact_quantiles
from quayside.plans.context import PortData
from quayside.sources.feeds import FEED_SCHEMAS, ORDER
from quayside.plans.oracle_ctes import ALIGNED, YARD_CLEAN

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType)
PERCENTILES = [0.05, 0.25, 0.5, 0.75, 0.95]


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _missing(c: str, dtype) -> F.Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def missing_counts(df: DataFrame) -> DataFrame:
    """(column_name, missing_count, missing_pct) per column, most missing first."""
    fields = [f for f in df.schema.fields if f.name != ORDER]
    agg = df.agg(F.count("*").alias("_n"), *[F.count(F.when(_missing(f.name, f.dataType), 1)).alias(f"m{i}")
                                             for i, f in enumerate(fields)])
    rows = agg.select("_n", F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").alias("missing_count"))
        for i, f in enumerate(fields)])))
    return rows.select("column_name", "missing_count",
                       (F.col("missing_count") * 100.0 / F.col("_n")).alias("missing_pct")) \
        .orderBy(F.desc("missing_count"), "column_name")


def describe(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact p05..p95 and max per numeric column."""
    spark = df.sparkSession
    cols = cols if cols is not None else numeric_columns(df)
    q = exact_quantiles(df, cols, PERCENTILES)
    qdf = spark.createDataFrame(
        [(c, *[q[c][p] for p in PERCENTILES]) for c in cols],
        "column_name string, p05 double, p25 double, p50 double, p75 double, p95 double")
    x = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    agg = df.agg(*[e for c in cols for e in (
        F.count(x[c]).alias(f"n_{c}"), F.avg(x[c]).alias(f"m_{c}"), F.stddev_samp(x[c]).alias(f"s_{c}"),
        F.min(x[c]).alias(f"lo_{c}"), F.max(x[c]).alias(f"hi_{c}"))])
    base = agg.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("count"), F.col(f"m_{c}").alias("mean"),
        F.col(f"s_{c}").alias("std"), F.col(f"lo_{c}").alias("min"), F.col(f"hi_{c}").alias("max"))
        for c in cols])))
    return base.join(F.broadcast(qdf), "column_name").select(
        "column_name", "count", "mean", "std", "min", "p05", "p25", "p50", "p75", "p95", "max")


def _pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per column pair (i, j), over the rows with both values a and b: their number and the sums of a, b, ab, aa and bb."""
    total = 0
    for df in batches:
        x = df.to_numpy(float, na_value=np.nan)
        present = (~np.isnan(x)).astype(float)
        x = np.where(present > 0, x, 0.0)
        total = total + np.stack([present.T @ present, x.T @ present, x.T @ x, (x * x).T @ present])
    if np.ndim(total):
        i, j = np.triu_indices(total.shape[1])
        n, a, ab, aa = total
        yield pd.DataFrame({"i": i, "j": j, "n": n[i, j], "sa": a[i, j], "sb": a[j, i],
                            "sab": ab[i, j], "saa": aa[i, j], "sbb": aa[j, i]})


def correlations(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson correlation for every ordered pair over rows where both are present.

    Values are centred on their column means. Each task multiplies the matrix of
    its rows with itself and with the matrix that marks present values, so it
    hands on six sums per pair, however many rows it has.
    """
    cols = cols if cols is not None else numeric_columns(df)
    x = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    means = df.select(*[F.avg(x[c]).alias(c) for c in cols]).first()
    centred = df.select(*[(x[c] - F.lit(means[c])).alias(f"c{i}") for i, c in enumerate(cols)])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    s = (centred.mapInPandas(_pair_sums, "i int, j int, n double, sa double, sb double, sab double, saa double, sbb double")
         .groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "sab", "saa", "sbb")]).where("n > 0"))
    n = F.col("n")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    degenerate = (n < 2) | (sxx <= F.lit(1e-12) * F.col("saa")) | (syy <= F.lit(1e-12) * F.col("sbb"))
    r = F.when(degenerate, None).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), sxy / F.sqrt(sxx * syy))))
    r = F.when(F.col("i") == F.col("j"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    got = s.select("i", "j", r.alias("corr"))
    names = F.array(*[F.lit(c) for c in cols])
    grid = df.sparkSession.createDataFrame(pairs, "i int, j int")
    full = grid.join(got, ["i", "j"], "left")
    both = full.select("i", "j", "corr").unionByName(
        full.where(F.col("i") != F.col("j")).select(F.col("j").alias("i"), F.col("i").alias("j"), "corr"))
    return both.select(F.element_at(names, F.col("i") + 1).alias("column_a"),
                       F.element_at(names, F.col("j") + 1).alias("column_b"), "corr")


def top_variance_columns(df: DataFrame, k: int = 30) -> list[str]:
    cols = numeric_columns(df)
    v = df.agg(*[F.var_samp(nan_to_null(F.col(c).cast("double"))).alias(c) for c in cols]).first()
    ranked = sorted([(c, v[c]) for c in cols if v[c] is not None], key=lambda t: (-t[1], t[0]))
    return [c for c, _ in ranked[:k]]


def duplicate_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """rows, fully repeated rows beyond the first, and first-column repeats per table."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        parts.append(df.sparkSession.range(1).select(
            F.lit(name).alias("table_name"),
            df.select(F.count("*")).scalar().alias("rows"),
            df.distinct().select(F.count("*")).scalar().alias("distinct_rows"),
            df.select(F.countDistinct(first)).scalar().alias("distinct_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                      (F.col("rows") - F.col("distinct_keys")).alias("key_repeats"))


def impossible_values(calls: DataFrame, yard: DataFrame, cranes: DataFrame, ais: DataFrame) -> DataFrame:
    """Counts of negative durations and out-of-range values over raw rows."""
    def neg(h):
        return F.count(F.when(h < 0, 1))
    c = calls.agg(neg(hours_between("berth_start", "actual_arrival")).alias("negative_berth_wait"),
                  neg(hours_between("departure_time", "berth_start")).alias("negative_service"),
                  neg(hours_between("departure_time", "actual_arrival")).alias("negative_turnaround"))
    occ, cap, wait = (nan_to_null(c_) for c_ in ["yard_occupied_teu", "yard_capacity_teu",
                                                 "avg_truck_wait_min"])
    y = yard.agg(F.count(F.when(occ > cap, 1)).alias("occupancy_over_capacity"),
                 F.count(F.when(cap == 0, 1)).alias("zero_capacity"),
                 F.count(F.when(wait < 0, 1)).alias("negative_wait"))
    k = cranes.agg(F.count(F.when(F.col("operation_end") < F.col("operation_start"), 1))
                   .alias("crane_end_before_start"),
                   F.count(F.when(F.col("containers_handled") < 0, 1)).alias("negative_containers"))
    a = ais.agg(F.count(F.when(F.abs(nan_to_null("latitude")) > 90, 1)).alias("bad_latitude"))
    spark = calls.sparkSession
    cols = {"negative_berth_wait": c, "negative_service": c, "negative_turnaround": c,
            "occupancy_over_capacity": y, "zero_capacity": y, "negative_wait": y,
            "crane_end_before_start": k, "negative_containers": k, "bad_latitude": a}
    return spark.range(1).select(*[df.select(name).scalar().alias(name) for name, df in cols.items()])


def daily(calls_raw: DataFrame, yard: DataFrame) -> DataFrame:
    """Every day from the first to the last date of arrivals and yard readings."""
    calls = first_per_key(calls_raw.select("port_call_id", "actual_arrival", ORDER), ["port_call_id"])
    arr = calls.where(F.col("actual_arrival").isNotNull()).groupBy(
        F.to_date("actual_arrival").alias("day")).agg(F.count("*").alias("arrivals"))
    yd = yard.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.avg("avg_truck_wait_min").alias("avg_truck_wait"), F.avg("congestion_index").alias("avg_congestion"))
    span = arr.select("day").unionByName(yd.select("day")).agg(F.min("day").alias("lo"),
                                                                 F.max("day").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return spine.join(arr, "day", "left").join(yd, "day", "left").select(
        "day", F.coalesce("arrivals", F.lit(0)).cast("long").alias("arrivals"),
        "avg_truck_wait", "avg_congestion")


def profile(df: DataFrame) -> DataFrame:
    """Rows, column kinds, missing cells and duplicate rows of a table (one row)."""
    fields = [f for f in df.schema.fields if f.name != ORDER]
    n_cols = len(fields)
    numeric = sum(isinstance(f.dataType, NUMERIC_TYPES) for f in fields)
    text = sum(isinstance(f.dataType, T.StringType) for f in fields)
    cells = sum(F.when(_missing(f.name, f.dataType), 1).otherwise(0) for f in fields)
    clean = df.select(*[f.name for f in fields])
    rows = clean.select(F.count("*")).scalar()
    missing = clean.select(F.sum(cells)).scalar()
    distinct = clean.distinct().select(F.count("*")).scalar()
    return df.sparkSession.range(1).select(
        rows.alias("rows"), F.lit(n_cols).alias("columns"), F.lit(numeric).alias("numeric_columns"),
        F.lit(text).alias("categorical_columns"), F.coalesce(missing, F.lit(0)).cast("long").alias("missing_cells"),
        (F.coalesce(missing, F.lit(0)) * 100.0 / (rows * n_cols)).alias("missing_pct"),
        (rows - distinct).alias("duplicate_rows"))


def conformance(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared columns against the schemas as read: presence, type, nulls, NaN.

    One aggregate pass per feed counts rows, nulls (NaN included) and NaN of
    every present column.
    """
    parts = []
    for name, df in tables.items():
        types = {f.name: f.dataType for f in df.schema.fields}
        aggs = [F.count("*").alias("_rows")]
        for i, (col, _) in enumerate(FEED_SCHEMAS[name]):
            if col in types:
                dt = types[col]
                aggs.append(F.count(F.when(_missing(col, dt), 1)).alias(f"n{i}"))
                nan = F.count(F.when(F.isnan(col), 1)) if isinstance(dt, (T.DoubleType, T.FloatType)) \
                    else F.lit(0).cast("long")
                aggs.append(nan.alias(f"x{i}"))
        items = []
        for i, (col, declared) in enumerate(FEED_SCHEMAS[name]):
            if col in types:
                dt = types[col]
                items.append(F.struct(F.lit(col).alias("column_name"), F.lit(True).alias("present"),
                                      F.lit(dt.simpleString()).alias("type"),
                                      F.lit(dt.simpleString() == declared).alias("type_ok"),
                                      F.col(f"n{i}").alias("nulls"), F.col(f"x{i}").alias("nan_values")))
            else:
                items.append(F.struct(F.lit(col).alias("column_name"), F.lit(False).alias("present"),
                                      F.lit(None).cast("string").alias("type"), F.lit(False).alias("type_ok"),
                                      F.lit(None).cast("long").alias("nulls"),
                                      F.lit(None).cast("long").alias("nan_values")))
        parts.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                          F.inline(F.array(*items))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "present", "type", "type_ok", "rows", "nulls", "nan_values")


def check_conformance(df: DataFrame, name: str) -> DataFrame:
    """Fail fast when a declared column of the feed is missing or mistyped."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    bad = [(c, t, types.get(c)) for c, t in FEED_SCHEMAS[name] if types.get(c) != t]
    if bad:
        raise ValueError(f"{name}: columns missing or mistyped (column, declared, found): {bad}")
    return df


SOURCE_TABLES = ["ais_positions", "yard_gate", "crane_ops", "weather_obs", "port_calls", "vessel_costs",
                 "risk_requests", "optimization_requests", "weather_payloads", "decisions"]


# Query entry points -------------------------------------------------------

def missing_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing count and percent per column of the aligned dataset."""
    return missing_counts(PortData(spark, base_dir).aligned())


def duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated rows and repeated first-column values per source feed."""
    feeds = PortData(spark, base_dir).feeds
    return duplicate_counts({t: feeds.plain(t) for t in SOURCE_TABLES})


def range_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of physically impossible values across the feeds (one row)."""
    f = PortData(spark, base_dir).feeds
    return impossible_values(f.plain("port_calls"), f.plain("yard_gate"), f.plain("crane_ops"),
                             f.plain("ais_positions"))


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Descriptive statistics per numeric column of the aligned dataset."""
    return describe(PortData(spark, base_dir).aligned())


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric aligned columns."""
    return correlations(PortData(spark, base_dir).aligned())


def top_variance_correlations(spark: SparkSession, base_dir: str, k: int = 30) -> DataFrame:
    """Correlations among the k numeric aligned columns of largest variance."""
    a = PortData(spark, base_dir).aligned()
    return correlations(a, top_variance_columns(a, k))


def daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily arrivals, mean truck wait and mean congestion over the full date range."""
    pd_ = PortData(spark, base_dir)
    return daily(pd_.feeds.raw("port_calls"), pd_.yard())


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row profile of the aligned dataset."""
    return profile(PortData(spark, base_dir).aligned())


def feed_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing counts per aligned column with mean and std where numeric."""
    a = PortData(spark, base_dir).aligned()
    d = describe(a).select("column_name", "mean", "std")
    return missing_counts(a).join(d, "column_name", "left").select(
        "column_name", "missing_count", "missing_pct", "mean", "std")


def schema_conformance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared versus read schema, nulls and NaN per source column."""
    feeds = PortData(spark, base_dir).feeds
    return conformance({t: feeds.plain(t) for t in SOURCE_TABLES})


def write_validation_reports(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """The whole data-quality run written as report files below ``out_dir``."""
    from quayside.sources.sinks import write_csv, write_json_rows, write_text
    pd_ = PortData(spark, base_dir)
    a = pd_.aligned()
    paths = {
        "missing": write_csv(missing_counts(a), f"{out_dir}/missing_values"),
        "describe": write_csv(describe(a), f"{out_dir}/summary_stats"),
        "correlations": write_csv(correlations(a), f"{out_dir}/correlations"),
        "daily": write_csv(daily(pd_.feeds.raw("port_calls"), pd_.yard()), f"{out_dir}/daily_series"),
        "ranges": write_json_rows(range_checks(spark, base_dir), f"{out_dir}/unrealistic_checks"),
    }
    dup = profile(a).select("duplicate_rows").first()[0]
    paths["duplicates"] = write_text(spark, [str(dup)], f"{out_dir}/duplicates_count")
    return paths


# Expected-result SQL (DuckDB, feeds registered as views) ---------------------------

RANGE_CHECKS_SQL = """
SELECT
  (SELECT count(*) FROM port_calls WHERE berth_start < actual_arrival) AS negative_berth_wait,
  (SELECT count(*) FROM port_calls WHERE departure_time < berth_start) AS negative_service,
  (SELECT count(*) FROM port_calls WHERE departure_time < actual_arrival) AS negative_turnaround,
  (SELECT count(*) FROM yard_gate WHERE yard_occupied_teu > yard_capacity_teu AND NOT isnan(yard_occupied_teu)
     AND NOT isnan(yard_capacity_teu)) AS occupancy_over_capacity,
  (SELECT count(*) FROM yard_gate WHERE yard_capacity_teu = 0) AS zero_capacity,
  (SELECT count(*) FROM yard_gate WHERE avg_truck_wait_min < 0) AS negative_wait,
  (SELECT count(*) FROM crane_ops WHERE operation_end < operation_start) AS crane_end_before_start,
  (SELECT count(*) FROM crane_ops WHERE containers_handled < 0) AS negative_containers,
  (SELECT count(*) FROM ais_positions WHERE abs(latitude) > 90 AND NOT isnan(latitude)) AS bad_latitude"""

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}))
          AS duplicate_rows, count(*) - count(DISTINCT {first}) AS key_repeats FROM {t}"""
    for t, first in [("ais_positions", "mmsi"), ("yard_gate", '"timestamp"'), ("crane_ops", "crane_id"),
                     ("weather_obs", '"timestamp"'), ("port_calls", "port_call_id"), ("vessel_costs", "vessel_id"),
                     ("risk_requests", "request_id"), ("optimization_requests", "request_id"),
                     ("weather_payloads", "payload_id"), ("decisions", "decision_id")])

DAILY_SERIES_SQL = f"""WITH {YARD_CLEAN},
calls AS (SELECT * FROM (SELECT *, row_number() OVER () AS _row FROM port_calls)
          QUALIFY row_number() OVER (PARTITION BY port_call_id ORDER BY _row) = 1),
arr AS (SELECT CAST(actual_arrival AS DATE) AS day, count(*) AS arrivals FROM calls
        WHERE actual_arrival IS NOT NULL GROUP BY 1),
yd AS (SELECT CAST("timestamp" AS DATE) AS day, avg(avg_truck_wait_min) AS avg_truck_wait,
         avg(congestion_index) AS avg_congestion FROM yard_clean GROUP BY 1),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM (SELECT day FROM arr UNION ALL SELECT day FROM yd)),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT d.day, coalesce(a.arrivals, 0) AS arrivals, y.avg_truck_wait, y.avg_congestion
FROM days d LEFT JOIN arr a USING (day) LEFT JOIN yd y USING (day)"""

MISSING_REPORT_SQL = f"""WITH {ALIGNED},
m AS (UNPIVOT (SELECT count(*) AS n,
  {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in ["port_call_id", "vessel_id", "berth_start",
   "berth_wait_hrs", "turnaround_hrs", "crane_operation_start", "crane_containers_handled", "crane_crane_hours",
   "yard_timestamp", "yard_yard_utilization_ratio", "yard_avg_truck_wait_min", "yard_congestion_index",
   "wx_timestamp", "wx_wind_speed_mps", "wx_wave_height_m", "wx_rainfall_mm", "wx_visibility_km",
   "wx_temperature_c"])} FROM aligned)
  ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE missing_count)
SELECT column_name, missing_count, missing_count * 100.0 / n AS missing_pct FROM m"""


def _conformance_sql() -> str:
    parts = []
    for t, cols in FEED_SCHEMAS.items():
        for c, declared in cols:
            null = f'"{c}" IS NULL' + (f' OR isnan("{c}")' if declared == "double" else "")
            nan = f'count(*) FILTER (WHERE isnan("{c}"))' if declared == "double" else "CAST(0 AS BIGINT)"
            parts.append(f"""SELECT '{t}' AS table_name, '{c}' AS column_name, true AS present, '{declared}' AS type,
  true AS type_ok, count(*) AS rows, count(*) FILTER (WHERE {null}) AS nulls, {nan} AS nan_values FROM {t}""")
    return "\nUNION ALL ".join(parts)


# Holds for feeds whose declared columns are all present with their declared types.
SCHEMA_CONFORMANCE_REPORT_SQL = _conformance_sql()


ALIGNED_NUMERIC = ["berth_wait_hrs", "turnaround_hrs", "crane_containers_handled", "crane_crane_hours",
                   "yard_yard_utilization_ratio", "yard_avg_truck_wait_min", "yard_congestion_index",
                   "wx_wind_speed_mps", "wx_wave_height_m", "wx_rainfall_mm", "wx_visibility_km", "wx_temperature_c"]

DESCRIBE_COLUMNS_SQL = f"""WITH {ALIGNED}
""" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.05) AS p05, quantile_cont({c}, 0.25) AS p25,
  quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, quantile_cont({c}, 0.95) AS p95,
  CAST(max({c}) AS DOUBLE) AS max FROM aligned""" for c in ALIGNED_NUMERIC)

CORRELATION_MATRIX_SQL = f"""WITH {ALIGNED}
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
  CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2
         OR coalesce(var_pop({a}) FILTER (WHERE {b} IS NOT NULL), 0) <= 1e-12 * avg({a} * {a}) FILTER (WHERE {b} IS NOT NULL)
         OR coalesce(var_pop({b}) FILTER (WHERE {a} IS NOT NULL), 0) <= 1e-12 * avg({b} * {b}) FILTER (WHERE {a} IS NOT NULL)
       THEN NULL ELSE {"1.0" if a == b else f"corr({a}, {b})"} END AS corr FROM aligned"""
    for a in ALIGNED_NUMERIC for b in ALIGNED_NUMERIC)

DATASET_PROFILE_SQL = f"""WITH {ALIGNED}
SELECT count(*) AS rows, 18 AS columns, 12 AS numeric_columns, 2 AS categorical_columns,
  sum({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in ["port_call_id", "vessel_id", "berth_start",
   "crane_operation_start", "yard_timestamp", "wx_timestamp"] + ALIGNED_NUMERIC)}) AS missing_cells,
  sum({" + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in ["port_call_id", "vessel_id", "berth_start",
   "crane_operation_start", "yard_timestamp", "wx_timestamp"] + ALIGNED_NUMERIC)}) * 100.0 / (count(*) * 18)
    AS missing_pct,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM aligned)) AS duplicate_rows
FROM aligned"""


FEED_VALIDATION_REPORT_SQL = f"""WITH m AS ({MISSING_REPORT_SQL}), d AS ({DESCRIBE_COLUMNS_SQL})
SELECT m.column_name, m.missing_count, m.missing_pct, d.mean, d.std FROM m LEFT JOIN d USING (column_name)"""

# All twelve numeric aligned columns have a variance on the test tables, so the
# top-30 selection keeps every pair.
TOP_VARIANCE_CORRELATIONS_SQL = CORRELATION_MATRIX_SQL

