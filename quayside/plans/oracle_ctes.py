"""Shared DuckDB SQL fragments that state the cleaning rules of the feeds.

The query modules compose these with their own final SELECT into expected-result
SQL that tests run against the same parquet tables (registered as views
under the feed names) and compare with the Spark results. Table order is
read as ``row_number() OVER ()`` of the scan.
"""

# Yard readings: first row per timestamp in table order, NaN as null,
# utilisation ratio read like a float division, wait z-score.
YARD_CLEAN = """
yard_raw AS (SELECT *, row_number() OVER () AS _row FROM yard_gate),
yard_first AS (SELECT * FROM yard_raw QUALIFY row_number() OVER (PARTITION BY "timestamp" ORDER BY _row) = 1),
yard_n AS (
  SELECT "timestamp", _row,
    CASE WHEN isnan(yard_capacity_teu) THEN NULL ELSE yard_capacity_teu END AS cap,
    CASE WHEN isnan(yard_occupied_teu) THEN NULL ELSE yard_occupied_teu END AS occ,
    CASE WHEN isnan(gate_in_trucks) THEN NULL ELSE gate_in_trucks END AS gin,
    CASE WHEN isnan(gate_out_trucks) THEN NULL ELSE gate_out_trucks END AS gout,
    CASE WHEN isnan(avg_truck_wait_min) THEN NULL ELSE avg_truck_wait_min END AS w
  FROM yard_first),
yard_clean AS (
  SELECT "timestamp", _row, cap AS yard_capacity_teu, occ AS yard_occupied_teu, gin AS gate_in_trucks,
    gout AS gate_out_trucks, w AS avg_truck_wait_min,
    CASE WHEN occ IS NULL OR cap IS NULL THEN NULL
         WHEN cap <> 0 THEN least(greatest(occ / cap, 0.0), 1.0)
         WHEN occ > 0 THEN 1.0 WHEN occ < 0 THEN 0.0 ELSE NULL END AS yard_utilization_ratio,
    CAST(NULL AS DOUBLE) AS gate_utilization,
    (w - avg(w) OVER ()) / CASE WHEN coalesce(stddev_pop(w) OVER (), 0) = 0 THEN 1
                                ELSE stddev_pop(w) OVER () END AS congestion_index
  FROM yard_n)"""

# Heuristic risk of yard readings with both inputs.
YARD_SCORED = """
yard_scored AS (
  SELECT "timestamp", yard_utilization_ratio AS u, avg_truck_wait_min AS w,
    0.6 * yard_utilization_ratio + 0.4 * least(avg_truck_wait_min / 100.0, 1.0) AS risk_score
  FROM yard_clean WHERE yard_utilization_ratio IS NOT NULL AND avg_truck_wait_min IS NOT NULL),
yard_risk AS (
  SELECT *, CASE WHEN risk_score < 0.4 THEN 0 WHEN risk_score < 0.7 THEN 1 ELSE 2 END AS risk,
    epoch_us("timestamp") AS us FROM yard_scored)"""

# Weather readings: NaN as null, capped at mean +/- 4 population sd of all rows, first per timestamp.
WEATHER_CLEAN = """
wx_raw AS (
  SELECT "timestamp", row_number() OVER () AS _row,
    CASE WHEN isnan(wind_speed_mps) THEN NULL ELSE wind_speed_mps END AS wind_speed_mps,
    CASE WHEN isnan(wave_height_m) THEN NULL ELSE wave_height_m END AS wave_height_m,
    CASE WHEN isnan(rainfall_mm) THEN NULL ELSE rainfall_mm END AS rainfall_mm,
    CASE WHEN isnan(visibility_km) THEN NULL ELSE visibility_km END AS visibility_km,
    CASE WHEN isnan(temperature_c) THEN NULL ELSE temperature_c END AS temperature_c
  FROM weather_obs),
wx_stats AS (
  SELECT avg(wind_speed_mps) m1, stddev_pop(wind_speed_mps) s1, avg(wave_height_m) m2, stddev_pop(wave_height_m) s2,
         avg(rainfall_mm) m3, stddev_pop(rainfall_mm) s3, avg(visibility_km) m4, stddev_pop(visibility_km) s4,
         avg(temperature_c) m5, stddev_pop(temperature_c) s5 FROM wx_raw),
wx_capped AS (
  SELECT "timestamp", _row,
    CASE WHEN coalesce(s1, 0) = 0 OR wind_speed_mps IS NULL THEN wind_speed_mps
         ELSE greatest(least(wind_speed_mps, m1 + 4 * s1), m1 - 4 * s1) END AS wind_speed_mps,
    CASE WHEN coalesce(s2, 0) = 0 OR wave_height_m IS NULL THEN wave_height_m
         ELSE greatest(least(wave_height_m, m2 + 4 * s2), m2 - 4 * s2) END AS wave_height_m,
    CASE WHEN coalesce(s3, 0) = 0 OR rainfall_mm IS NULL THEN rainfall_mm
         ELSE greatest(least(rainfall_mm, m3 + 4 * s3), m3 - 4 * s3) END AS rainfall_mm,
    CASE WHEN coalesce(s4, 0) = 0 OR visibility_km IS NULL THEN visibility_km
         ELSE greatest(least(visibility_km, m4 + 4 * s4), m4 - 4 * s4) END AS visibility_km,
    CASE WHEN coalesce(s5, 0) = 0 OR temperature_c IS NULL THEN temperature_c
         ELSE greatest(least(temperature_c, m5 + 4 * s5), m5 - 4 * s5) END AS temperature_c
  FROM wx_raw, wx_stats),
wx_clean AS (SELECT * FROM wx_capped QUALIFY row_number() OVER (PARTITION BY "timestamp" ORDER BY _row) = 1)"""

# Optimisation requests: first row per id, validation in rule order, effective settings.
OPT_REQUESTS = """
opt_first AS (
  SELECT * FROM (SELECT *, row_number() OVER () AS _row FROM optimization_requests)
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY _row) = 1),
opt_valid AS (
  SELECT *,
    CASE
      WHEN coalesce(time_window_hours, 24) < 1 OR coalesce(time_window_hours, 24) > 168 THEN 'time_window_hours'
      WHEN current_yard_utilization IS NULL OR current_yard_utilization < 0 OR current_yard_utilization > 1
        THEN 'current_yard_utilization'
      WHEN available_cranes IS NULL OR available_cranes < 1 THEN 'available_cranes'
      WHEN current_delay_risk < 0 THEN 'current_delay_risk'
      WHEN avg_truck_wait_min < 0 THEN 'avg_truck_wait_min'
      WHEN max_available_cranes < 1 THEN 'max_available_cranes'
      WHEN min_cranes_per_window < 1 THEN 'min_cranes_per_window'
      WHEN safe_yard_utilization < 0 OR safe_yard_utilization > 1 THEN 'safe_yard_utilization'
      WHEN max_yard_utilization < 0 OR max_yard_utilization > 1 THEN 'max_yard_utilization'
    END AS reject_reason,
    CAST(coalesce(time_window_hours, 24) AS INTEGER) AS twh,
    CAST(coalesce(max_available_cranes, available_cranes) AS INTEGER) AS max_cranes,
    CAST(coalesce(min_cranes_per_window, 2) AS INTEGER) AS min_cranes,
    coalesce(safe_yard_utilization, 0.80) AS safe_util,
    coalesce(max_yard_utilization, 0.95) AS max_util,
    coalesce(current_delay_risk, 0.0) AS risk,
    coalesce(avg_truck_wait_min, 0.0) AS wait
  FROM opt_first)"""

# Port calls: trimmed text, hours, caps over all rows, first per call id, medians of survivors.
CALLS_CLEAN = """
calls_raw AS (
  SELECT trim(port_call_id) AS port_call_id, trim(vessel_id) AS vessel_id, trim(vessel_type) AS vessel_type,
    trim(berth_id) AS berth_id, scheduled_arrival, actual_arrival, berth_start, departure_time,
    CASE WHEN isnan(gross_tonnage) THEN NULL ELSE gross_tonnage END AS gross_tonnage,
    CASE WHEN isnan(length_overall_m) THEN NULL ELSE length_overall_m END AS length_overall_m,
    (epoch_us(berth_start) - epoch_us(actual_arrival)) / 3.6e9 AS bw,
    (epoch_us(departure_time) - epoch_us(berth_start)) / 3.6e9 AS sv,
    (epoch_us(departure_time) - epoch_us(actual_arrival)) / 3.6e9 AS ta,
    row_number() OVER () AS _row
  FROM port_calls),
calls_st AS (SELECT avg(bw) m1, stddev_pop(bw) s1, avg(sv) m2, stddev_pop(sv) s2, avg(ta) m3, stddev_pop(ta) s3
             FROM calls_raw),
calls_cap AS (
  SELECT *,
    CASE WHEN coalesce(s1, 0) = 0 OR bw IS NULL THEN bw ELSE greatest(least(bw, m1 + 4 * s1), m1 - 4 * s1) END
      AS berth_wait_hrs,
    CASE WHEN coalesce(s2, 0) = 0 OR sv IS NULL THEN sv ELSE greatest(least(sv, m2 + 4 * s2), m2 - 4 * s2) END
      AS service_hrs,
    CASE WHEN coalesce(s3, 0) = 0 OR ta IS NULL THEN ta ELSE greatest(least(ta, m3 + 4 * s3), m3 - 4 * s3) END
      AS turnaround_hrs
  FROM calls_raw, calls_st),
calls_first AS (SELECT * FROM calls_cap QUALIFY row_number() OVER (PARTITION BY port_call_id ORDER BY _row) = 1),
calls_med AS (SELECT median(berth_wait_hrs) mb, median(service_hrs) ms, median(turnaround_hrs) mt,
                     median(gross_tonnage) mg, median(length_overall_m) ml FROM calls_first),
calls_clean AS (
  SELECT port_call_id, vessel_id, coalesce(vessel_type, 'unknown') AS vessel_type,
    coalesce(berth_id, 'unknown') AS berth_id, scheduled_arrival, actual_arrival, berth_start, departure_time,
    coalesce(berth_wait_hrs, mb) AS berth_wait_hrs, coalesce(service_hrs, ms) AS service_hrs,
    coalesce(turnaround_hrs, mt) AS turnaround_hrs, coalesce(gross_tonnage, mg) AS gross_tonnage,
    coalesce(length_overall_m, ml) AS length_overall_m,
    CAST(berth_wait_hrs IS NULL AS INTEGER) AS berth_wait_hrs_was_missing,
    CAST(service_hrs IS NULL AS INTEGER) AS service_hrs_was_missing,
    CAST(turnaround_hrs IS NULL AS INTEGER) AS turnaround_hrs_was_missing,
    CAST(gross_tonnage IS NULL AS INTEGER) AS gross_tonnage_was_missing,
    CAST(length_overall_m IS NULL AS INTEGER) AS length_overall_m_was_missing,
    CAST(vessel_type IS NULL AS INTEGER) AS vessel_type_was_missing,
    CAST(berth_id IS NULL AS INTEGER) AS berth_id_was_missing, _row
  FROM calls_first, calls_med)"""

# Crane spells: normalised, exact repeats once (earliest row kept), first per start time.
CRANES_BY_START = """
crane_norm AS (
  SELECT upper(trim(crane_id)) AS crane_id, upper(trim(berth_id)) AS berth_id, operation_start, operation_end,
    containers_handled, CASE WHEN isnan(crane_hours) THEN NULL ELSE crane_hours END AS crane_hours,
    row_number() OVER () AS _row FROM crane_ops),
crane_distinct AS (
  SELECT crane_id, berth_id, operation_start, operation_end, containers_handled, crane_hours, min(_row) AS _row
  FROM crane_norm GROUP BY ALL),
crane_by_start AS (
  SELECT * FROM crane_distinct QUALIFY row_number() OVER (PARTITION BY operation_start ORDER BY _row) = 1)"""

# Aligned calls: nearest crane spell (2 h), yard reading (2 h), weather reading (3 h); ties to the earlier.
ALIGNED = f"""{YARD_CLEAN},{WEATHER_CLEAN},{CALLS_CLEAN},{CRANES_BY_START},
m_crane AS (
  SELECT c.port_call_id, k.operation_start, k.containers_handled, k.crane_hours
  FROM calls_clean c JOIN crane_by_start k
    ON abs(epoch_us(k.operation_start) - epoch_us(c.berth_start)) <= 7200000000
  QUALIFY row_number() OVER (PARTITION BY c.port_call_id
    ORDER BY abs(epoch_us(k.operation_start) - epoch_us(c.berth_start)), k.operation_start) = 1),
m_yard AS (
  SELECT c.port_call_id, y."timestamp", y.yard_utilization_ratio, y.avg_truck_wait_min, y.congestion_index
  FROM calls_clean c JOIN yard_clean y ON abs(epoch_us(y."timestamp") - epoch_us(c.berth_start)) <= 7200000000
  QUALIFY row_number() OVER (PARTITION BY c.port_call_id
    ORDER BY abs(epoch_us(y."timestamp") - epoch_us(c.berth_start)), y."timestamp") = 1),
m_wx AS (
  SELECT c.port_call_id, x."timestamp", x.wind_speed_mps, x.wave_height_m, x.rainfall_mm, x.visibility_km,
    x.temperature_c
  FROM calls_clean c JOIN wx_clean x ON abs(epoch_us(x."timestamp") - epoch_us(c.berth_start)) <= 10800000000
  QUALIFY row_number() OVER (PARTITION BY c.port_call_id
    ORDER BY abs(epoch_us(x."timestamp") - epoch_us(c.berth_start)), x."timestamp") = 1),
aligned AS (
  SELECT c.port_call_id, c.vessel_id, c.berth_start, c.berth_wait_hrs, c.turnaround_hrs,
    k.operation_start AS crane_operation_start, k.containers_handled AS crane_containers_handled,
    k.crane_hours AS crane_crane_hours, y."timestamp" AS yard_timestamp,
    y.yard_utilization_ratio AS yard_yard_utilization_ratio, y.avg_truck_wait_min AS yard_avg_truck_wait_min,
    y.congestion_index AS yard_congestion_index, x."timestamp" AS wx_timestamp,
    x.wind_speed_mps AS wx_wind_speed_mps, x.wave_height_m AS wx_wave_height_m, x.rainfall_mm AS wx_rainfall_mm,
    x.visibility_km AS wx_visibility_km, x.temperature_c AS wx_temperature_c
  FROM calls_clean c LEFT JOIN m_crane k USING (port_call_id) LEFT JOIN m_yard y USING (port_call_id)
  LEFT JOIN m_wx x USING (port_call_id))"""


def hourly_interpolation(source: str, time_col: str, value_col: str, name: str) -> str:
    """CTEs ``{name}_spine``: hour index h, raw_mean and interp (gaps of up to 6 h filled
    linearly, the last value held up to 6 h, leading gaps null)."""
    return f"""
{name}_rows AS (SELECT CAST(floor(epoch_us({time_col}) / 3600e6) AS BIGINT) AS h, {value_col} AS v
                FROM {source} WHERE {time_col} IS NOT NULL),
{name}_grid AS (SELECT unnest(generate_series(min(h), max(h))) AS h FROM {name}_rows),
{name}_mean AS (SELECT h, avg(v) AS raw_mean FROM {name}_rows WHERE v IS NOT NULL GROUP BY h),
{name}_s AS (
  SELECT g.h, m.raw_mean,
    last_value(CASE WHEN m.raw_mean IS NOT NULL THEN g.h END IGNORE NULLS) OVER (ORDER BY g.h
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ph,
    last_value(m.raw_mean IGNORE NULLS) OVER (ORDER BY g.h ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    first_value(CASE WHEN m.raw_mean IS NOT NULL THEN g.h END IGNORE NULLS) OVER (ORDER BY g.h
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nh,
    first_value(m.raw_mean IGNORE NULLS) OVER (ORDER BY g.h ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
      AS nv
  FROM {name}_grid g LEFT JOIN {name}_mean m USING (h)),
{name}_spine AS (
  SELECT h, raw_mean,
    CASE WHEN raw_mean IS NOT NULL THEN raw_mean
         WHEN ph IS NULL OR h - ph > 6 THEN NULL
         WHEN nh IS NULL THEN pv
         ELSE pv + (nv - pv) * (h - ph) / (nh - ph) END AS interp
  FROM {name}_s)"""

# Model feature table: aligned calls with a 24 h label, date parts, trailing 24/48/72 h
# statistics over berth_start (peers inside), previous-row lags and the time-quantile split.
FEATURES = f"""{ALIGNED},
{hourly_interpolation("aligned", "berth_start", "berth_wait_hrs", "fbw")},
f_last AS (SELECT max(h) AS lh FROM fbw_spine),
f_rows AS (
  SELECT a.*, epoch_us(a.berth_start) AS us, s.interp - a.berth_wait_hrs AS d24
  FROM aligned a, f_last
  LEFT JOIN fbw_spine s ON s.h = least(CAST(floor((2 * epoch_us(a.berth_start) + 3600000000 - 1) / 7200000000)
                                            AS BIGINT), f_last.lh) + 24
  WHERE a.berth_start IS NOT NULL),
f_lab AS (SELECT * EXCLUDE (d24), CASE WHEN d24 <= 0.5 THEN 0 WHEN d24 <= 2 THEN 1 ELSE 2 END AS delay_risk_24h
          FROM f_rows WHERE d24 IS NOT NULL),
f_q AS (SELECT quantile_cont(us, 0.70) AS q70, quantile_cont(us, 0.85) AS q85 FROM f_lab),
features AS (
  SELECT port_call_id, berth_start, berth_wait_hrs, turnaround_hrs, crane_operation_start, crane_containers_handled,
    crane_crane_hours, yard_timestamp, yard_yard_utilization_ratio, yard_avg_truck_wait_min, yard_congestion_index,
    wx_timestamp, wx_wind_speed_mps, wx_wave_height_m, wx_rainfall_mm, wx_visibility_km, wx_temperature_c,
    CAST(hour(berth_start) AS INTEGER) AS hour, CAST(day(berth_start) AS INTEGER) AS day,
    CAST(isodow(berth_start) - 1 AS INTEGER) AS weekday, CAST(month(berth_start) AS INTEGER) AS month,
    CAST(isodow(berth_start) - 1 >= 5 AS INTEGER) AS is_weekend,
    {", ".join(
        f"{fn}({c}) OVER (ORDER BY us RANGE BETWEEN {w * 3600000000 - 1} PRECEDING AND CURRENT ROW) "
        f"AS {c}_roll_{nm}_{w}h"
        for c in ["yard_yard_utilization_ratio", "yard_avg_truck_wait_min"]
        for w in [24, 48, 72] for fn, nm in [("avg", "mean"), ("stddev_samp", "std")])},
    lag(yard_yard_utilization_ratio) OVER (ORDER BY us, port_call_id) AS yard_yard_utilization_ratio_lag,
    lag(yard_avg_truck_wait_min) OVER (ORDER BY us, port_call_id) AS yard_avg_truck_wait_min_lag,
    delay_risk_24h,
    CASE WHEN us <= q70 THEN 'train' WHEN us <= q85 THEN 'validation' ELSE 'test' END AS split
  FROM f_lab, f_q)"""
