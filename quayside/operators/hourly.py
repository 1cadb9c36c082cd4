"""Regular hourly series with limited linear interpolation, and future values.

The data is first reduced to one row per clock hour (a partial aggregate),
so the ordered work runs on the hour spine only: its length is bounded by
the time span (8,784 rows per year), not by the data volume. The spine is
built lazily with ``sequence`` from a one-row aggregate; joins back to the
rows are equi-joins on an integer hour index that adaptive execution turns
into broadcasts when the spine is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.exprs import HOUR_MICROS, micros

GAP_LIMIT = 6


def hour_index(ts) -> F.Column:
    """Whole hours since the epoch (clock hour holding the time)."""
    return F.floor(micros(ts) / F.lit(HOUR_MICROS)).cast("long")


def rounded_hour_index(ts) -> F.Column:
    """Nearest hour index, exact halves rounding down: ceil(us/H - 1/2) in integers."""
    return F.floor((F.lit(2) * micros(ts) + F.lit(HOUR_MICROS - 1)) / F.lit(2 * HOUR_MICROS)).cast("long")


def hourly_series(df: DataFrame, time_col: str, value_col: str, limit: int = GAP_LIMIT) -> DataFrame:
    """Hour spine from the first to the last hour holding a row, with
    ``raw_mean`` (mean of non-null values in [h, h+1)) and ``interp``:
    gaps filled linearly by position for at most ``limit`` hours after a
    known value, the last value held for at most ``limit`` hours after the
    end, leading gaps left null. Columns: h (index), hour (timestamp), raw_mean, interp.
    """
    rows = df.where(F.col(time_col).isNotNull()).select(
        hour_index(time_col).alias("h"), F.col(value_col).alias("v"))
    span = rows.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("h"))
    hourly = rows.where(F.col("v").isNotNull()).groupBy("h").agg(F.avg("v").alias("raw_mean"))
    s = spine.join(hourly, "h", "left")
    w = Window.orderBy("h")
    known_h = F.when(F.col("raw_mean").isNotNull(), F.col("h"))
    up_to = w.rowsBetween(Window.unboundedPreceding, 0)
    from_here = Window.orderBy(F.desc("h")).rowsBetween(Window.unboundedPreceding, 0)
    s = s.select("h", "raw_mean",
                 F.last(known_h, True).over(up_to).alias("ph"),
                 F.last("raw_mean", True).over(up_to).alias("pv"),
                 F.last(known_h, True).over(from_here).alias("nh"),
                 F.last("raw_mean", True).over(from_here).alias("nv"))
    k = F.col("h") - F.col("ph")
    interp = (F.when(F.col("raw_mean").isNotNull(), F.col("raw_mean"))
              .when(F.col("ph").isNull() | (k > limit), None)
              .when(F.col("nh").isNull(), F.col("pv"))
              .otherwise(F.col("pv") + (F.col("nv") - F.col("pv")) * k / (F.col("nh") - F.col("ph"))))
    return s.select("h", F.timestamp_micros(F.col("h") * F.lit(HOUR_MICROS)).alias("hour"),
                    "raw_mean", interp.alias("interp"))


def future_values(df: DataFrame, time_col: str, series: DataFrame, horizons: list[int],
                  name: str = "future_{h}h") -> DataFrame:
    """For each row: the series value ``h`` hours after its matched spine hour
    (nearest hour, halves down, clamped to the last spine hour); null past the end."""
    last_h = F.lit(series.select(F.max("h")).first()[0])
    out = df.withColumn("_mh", F.least(rounded_hour_index(time_col), last_h))
    for h in horizons:
        look = series.select((F.col("h") - h).alias("_mh"), F.col("interp").alias(name.format(h=h)))
        out = out.join(look, "_mh", "left")
    return out.drop("_mh")
