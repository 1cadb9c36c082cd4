"""Stretches of time per key: what came before each row, and what falls into each clock unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.exprs import HOUR_MICROS, micros

DAY_MICROS = 24 * HOUR_MICROS


def largest_before(df: DataFrame, key: str, order: list[str], value: Column, name: str) -> DataFrame:
    """Add the largest non-null value of all rows of the key that come earlier by ``order``.

    The first order column is a time. Rows are put in order day by day, and only
    one value per key and day is carried on, so a key with very many rows is
    spread over many tasks. Keys and times must not be null.
    """
    rows = df.withColumns({"_day": F.floor(micros(order[0]) / DAY_MICROS), "_value": value})
    earlier = (Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    days = (rows.groupBy(key, "_day").agg(F.max("_value").alias("_value"))
            .select(key, "_day", F.max("_value").over(earlier).alias("_carried")))
    within = Window.partitionBy(key, "_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_within", F.max("_value").over(within)).join(days, [key, "_day"])
            .select(*df.columns, F.greatest("_carried", "_within").alias(name)))


def sums_until(df: DataFrame, key: str, time: str, values: dict[str, Column]) -> DataFrame:
    """Add, per name in ``values``, the sum over all rows of the key up to and including the row's time.

    Works day by day as ``largest_before`` does. Sums are decimals, so that they are exact
    and can't overflow. Keys and times must not be null.
    """
    rows = df.withColumns({"_day": F.floor(micros(time) / DAY_MICROS),
                           **{f"_{n}": v.cast("decimal(20,0)") for n, v in values.items()}})
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,0)")
    days = rows.groupBy(key, "_day").agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in values]).select(
        key, "_day", *[F.coalesce(F.sum(f"_{n}").over(earlier), zero).alias(f"_carried_{n}") for n in values])
    # The default frame of an ordered window takes in all rows of the same time.
    within = Window.partitionBy(key, "_day").orderBy(time)
    return (rows.withColumns({f"_within_{n}": F.coalesce(F.sum(f"_{n}").over(within), zero) for n in values})
            .join(days, [key, "_day"])
            .select(*df.columns, *[(F.col(f"_carried_{n}") + F.col(f"_within_{n}")).alias(n) for n in values]))


def covered_time(points: DataFrame, stretches: dict[str, DataFrame], key: str) -> DataFrame:
    """Add to each point (key, time, ...) how many microseconds of each kind of stretch
    (key, start, end) lie before it.

    A stretch counts (t - start) from its start on and takes back (t - end) from its end on,
    so running sums over starts and ends answer every point without pairing points and stretches.
    """
    every = points.withColumn("_point", F.lit(True))
    for name, rows in stretches.items():
        for column, step in (("start", 1), ("end", -1)):
            every = every.unionByName(rows.select(key, F.col(column).alias("time"), F.lit(step).alias(f"_step_{name}")),
                                      allowMissingColumns=True)
    sums = {}
    for name in stretches:
        step = F.col(f"_step_{name}")
        sums |= {f"_open_{name}": step, f"_at_{name}": step * micros("time")}
    at = micros("time").cast("decimal(20,0)")
    return sums_until(every, key, "time", sums).where("_point").select(*points.columns, *[
        (at * F.col(f"_open_{n}").cast("decimal(17,0)") - F.col(f"_at_{n}")).cast("long").alias(n) for n in stretches])


def per_clock_unit(df: DataFrame, start: str, end: str, unit: int) -> DataFrame:
    """One row per clock unit (UTC, ``unit`` microseconds long) that [start, end) reaches into:
    ``slot``, the unit's number since the epoch, and ``inside``, the microseconds within it.
    Stretches with a null bound, and those that don't end after they start, give no row."""
    s, e = micros(start), micros(end)
    slots = F.sequence(F.floor(s / unit), F.floor((e - 1) / unit))
    slot = F.col("slot")
    return df.where(s < e).select("*", F.explode(slots).alias("slot")).withColumn(
        "inside", F.least(e, (slot + 1) * unit) - F.greatest(s, slot * unit))
