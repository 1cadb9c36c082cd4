"""What came before each row in time: trailing statistics and the previous values.

The rows go to time buckets once, and one task finds the whole history of a bucket.
Of earlier buckets it needs only times and values, of those rows that lie within the
longest frame before it. Unlike ``trailing_stats`` and ``previous_row`` nothing has to be
joined to the rows afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from quayside.functions.exprs import HOUR_MICROS, micros
from quayside.operators.ordered import BUCKET, apply_buckets, bucket_splits

BUCKET_ROWS = 200_000
#: Deviations come from whole numbers of 10^-10, as far as 64 bits go.
PLACES, LARGEST = 1e10, 1e8


def spread(n: np.ndarray, total: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Sample deviations from counts and exact sums; equal values have none at all."""
    pairs = np.maximum(n * (n - 1.0), 1)
    return np.where(n > 1, np.sqrt((n.astype(object) * squares - total * total).astype(float) / PLACES ** 2 / pairs), np.nan)


def add_history(rows: DataFrame, time_col: str, tie_cols: Sequence[str], value_cols: Sequence[str], hours: Sequence[int],
                target_rows: int = BUCKET_ROWS) -> DataFrame:
    """rows with ``<value>_roll_{mean,std}_<h>h`` over all rows with a time in (t - h, t], and ``<value>_lag``,
    the value of the previous row by (time, *tie_cols). Rows without a time have no history.
    The rows of a bucket are returned in that order.

    ``rows`` should be a stored table, as it is read several times.
    """
    timed, longest = rows.withColumn("_t", micros(time_col)), max(hours) * HOUR_MICROS
    splits = bucket_splits(timed, "_t", target_rows)
    means = [m or 0.0 for m in timed.agg(*[F.avg(c) for c in value_cols]).first()]
    timed = apply_buckets(timed, "_t", splits, spread_nulls=F.struct(*rows.columns))
    before: dict[int, tuple] = {}
    if len(splits) > 2:
        # The last row of each bucket precedes the first of the next one.
        ends = timed.where(F.col("_t").isNotNull()).groupBy(BUCKET).agg(
            F.max_by(F.struct(*value_cols), F.struct("_t", *tie_cols)).alias("last")).orderBy(BUCKET).collect()
        before = {after[BUCKET]: tuple(end["last"]) for end, after in zip(ends, ends[1:])}

    def history(key: tuple, rows: pa.Table, early: pa.Table | None = None) -> pa.Table:
        out, bucket = rows.drop_columns([BUCKET]), key[0].as_py()
        order = pc.sort_indices(rows, [(c, "ascending") for c in (time_col, *tie_cols)], null_placement="at_start").to_numpy()
        found = {}
        if bucket >= 0:
            t = all_t = rows[time_col].cast(pa.int64()).to_numpy()[order]
            if early is not None:
                early = early.sort_by("_t")
                all_t = np.concatenate([early["_t"].to_numpy(), t])
            end, starts = np.searchsorted(all_t, t, "right"), [np.searchsorted(all_t, t - h * HOUR_MICROS, "right") for h in hours]
        for i, (c, mean) in enumerate(zip(value_cols, means)):
            if bucket < 0:
                found |= dict.fromkeys([*[f"{c}_roll_{s}_{h}h" for h in hours for s in ("mean", "std")], f"{c}_lag"], np.full(len(order), np.nan))
                continue
            own = rows[c].cast(pa.float64()).to_numpy()[order]
            x = (own if early is None else np.concatenate([early[f"_v{i}"].to_numpy(), own])) - mean
            known = ~np.isnan(x)
            x = np.where(known, x, 0.0)
            if np.abs(x).max(initial=0) >= LARGEST:
                raise ValueError(f"{c} is too far from its mean for exact sums")
            whole = np.rint(x * PLACES).astype(np.int64).astype(object)
            sums = [np.concatenate([[0], s.cumsum()]) for s in (known.astype(np.int64), x, whole, whole * whole)]
            for h, start in zip(hours, starts):
                n, total, exact, squares = (s[end] - s[start] for s in sums)
                found[f"{c}_roll_mean_{h}h"] = np.where(n > 0, mean + total / np.maximum(n, 1), np.nan)
                found[f"{c}_roll_std_{h}h"] = spread(n, exact, squares)
            previous = before.get(bucket, [None] * len(means))[i]
            found[f"{c}_lag"] = np.concatenate([[np.nan if previous is None else previous], own[:-1]])
        out = out.take(pa.array(order))
        for name, x in found.items():
            out = out.append_column(name, pa.array(x[:len(order)], pa.float64(), from_pandas=True))
        return out

    added = [f"{c}_{s}" for c in value_cols for s in (*[f"roll_{k}_{h}h" for h in hours for k in ("mean", "std")], "lag")]
    schema = StructType([*rows.schema.fields, *[StructField(c, DoubleType()) for c in added]])
    wide = timed.drop("_t")
    if len(splits) == 2:
        return wide.groupBy(BUCKET).applyInArrow(lambda key, rows: history(key, rows), schema)
    # Under names of their own, as both sides come from the same stored table.
    reach = apply_buckets(timed.where(F.col("_t").isNotNull()).select(
        F.col(BUCKET).alias("_from"), "_t", *[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(value_cols)], (F.col("_t") + F.lit(longest)).alias("_end")), "_end", splits)
    early = reach.where(F.col(BUCKET) > F.col("_from")).select(
        F.explode(F.sequence(F.col("_from") + 1, F.col(BUCKET))).alias(BUCKET), "_t", *[f"_v{i}" for i in range(len(value_cols))])
    return wide.groupBy(BUCKET).cogroup(early.groupBy(BUCKET)).applyInArrow(history, schema)
