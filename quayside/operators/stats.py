"""Table-wide statistics that stay bounded at any data size.

* ``moments`` returns scalar-subquery columns (mean, population deviation)
  that Spark computes once and broadcasts, so plans stay lazy.
* ``exact_quantiles`` finds exact order statistics of all columns in a few
  aggregates over the table as it is. A sketch gives two values that a wanted
  rank lies between for certain; the next aggregate counts up to them and, once
  at most ``small`` values are left between them, sorts just those. Memory per
  task is bounded; the driver sees counts and those last values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moments(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[Column, Column]]:
    """(mean, population std) of each column's non-null values as literal columns.

    One aggregate job per call, collected as a single row; literals keep
    later plans free of nested subqueries that would re-run the input.
    """
    exprs = []
    for c in cols:
        exprs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = df.agg(*exprs).first()
    return {c: (F.lit(row[f"m_{c}"]).cast("double"), F.lit(row[f"s_{c}"]).cast("double")) for c in cols}


def scalar_row(df: DataFrame, exprs: Sequence[Column]) -> dict:
    """Evaluate a few aggregate expressions in one job; returns name -> value."""
    return df.agg(*exprs).first().asDict()


def cap_outliers(df: DataFrame, cols: Sequence[str], z: float = 4.0,
                 stats_of: DataFrame | None = None) -> DataFrame:
    """Clip each column to mean +/- z population deviations of ``stats_of``
    (default ``df``); skipped where the deviation is 0 or null; nulls stay null."""
    mom = moments(stats_of if stats_of is not None else df, cols)
    out = []
    for c in df.columns:
        if c in mom:
            m, s = mom[c]
            capped = F.greatest(F.least(F.col(c), m + F.lit(z) * s), m - F.lit(z) * s)
            out.append(F.when(F.col(c).isNull() | s.isNull() | (s == 0), F.col(c))
                       .otherwise(capped).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def zscore(c: str, mean: Column, std: Column, zero_as_one: bool = True) -> Column:
    """(c - mean) / std, a zero (or null) deviation counted as 1 when asked."""
    den = F.when(std.isNull() | (std == 0), F.lit(1.0)).otherwise(std) if zero_as_one else std
    return (F.col(c) - mean) / den


def _between(x: Column, low: float | None, high: float | None) -> Column:
    """x where it lies strictly between two bounds, null elsewhere."""
    inside = x.isNotNull()
    if low is not None:
        inside &= x > low
    if high is not None:
        inside &= x < high
    return F.when(inside, x)


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], *,
                    bins: int = 1024, small: int = 20000) -> dict[str, dict[float, float | None]]:
    """Exact quantiles with linear interpolation at position p*(n-1).

    Nulls and NaN are skipped. Returns ``{col: {p: value}}``; a column without
    values maps every p to None. ``bins`` is the accuracy of the sketch.
    """
    cols, accuracy = list(cols), max(bins, 64)
    if not cols:
        return {}
    doubles = [F.col(c).cast("double") for c in cols]
    rows = df.select(*[F.when(~F.isnan(x), x).alias(f"v{i}") for i, x in enumerate(doubles)]).persist(StorageLevel.MEMORY_AND_DISK)
    found: dict[tuple[int, int], float] = {}
    try:
        sizes = rows.agg(*[F.count(f"v{i}") for i in range(len(cols))]).first()
        spots = {(i, p): p * (n - 1) for i, n in enumerate(sizes) for p in probs if n}
        # What is open: column, exclusive bounds, number of values between them, values below them, wanted ranks.
        todo = [(i, None, None, sizes[i], 0, {math.floor(at), min(math.floor(at) + 1, sizes[i] - 1)}) for (i, _), at in spots.items()]
        while todo:
            few = [t for t in todo if t[3] <= small]
            many = [t for t in todo if t[3] > small]
            asked = [F.sort_array(F.collect_list(_between(F.col(f"v{i}"), low, high))) for i, low, high, *_ in few]
            for i, low, high, n, below, ranks in many:
                ends = [max(0.0, (min(ranks) - below) / n - 2 / accuracy), min(1.0, (max(ranks) - below + 1) / n + 2 / accuracy)]
                asked.append(F.percentile_approx(_between(F.col(f"v{i}"), low, high), ends, accuracy))
            got = rows.agg(*[x.alias(f"a{k}") for k, x in enumerate(asked)]).first()
            for (i, _, _, _, below, ranks), values in zip(few, got):
                found.update({(i, r): values[r - below] for r in ranks})
            counts, cuts = [], got[len(few):]
            for (i, low, high, *_), (a, b) in zip(many, cuts):
                x = _between(F.col(f"v{i}"), low, high)
                counts += [F.count_if(x < a), F.count_if(x == a), F.count_if((x > a) & (x < b)), F.count_if((x == b) & (x > a))]
            todo = []
            if counts:
                counts = rows.agg(*[c.alias(f"n{k}") for k, c in enumerate(counts)]).first()
            for k, ((i, low, high, n, below, ranks), (a, b)) in enumerate(zip(many, cuts)):
                less, at_a, inner, at_b = counts[4 * k:4 * k + 4]
                start = below
                for size, value, bounds in ((less, None, (low, a)), (at_a, a, None), (inner, None, (a, b)), (at_b, b, None),
                                            (n - less - at_a - inner - at_b, None, (b, high))):
                    here = {r for r in ranks if start <= r < start + size}
                    if here and bounds is None:
                        found.update({(i, r): value for r in here})
                    elif here:
                        todo.append((i, *bounds, size, start, here))
                    start += size
    finally:
        rows.unpersist()
    out: dict[str, dict[float, float | None]] = {c: dict.fromkeys(probs) for c in cols}
    for (i, p), at in spots.items():
        first = math.floor(at)
        low, high = found[i, first], found[i, min(first + 1, sizes[i] - 1)]
        out[cols[i]][p] = low if at == first else low + (high - low) * (at - first)
    return out


def exact_medians(df: DataFrame, cols: Sequence[str], **kw) -> dict[str, float | None]:
    """Exact median (mean of the two middle values for even counts) per column."""
    q = exact_quantiles(df, cols, [0.5], **kw)
    return {c: q[c][0.5] for c in cols}


def fill_with_flags(df: DataFrame, medians: dict[str, float | None],
                    text_defaults: dict[str, str] | None = None) -> DataFrame:
    """Add ``<c>_was_missing`` (1/0) and fill nulls: numbers with the given
    medians (left null when the median is None), text with its default."""
    text_defaults = text_defaults or {}
    out = []
    flags = []
    for c in df.columns:
        if c in medians:
            fill = medians[c]
            out.append(F.coalesce(F.col(c), F.lit(fill).cast("double")).alias(c)
                       if fill is not None else F.col(c))
            flags.append(F.col(c).isNull().cast("int").alias(f"{c}_was_missing"))
        elif c in text_defaults:
            out.append(F.coalesce(F.col(c), F.lit(text_defaults[c])).alias(c))
            flags.append(F.col(c).isNull().cast("int").alias(f"{c}_was_missing"))
        else:
            out.append(F.col(c))
    return df.select(*out, *flags)
