"""Lookups along a global time order, computed without a global sort.

Spark has no key-less as-of join, and a bare ``Window.orderBy`` would move a
whole table into one task. Everything here instead splits the time axis into
buckets of about equal row counts (boundaries from ``percentile_approx``,
applied with ``Bucketizer``), works inside each bucket with ordinary window
functions, and settles bucket edges with a small carry table holding one row
per bucket (bounded by ``max_buckets``, so broadcasting it is safe).

* ``asof_lookup`` – nearest (or latest earlier) right row for each left row,
  with an optional tolerance. Cost is a sort of left + right rows, never
  left x right pairs.
* ``previous_row`` – lag(1) in a global order.
* ``trailing_stats`` – count, mean and sample deviation over trailing time
  frames (t - w, t] from prefix sums, unlike Spark's sliding RANGE frames which
  re-aggregate the whole frame per row. Each task takes the sums of one bucket;
  only frames that reach into an earlier bucket need a lookup.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.exprs import HOUR_MICROS, micros
from quayside.operators.stats import moments
from quayside.session import materialize

BUCKET = "_b"
TARGET_ROWS = 500_000
MAX_BUCKETS = 50_000


def bucket_splits(df: DataFrame, tcol: str, target_rows: int = TARGET_ROWS,
                  max_buckets: int = MAX_BUCKETS) -> list[float]:
    """Boundaries of about equal-count buckets of the long column ``tcol``
    (two small jobs: a count and, when more than one bucket is needed,
    ``percentile_approx``). The result has k + 1 entries for k buckets."""
    n = df.where(F.col(tcol).isNotNull()).count()
    k = min(max_buckets, max(1, math.ceil(n / max(1, target_rows))))
    if k == 1:
        return [-math.inf, math.inf]
    probs = [i / k for i in range(1, k)]
    bounds = df.select(F.percentile_approx(F.col(tcol).cast("double"), probs,
                                           max(10_000, 20 * k))).first()[0]
    return [-math.inf] + sorted(set(float(b) for b in bounds)) + [math.inf]


def apply_buckets(df: DataFrame, tcol: str, splits: list[float], spread_nulls: F.Column | None = None
                  ) -> DataFrame:
    """Add ``_b`` from ``splits``; rows with a null ``tcol`` get negative buckets
    (hashed over 64 values by ``spread_nulls`` when given, else -1)."""
    if len(splits) == 2:
        known = F.lit(0)
        out = df
    else:
        out = Bucketizer(splits=splits, inputCol="_bt", outputCol="_bd").transform(
            df.withColumn("_bt", F.coalesce(F.col(tcol).cast("double"), F.lit(0.0))))
        known = F.col("_bd").cast("int")
    null_b = F.lit(-1) if spread_nulls is None else (F.lit(-1) - F.pmod(F.xxhash64(spread_nulls), F.lit(64)))
    out = out.withColumn(BUCKET, F.when(F.col(tcol).isNull(), null_b).otherwise(known).cast("int"))
    return out.drop("_bt", "_bd")


def add_time_buckets(df: DataFrame, tcol: str, target_rows: int = TARGET_ROWS,
                     max_buckets: int = MAX_BUCKETS) -> DataFrame:
    """Add ``_b``: the index of an equal-count bucket of the (long) column ``tcol``."""
    return apply_buckets(df, tcol, bucket_splits(df, tcol, target_rows, max_buckets))


def one_per_instant(right: DataFrame, right_t: F.Column, right_cols: Sequence[str], prefix: str = "",
                    right_order: str | None = None) -> DataFrame:
    """``_t`` (microseconds) and ``_R``, a struct of the prefixed columns: of rows that share
    a time the first by ``right_order``, else any. Stored, as lookups read it twice."""
    rows = right.select(right_t.alias("_t"), *right_cols, *([right_order] if right_order else [])).where(F.col("_t").isNotNull())
    row = F.struct(*[F.col(c).alias(f"{prefix}{c}") for c in right_cols])
    return materialize(rows.groupBy("_t").agg((F.min_by(row, F.col(right_order)) if right_order else F.first(row)).alias("_R")))


def nearest_rows(instants: DataFrame, sides: Sequence[tuple[DataFrame, int | None]], direction: str = "nearest",
                 splits: list[float] | None = None, target_rows: int = TARGET_ROWS) -> DataFrame:
    """``_t`` of each distinct instant and, per side, a struct ``_c<i>`` of the time ``t`` and row ``r`` nearest to it.

    A side is a table from ``one_per_instant`` and its inclusive tolerance. All sides are
    searched together, in one ordering of the instants and their rows.
    """
    spark, places = instants.sparkSession, range(len(sides))
    rows = [right.select("_t", F.lit(0).alias("_k"), F.struct(F.col("_t").alias("t"), F.col("_R").alias("r")).alias(f"c{i}"))
            for i, (right, _) in enumerate(sides)]
    rights = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    u = rights.unionByName(instants.select("_t", F.lit(1).alias("_k")), allowMissingColumns=True)
    if splits is None:
        splits = bucket_splits(u, "_t", target_rows)
    # Both directions use running frames (incremental in Spark); "next" runs
    # over the reversed order instead of an unbounded-following frame, which
    # Spark would re-aggregate for every row.
    up = Window.partitionBy(BUCKET).orderBy("_t", "_k") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(BUCKET).orderBy(F.desc("_t"), "_k") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = apply_buckets(u, "_t", splits).select(
        BUCKET, "_t", "_k", *[F.last(f"c{i}", ignorenulls=True).over(w).alias(f"{p}{i}") for w, p in ((up, "_p"), (down, "_n"))
                              for i in places]).where(F.col("_k") == 1)
    summary = apply_buckets(rights, "_t", splits).groupBy(BUCKET).agg(*[
        pick(f"c{i}", f"c{i}.t").alias(f"{name}{i}") for pick, name in ((F.max_by, "last"), (F.min_by, "first")) for i in places])
    earlier, later = (Window.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.col(BUCKET), F.desc(BUCKET)))
    carry = (spark.range(len(splits) - 1).select(F.col("id").cast("int").alias(BUCKET)).join(summary, BUCKET, "left")
             .select(BUCKET, *[F.last(f"last{i}", ignorenulls=True).over(earlier).alias(f"cp{i}") for i in places],
                     *[F.last(f"first{i}", ignorenulls=True).over(later).alias(f"cn{i}") for i in places]))
    x, found = x.join(F.broadcast(carry), BUCKET, "left"), []
    for i, (_, tolerance_us) in enumerate(sides):
        prev, nxt = F.coalesce(f"_p{i}", f"cp{i}"), F.coalesce(f"_n{i}", f"cn{i}")
        dp, dn = F.col("_t") - prev.getField("t"), nxt.getField("t") - F.col("_t")
        if direction == "backward":
            chosen, dist = prev, dp
        else:
            use_prev = prev.isNotNull() & (nxt.isNull() | (dp <= dn))
            chosen = F.when(use_prev, prev).otherwise(nxt)
            dist = F.when(use_prev, dp).otherwise(dn)
        found.append((chosen if tolerance_us is None else F.when(dist <= tolerance_us, chosen)).alias(f"_c{i}"))
    return x.select("_t", *found)


def asof_instants(instants: DataFrame, right: DataFrame, right_t: F.Column, *, right_cols: Sequence[str],
                  prefix: str = "", tolerance_us: int | None = None, direction: str = "nearest",
                  right_order: str | None = None, matched_time_as: str | None = None,
                  target_rows: int = TARGET_ROWS, splits: list[float] | None = None) -> DataFrame:
    """Nearest right row for each distinct instant ``_t`` (microseconds, not null).

    Ties in distance go to the earlier right row; right rows sharing a time
    reduce to the first by ``right_order`` (else any). ``direction='backward'``
    keeps right rows at or before the instant only. ``tolerance_us`` is
    inclusive. Returns ``_t`` plus ``prefix + name`` right columns (and the
    matched right time when ``matched_time_as`` is named). Both sides hold at
    most one row per instant, so no instant can overload a window partition.
    """
    rows = one_per_instant(right, right_t, right_cols, prefix, right_order)
    x = nearest_rows(instants, [(rows, tolerance_us)], direction, splits, target_rows)
    extra = [F.col("_c0.t").alias(matched_time_as)] if matched_time_as else []
    return x.select("_t", *[F.col(f"_c0.r.{prefix}{c}").alias(f"{prefix}{c}") for c in right_cols], *extra)


def asof_lookup(left: DataFrame, right: DataFrame, left_t: F.Column, right_t: F.Column, *,
                right_cols: Sequence[str], prefix: str = "", tolerance_us: int | None = None,
                direction: str = "nearest", right_order: str | None = None,
                matched_time_as: str | None = None, target_rows: int = TARGET_ROWS,
                splits: list[float] | None = None) -> DataFrame:
    """Attach to each left row the right row nearest in time (see ``asof_instants``).

    ``left_t``/``right_t`` are microsecond columns. The ordered work runs on
    the distinct left instants; the answers are joined back to the left rows
    with an equi-join on the instant (a hot instant is split by adaptive
    skew handling there). Left rows with a null time, or without a match,
    get nulls.
    """
    keyed = left.withColumn("_lt", left_t)
    instants = keyed.select(F.col("_lt").alias("_t")).where(F.col("_t").isNotNull()).distinct()
    got = asof_instants(instants, right, right_t, right_cols=right_cols, prefix=prefix,
                        tolerance_us=tolerance_us, direction=direction, right_order=right_order,
                        matched_time_as=matched_time_as, target_rows=target_rows, splits=splits)
    out = keyed.join(got.withColumnRenamed("_t", "_lt"), "_lt", "left")
    rnames = [f"{prefix}{c}" for c in right_cols] + ([matched_time_as] if matched_time_as else [])
    return out.select(*left.columns, *rnames)


def previous_row(df: DataFrame, time_col: str, tie_cols: Sequence[str],
                 value_cols: Sequence[str], out_names: Sequence[str],
                 target_rows: int = TARGET_ROWS, splits: list[float] | None = None) -> DataFrame:
    """Add the previous row's values in the order (time, *tie_cols); null for the first.

    Rows with a null time get nulls.
    """
    d = df.withColumn("_t", micros(time_col))
    if splits is None:
        splits = bucket_splits(d, "_t", target_rows)
    d = apply_buckets(d, "_t", splits, spread_nulls=F.struct(*df.columns))
    order = ["_t", *tie_cols]
    w = Window.partitionBy(BUCKET).orderBy(*order)
    vals = F.struct(*[F.col(c).alias(n) for c, n in zip(value_cols, out_names)])
    x = d.select("*", F.lag(vals).over(w).alias("_lag"), F.row_number().over(w).alias("_rn"))
    summary = d.where(F.col("_t").isNotNull()).groupBy(BUCKET).agg(
        F.max_by(vals, F.struct(*order)).alias("last"))
    carry = (d.sparkSession.range(len(splits) - 1).select(F.col("id").cast("int").alias(BUCKET))
             .join(summary, BUCKET, "left")
             .select(BUCKET, F.last("last", ignorenulls=True).over(
                 Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")))
    x = x.join(F.broadcast(carry), BUCKET, "left")
    got = F.when(F.col("_t").isNull(), None) \
        .when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag"))
    return x.select(*df.columns, *[got.getField(n).alias(n) for n in out_names])


#: Centred values as exact decimals, below 10^8; a larger one fails the job instead of blurring its result.
EXACT = "decimal(18,10)"


def trailing_stats(df: DataFrame, time_col: str, value_cols: Sequence[str],
                   hours: Sequence[int], names: dict[str, str] | None = None,
                   target_rows: int = TARGET_ROWS, splits: list[float] | None = None) -> DataFrame:
    """Per distinct time t: for each value column c and w in ``hours``, the
    non-null count, mean and sample std over rows with time in (t - w, t]
    (rows sharing t all inside). Columns ``<name>_roll_{n,mean,std}_<w>h``.

    Values are centred on the table mean before summing. Deviations come from
    sums of decimals (ten places), whose differences are exact, so distant
    outliers don't blur them.
    """
    names = names or {c: c for c in value_cols}
    mom = moments(df, value_cols)
    aggs = []
    for i, c in enumerate(value_cols):
        x = F.col(c) - mom[c][0]
        aggs += [F.count(c).alias(f"n{i}"), F.sum(x).alias(f"s{i}"),
                 F.sum(x.cast(EXACT)).alias(f"d{i}"), F.sum(x.cast(EXACT) * x.cast(EXACT)).alias(f"q{i}")]
    inst = df.where(F.col(time_col).isNotNull()).groupBy(time_col).agg(*aggs)
    inst = inst.withColumn("_t", micros(time_col))
    if splits is None:
        splits = bucket_splits(inst, "_t", target_rows)
    inst = apply_buckets(inst, "_t", splits)
    sums = [f"{p}{i}" for i in range(len(value_cols)) for p in "nsdq"]
    # Read for the buckets' totals, the lookups and the result.
    inst = materialize(inst)
    totals = inst.groupBy(BUCKET).agg(F.min("_t").alias("_first"), *[F.sum(s).alias(s) for s in sums])
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(BUCKET, "_first", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"c_{s}")
                                              for s in sums])

    def exact(value: Column, s: str) -> Column:
        """Decimals are narrowed before they are added or subtracted, or the result would lose a place."""
        kind = {"d": "decimal(37,10)", "q": "decimal(37,20)"}.get(s[0])
        return value.cast(kind) if kind else value

    heads = [f"e{h}_{s}" for h in hours for s in sums]
    if len(splits) > 2:
        # Frames that begin before their bucket look up the sums in an earlier one, and take what follows there.
        running = Window.partitionBy(BUCKET).orderBy("_t").rowsBetween(Window.unboundedPreceding, 0)
        prefix = inst.select(BUCKET, "_t", *[F.sum(s).over(running).alias(s) for s in sums]).join(
            F.broadcast(carry), BUCKET).select("_t", *[(exact(F.col(s), s) + exact(F.col(f"c_{s}"), s)).alias(s) for s in sums])
        starts = inst.select(BUCKET, "_t").join(F.broadcast(carry.select(BUCKET, "_first")), BUCKET).select(
            BUCKET, "_t", "_first", F.explode(F.array(*[F.lit(h) for h in hours])).alias("_w")).withColumn(
            "_s", F.col("_t") - F.col("_w") * F.lit(HOUR_MICROS)).where(F.col("_s") < F.col("_first"))
        looked = asof_lookup(starts, prefix, F.col("_s"), F.col("_t"), right_cols=sums, prefix="o_",
                             direction="backward", splits=splits).join(F.broadcast(carry.drop("_first")), BUCKET)
        inst = inst.join(looked.groupBy("_t").agg(*[
            F.max(F.when(F.col("_w") == h, exact(F.col(f"c_{s}"), s) - exact(F.coalesce(f"o_{s}", F.lit(0)), s))).alias(f"e{h}_{s}")
            for h in hours for s in sums]), "_t", "left")
    else:
        heads = []
    stats = [f"{names[c]}_roll_{k}_{h}h" for c in value_cols for h in hours for k in ("n", "mean", "std")]
    means = [0.0 if m is None else m for m in inst.sparkSession.range(1).select(*[mom[c][0].alias(c) for c in value_cols]).first()]

    def frames(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_t")
        t = rows["_t"].to_numpy()
        out = {"_t": t}
        for i, (c, mean) in enumerate(zip(value_cols, means)):
            runs = {s: np.concatenate([[0], numbers(rows[f"{s}{i}"]).cumsum()]) for s in "nsdq"}
            for h in hours:
                first = np.searchsorted(t, t - h * HOUR_MICROS, side="right")
                n, total, d, q = (run[1:] - run[first] + (numbers(rows[f"e{h}_{s}{i}"]) if heads else 0) for s, run in runs.items())
                # Whole numbers of any length: equal values have no spread at all.
                spread = (n.astype(object) * q - d * d).astype(float) / 10 ** 20
                some, pairs = np.maximum(n, 1), np.maximum(n * (n - 1.0), 1)
                out[f"{names[c]}_roll_n_{h}h"] = n
                out[f"{names[c]}_roll_mean_{h}h"] = np.where(n > 0, mean + total / some, np.nan)
                out[f"{names[c]}_roll_std_{h}h"] = np.where(n > 1, np.sqrt(np.maximum(spread, 0) / pairs), np.nan)
        return pa.table({c: pa.array(x, from_pandas=True) for c, x in out.items()})

    kinds = ", ".join(f"`{c}` {'long' if '_roll_n_' in c else 'double'}" for c in stats)
    return inst.select(BUCKET, "_t", *sums, *heads).groupBy(BUCKET).applyInArrow(frames, f"_t long, {kinds}").select(
        F.timestamp_micros("_t").alias(time_col), *stats)


def numbers(column: pa.ChunkedArray) -> np.ndarray:
    """A column's numbers, 0 for null; decimals as whole numbers of their last place."""
    column = column.fill_null(pa.scalar(decimal.Decimal(0) if pa.types.is_decimal(column.type) else 0, column.type))
    if not pa.types.is_decimal(column.type):
        return column.to_numpy()
    # A decimal is stored as two halves of 64 bits, the lower one first.
    halves = np.concatenate([np.frombuffer(c.buffers()[1], np.int64)[2 * c.offset:2 * (c.offset + len(c))] for c in column.chunks])
    return halves[1::2].astype(object) * 2 ** 64 + halves[::2].copy().view(np.uint64).astype(object)


def global_row_number(df: DataFrame, time_col: str, tie_cols: Sequence[str] = (),
                      out: str = "row_idx", target_rows: int = TARGET_ROWS) -> DataFrame:
    """0-based position of each row in the order (time, *tie_cols), rows with a
    null time last: a bucket-local row_number plus the row count of all
    earlier buckets (a per-bucket table, broadcast)."""
    d = df.withColumn("_t", F.coalesce(micros(time_col), F.lit(2 ** 62)))
    d = apply_buckets(d, "_t", bucket_splits(d, "_t", target_rows))
    w = Window.partitionBy(BUCKET).orderBy("_t", *tie_cols)
    x = d.withColumn("_rn", F.row_number().over(w) - 1)
    counts = d.groupBy(BUCKET).count()
    offsets = counts.select(BUCKET, F.coalesce(F.sum("count").over(
        Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    x = x.join(F.broadcast(offsets), BUCKET, "left")
    return x.select(*df.columns, (F.col("_off") + F.col("_rn")).cast("long").alias(out))


def rank_in_order(df: DataFrame, key: F.Column, tie_cols: Sequence[str] = (),
                  group_col: str | None = None, out: str = "pos",
                  target_rows: int = TARGET_ROWS) -> DataFrame:
    """0-based position of each row by (key, *tie_cols), within ``group_col``
    when given (null keys last). Buckets split on the key across all groups,
    so one group holding most rows is still spread over many tasks; the
    offsets come from a table of counts per (group, bucket)."""
    d = df.withColumn("_t", F.coalesce(key.cast("long"), F.lit(2 ** 62)))
    d = apply_buckets(d, "_t", bucket_splits(d, "_t", target_rows))
    parts = [group_col, BUCKET] if group_col else [BUCKET]
    w = Window.partitionBy(*parts).orderBy("_t", *tie_cols)
    x = d.withColumn("_rn", F.row_number().over(w) - 1)
    counts = d.groupBy(*parts).count()
    ow = (Window.partitionBy(group_col) if group_col else Window).orderBy(BUCKET) \
        .rowsBetween(Window.unboundedPreceding, -1) if group_col else \
        Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, F.coalesce(F.sum("count").over(ow), F.lit(0)).alias("_off"))
    x = x.join(offsets, parts, "left")
    return x.select(*df.columns, (F.col("_off") + F.col("_rn")).cast("long").alias(out))
