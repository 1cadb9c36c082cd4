"""Keep-first and exact-repeat removal as partial aggregates.

``min_by(row, _order)`` combines map-side, so a key that holds a third of all
rows is reduced inside every input task before the shuffle instead of being
sorted in one task as a ``row_number`` window would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.sources.feeds import ORDER


def _one_per_key(df: DataFrame, keys: Sequence[str], order_col: str, pick) -> DataFrame:
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = df.groupBy(*keys).agg(pick(F.struct(*others), F.col(order_col)).alias("_one"))
    return packed.select(*keys, *[F.col(f"_one.{c}").alias(c) for c in others])


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str = ORDER) -> DataFrame:
    """One row per key: the row with the smallest ``order_col`` (first in table order)."""
    return _one_per_key(df, keys, order_col, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order_col: str = ORDER) -> DataFrame:
    """One row per key: the last in table order, for feeds that repeat a row to correct it."""
    return _one_per_key(df, keys, order_col, F.max_by)


def distinct_rows(df: DataFrame, order_col: str = ORDER) -> DataFrame:
    """Exactly repeated rows count once (nulls equal nulls); keeps the earliest order."""
    cols = [c for c in df.columns if c != order_col]
    return df.groupBy(*cols).agg(F.min(order_col).alias(order_col))
