"""Column-name normalisation, role resolution and tolerant coercion.

Feeds from different exporters name the same quantity differently; a job
resolves each role once, at plan-building time, from an ordered alias list.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snake(name: str) -> str:
    """Strip; '/', '-' and spaces to '_'; lower case; repeated '_' collapsed."""
    s = re.sub(r"[/\-\s]", "_", name.strip()).lower()
    return re.sub(r"_+", "_", s)


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its snake-case form."""
    return df.toDF(*[snake(c) for c in df.columns])


def resolve(df: DataFrame, aliases: Sequence[str]) -> str | None:
    """The first alias present among the columns, else None."""
    cols = set(df.columns)
    return next((a for a in aliases if a in cols), None)


def resolve_containing(df: DataFrame, fragment: str) -> str | None:
    """The first column whose name contains ``fragment``, else None."""
    return next((c for c in df.columns if fragment in c.lower()), None)


def to_number(c: str | Column) -> Column:
    """Text or number to double; anything unparseable becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string").try_cast("double")


def to_timestamp_or_null(c: str | Column) -> Column:
    """Text to a timestamp; anything unparseable becomes null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(col.cast("string"))
