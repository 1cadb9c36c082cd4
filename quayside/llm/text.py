"""Column expressions shared by the text operators.

Two kinds of words are used. Spaced words are runs of anything but ASCII white
space. Plain words are runs of digits, letters and non-ASCII characters, so
punctuation separates them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: Digits, ASCII letters of either case and everything outside ASCII.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: What separates plain words.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def whole(text: Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(text, F.lit(""))


def count_spaced_words(text: Column) -> Column:
    """Number of spaced words; 0 for null."""
    return F.regexp_count(whole(text), F.lit(SPACED_WORD)).cast("long")


def count_plain_words(text: Column) -> Column:
    """Number of plain words; 0 for null."""
    return F.regexp_count(whole(text), F.lit(PLAIN_WORD)).cast("long")


def normalised_line(line: Column) -> Column:
    """A line in lower case with single spaces and none at its ends."""
    return F.trim(F.lower(F.regexp_replace(line, SPACE, " ")))


def exploded(df: DataFrame, keys: list[str], array: Column) -> DataFrame:
    """One row per element of an array of structs: the keys and the struct's fields.

    The outer form is used because for the plain one the optimiser repeats the
    whole array expression in a filter on its size.
    """
    return df.select(*keys, F.explode_outer(array).alias("x")).where("x is not null").select(*keys, "x.*")
