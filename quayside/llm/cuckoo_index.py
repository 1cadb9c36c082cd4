"""Exact dedup with an index of cuckoo filters that texts can be added to and taken out of.

Texts are equal when they are identical without their ASCII white space. The
index is a table in buckets by digest. A bucket holds the digests that are live
(its content: which row stays and how many rows have the text) and one cuckoo
filter, which keeps a 16-bit fingerprint of each of them in one of two places.

A digest that the filter doesn't know is new and goes straight in. A hit is
verified against the content of the bucket, so fingerprints that are equal by
chance never join different texts. When a filter finds no place for a
fingerprint, it is built again at twice the size from the stored digests. Texts
that are withdrawn leave both the content and the filter, as a Bloom filter
could not do.

Only digests move between machines, never texts. A text that a third of all
rows share reaches its bucket as at most ``SHARES`` rows. The number of buckets
follows the number of rows, so a bucket stays small.

Of equal texts the row with the most code points stays, then that with the
smallest id; a null id comes last, and of rows that are equal in both exactly
one stays. Null texts count as empty, and empty texts are equal to each other.
An empty table gives an empty index. Other columns aren't read, so their names can't clash.
"""

from __future__ import annotations

from array import array

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.text import SPACE, whole
from quayside.session import materialize

#: Rows for one bucket of a new index.
BUCKET_ROWS = 16_384
#: Rows that a much repeated text is reduced to before they are sent to its bucket.
SHARES = 64
#: Texts with more than this share of all rows are looked up by broadcast: there are at most as many.
OFTEN = 1000

PLACES, MOVES = 4, 200


class CuckooFilter:
    """Fingerprints of hexadecimal digests, four to a place, each in one of two places."""

    def __init__(self, slots: bytes):
        self.slots = array("H", slots)
        self.mask = len(self.slots) // PLACES - 1

    @classmethod
    def of(cls, digests, least_places: int = 16) -> CuckooFilter:
        """A filter that holds all these digests; it grows until they fit."""
        places = least_places
        while places * PLACES * 0.9 < len(digests):
            places *= 2
        while True:
            made = cls(bytes(2 * PLACES * places))
            if all(made.add(d) for d in digests):
                return made
            places *= 2

    def _find(self, digest: str) -> tuple[int, int, int]:
        mark = int(digest[:4], 16) or 1
        place = int(digest[4:12], 16) & self.mask
        return mark, place, self._other(place, mark)

    def _other(self, place: int, mark: int) -> int:
        return place ^ (mark * 0x5BD1E995 >> 7 & self.mask)

    def _swap(self, place: int, old: int, new: int) -> bool:
        """Put new where old stands in a place; false if it isn't there."""
        for i in range(place * PLACES, place * PLACES + PLACES):
            if self.slots[i] == old:
                self.slots[i] = new
                return True
        return False

    def __contains__(self, digest: str) -> bool:
        mark, a, b = self._find(digest)
        return mark in self.slots[a * PLACES:a * PLACES + PLACES] or mark in self.slots[b * PLACES:b * PLACES + PLACES]

    def add(self, digest: str) -> bool:
        """False if no place was found; the filter has then lost a fingerprint and must be built again."""
        mark, place, other = self._find(digest)
        if self._swap(place, 0, mark) or self._swap(other, 0, mark):
            return True
        for move in range(MOVES):
            i = other * PLACES + (mark + move) % PLACES
            mark, self.slots[i] = self.slots[i], mark
            other = self._other(other, mark)
            if self._swap(other, 0, mark):
                return True
        return False

    def remove(self, digest: str) -> None:
        """Take out a digest that is known to be live."""
        mark, a, b = self._find(digest)
        self._swap(a, mark, 0) or self._swap(b, mark, 0)


# The best row of equal texts has the smallest (minus_points, no_id, keep_id, keep_row).
BEST = ["minus_points", "no_id", "keep_id", "keep_row"]


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What the index needs of each row, written once: the texts are read a single time."""
    bare = F.regexp_replace(whole(F.col(text)), SPACE, "")
    return materialize(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(doc_id).isNull().alias("no_id"),
        (-F.length(whole(F.col(text)))).alias("minus_points"), F.sha2(bare, 256).alias("digest")))


def _refreshed(key, new: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    """One bucket with new or withdrawn digests worked in. The row without a digest holds its filter."""
    columns = ["digest", *BEST, "copies"]
    rows = lambda df: zip(*(df[c].tolist() for c in columns))
    content = {digest: [*best, copies] for digest, *best, copies in rows(stored[stored["digest"] != ""])}
    slots = stored.loc[stored["digest"] == "", "slots"].tolist()
    known = CuckooFilter(bytes(slots[0])) if slots else CuckooFilter.of(content)
    for digest, *best, copies in rows(new):
        held = content.get(digest) if digest in known else None
        if copies < 0:
            if held is not None:
                del content[digest]
                known.remove(digest)
        elif held is not None:
            content[digest] = [*min(held[:4], best), held[4] + copies]
        else:
            content[digest] = [*best, copies]
            if not known.add(digest):
                known = CuckooFilter.of(content, 2 * (known.mask + 1))
    nothing = type(next(iter(content.values()))[2])() if content else (new if len(new) else stored)["keep_id"].iloc[0]
    out = pd.DataFrame([[d, *r, None] for d, r in content.items()] + [["", 0, False, nothing, 0, 0, known.slots.tobytes()]],
                       columns=[*columns, "slots"])
    return out.assign(bucket=key[0], buckets=(new if len(new) else stored)["buckets"].iloc[0])


def _refresh(index: DataFrame | None, changes: DataFrame, added: int) -> DataFrame:
    """The index after changes: one row per digest with its best row and its number of copies, below 0 if withdrawn."""
    id_type = changes.schema["keep_id"].dataType.simpleString()
    schema = (f"buckets int, bucket int, digest string, minus_points int, no_id boolean, keep_id {id_type}, keep_row long, "
              "copies long, slots binary")
    stored, live = (0, 0) if index is None else index.agg(F.max("buckets"), F.count_if(F.col("digest") != "")).first()
    buckets = stored or 1
    while buckets * BUCKET_ROWS < live + added:
        buckets *= 2
    dealt = {"buckets": F.lit(buckets), "bucket": F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")}
    if index is None:
        index = changes.sparkSession.createDataFrame([], schema)
    elif buckets != stored:
        # Digests move to other buckets; without a filter there, one is built from them.
        index = index.where("digest <> ''").withColumns(dealt)
    changes = changes.withColumns(dealt).groupBy("bucket")
    return materialize(changes.cogroup(index.withColumn("keep_row", F.lit(-1).cast("long")).groupBy("bucket"))
                       .applyInPandas(_refreshed, schema))


def add(rows: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """The index with these rows (see fingerprints) added; without one, a new index."""
    # A null id is replaced, because pandas would turn a column with nulls into inexact numbers.
    keep_id = F.coalesce("doc_id", F.lit(0).cast(rows.schema["doc_id"].dataType)).alias("keep_id")
    best = F.min(F.struct("minus_points", "no_id", keep_id, F.col("row").alias("keep_row"))).alias("best")
    share = F.pmod(F.col("row"), F.lit(SHARES)).alias("share")
    changes = rows.groupBy("digest", share).agg(best, F.count("*").alias("copies"))
    return _refresh(index, changes.select("digest", "best.*", "copies"), rows.count())


def withdraw(rows: DataFrame, index: DataFrame) -> DataFrame:
    """The index without the texts of these rows, all copies included; texts that aren't live change nothing."""
    none = index.where("digest <> ''").select("minus_points", "no_id", "keep_id", "keep_row").schema
    gone = rows.select("digest").distinct().select("digest", *[F.lit(0).cast(f.dataType).alias(f.name) for f in none])
    return _refresh(index, gone.withColumn("copies", F.lit(-1).cast("long")), 0)


def members(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Per row: doc_id, keep_id (the row of its text that stays), group_size, kept and digest.
    Rows whose text isn't live are left out."""
    held = index.where("digest <> ''").select(
        "digest", F.when(~F.col("no_id"), F.col("keep_id")).alias("keep_id"), "keep_row", F.col("copies").alias("group_size"))
    total = held.agg(F.coalesce(F.sum("group_size"), F.lit(0))).first()[0]
    often = F.broadcast(held.where(F.col("group_size") * OFTEN > total))
    met = rows.join(often, "digest").unionByName(
        rows.join(often.select("digest"), "digest", "left_anti").join(held, "digest"))
    return met.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one of its exact copies that stays."""
    rows = fingerprints(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return members(rows, add(rows)).withColumnRenamed("digest", "text_sha256")
