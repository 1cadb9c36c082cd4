"""Line dedup: remove passages of three or more lines that already occurred.

Every three consecutive lines with words form a window. Windows are hashed and
grouped across the whole table. The first occurrence (smallest document id,
then position) stays; the lines covered by later ones are removed, overlapping
windows being merged into one span. Lines are compared in lower case with
single spaces; lines without words are skipped when windows are formed.

DataFrame expressions only. The first occurrence of a window is a minimum that
is combined before the shuffle, so a window that a third of all documents
share is one row per task. Texts with fewer than three lines, null and empty
texts stay as they are; a very long text is one row of its windows' hashes. Rows
that are equal in id and text count as one document, others are separate even
if their id is the same or null. A null id comes before all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.spans import by_document, merged_spans
from quayside.llm.text import exploded, normalised_line, whole

LINES = 3


def _document(doc_id: str, text: str) -> Column:
    """A document's place in the order of all. As a struct it compares null ids like any other."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")).alias("doc_id")


def line_windows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = LINES) -> DataFrame:
    """(doc_id, window, start, stop): each window's hash and its line range [start, stop), from 0.
    Here and below, doc_id is a struct of the document's id and a hash of its text."""
    hashed = F.filter(F.transform(F.split(whole(F.col(text)), "\n"), lambda line, i: F.struct(
        i.alias("i"), normalised_line(line).alias("line"))), lambda x: x["line"] != "")
    lines = docs.select(_document(doc_id, text), F.transform(
        hashed, lambda x: F.struct(x["i"].alias("i"), F.xxhash64(x["line"]).alias("h"))).alias("lines"))
    row = F.col("lines")
    windows = F.transform(F.sequence(F.lit(0), F.size(row) - size), lambda k: F.struct(
        F.xxhash64(*[F.get(row, k + j)["h"] for j in range(size)]).alias("window"),
        F.get(row, k)["i"].alias("start"), (F.get(row, k + (size - 1))["i"] + 1).alias("stop")))
    return exploded(lines, ["doc_id"], F.when(F.size("lines") >= size, windows))


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = LINES) -> DataFrame:
    """(doc_id, spans): per document the merged line ranges that repeat earlier windows, in order."""
    windows = line_windows(docs, doc_id, text, size)
    first = (windows.groupBy("window").agg(F.min(F.struct("doc_id", "start", "stop")).alias("first"),
                                           F.count("*").alias("n"))
             .where("n > 1").select("window", "first"))
    same = F.col("doc_id") == F.col("first.doc_id")
    later = (windows.join(first, "window")
             .where(~same | (F.col("start") > F.col("first.start")))
             # A window that overlaps its own first occurrence gives up only what lies behind it.
             .select("doc_id", F.when(same, F.greatest("start", F.col("first.stop")))
                     .otherwise(F.col("start")).alias("start"), "stop"))
    return by_document(merged_spans(later))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          size: int = LINES) -> DataFrame:
    """Every row of docs with its repeated passages removed from the text, plus
    ``removed_spans``: the line ranges taken out (null where there are none). An
    input column of that name is replaced."""
    spans = repeated_spans(docs, doc_id, text, size)
    rows = docs.select(F.struct("*").alias("row"), _document(doc_id, text))
    joined = rows.join(spans, "doc_id", "left")
    lines = F.split(F.col("row")[text], "\n")
    joined = joined.withColumn("lines", F.when(F.col("spans").isNotNull(), lines))
    cut, kept = F.col("spans"), F.col("lines")

    def between(k):
        """The lines between the k-th span and the one before."""
        start, stop = F.coalesce(F.get(cut, k - 1)["stop"], F.lit(0)), F.coalesce(F.get(cut, k)["start"], F.size(kept))
        return F.slice(kept, start + 1, stop - start)

    gaps = F.transform(F.sequence(F.lit(0), F.size(cut)), between)
    shorter = F.when(cut.isNull(), F.col("row")[text]).otherwise(F.array_join(F.flatten(gaps), "\n"))
    return joined.select(*[(shorter if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c != "removed_spans"],
                         cut.alias("removed_spans"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages of three or more lines that an earlier one has."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(docs)
