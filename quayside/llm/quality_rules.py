"""Quality rules: per-text measures and line frequency across documents.

Each text is measured by itself (length, symbols, repeated lines and repeated
eight-word windows). Across documents, every normalised line is hashed and
counted per host; lines that stand beside more than a twentieth of the host's
different bodies are boilerplate, so the verdict is alike at every table size.
In small hosts it takes more than ``max_docs`` bodies. Boilerplate is taken out,
and documents with too little left are rejected.

A document's body is what it doesn't share with more than a hundredth of its
host's documents (in small hosts, more than ``max_docs``), told by the first
words of its longest line. Copies of one document have no body or nearly always
the same one, so a much-copied text isn't mistaken for boilerplate, and headers
and footers may have any length.

Everything runs as DataFrame expressions. Counts are combined before each
shuffle, so one very common line or one host with most rows costs one row per
task. Null texts count as empty, null hosts count as the host with the empty name, rows that repeat a
document count as documents, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.text import SPACE, SPACED_WORD, count_spaced_words, exploded, normalised_line, whole
from quayside.session import materialize

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Boilerplate stands on more than this share of a host's pages, and on more than MIN_DOCS.
MAX_PERCENT_OF_HOST = 5
MIN_DOCS = 3
#: A line on more than this share of a host's documents, and on more than MIN_DOCS, is no page's own text.
COMMON_PERCENT = 1
MIN_SHARE_LEFT = 0.5
OPENING_WORDS = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the five measures of each text: words, their characters, symbols,
    repeated lines, and words inside eight-word windows that occur again."""
    t = whole(F.col(text))
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(SPACED_WORD))
    df = docs.withColumns({
        "n_words": count_spaced_words(F.col(text)),
        "word_chars": F.length(F.regexp_replace(t, SPACE, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(t, r"[^#*$%&|<>]+", "")).cast("long"),
        "_lines": lines,
        "_words": F.filter(F.split(t, SPACE), lambda w: w != ""),
    })
    n = F.size("_words")
    df = df.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(n >= WINDOW, F.transform(
            F.sequence(F.lit(1), n - (WINDOW - 1)),
            lambda i: F.xxhash64(F.slice(F.col("_words"), i, WINDOW)))).otherwise(F.array().cast("array<bigint>")),
    }).drop("_lines", "_words")
    # Only texts with a repeated window need its positions.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn("_sorted", F.when(repeats, F.array_sort(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")

    def same(i: Column, h: Column) -> Column:
        return F.coalesce(F.get(F.col("_sorted"), i)["h"] == h, F.lit(False))

    df = df.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: same(i - 1, x["h"]) | same(i + 1, x["h"])), lambda x: x["i"]))).drop("_sorted")
    covered = F.transform("_starts", lambda s, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get(F.col("_starts"), i + 1) - s, F.lit(WINDOW))))
    return df.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long")).drop("_starts")


def hashed_lines(text: Column) -> Column:
    """Each line with a word: the hash of its normal form, its number of words and the hash of its first ones."""
    lines = F.filter(F.transform(F.split(whole(text), "\n"), normalised_line), lambda line: line != "")
    return F.transform(lines, lambda line: F.struct(
        F.xxhash64(line).alias("line"), count_spaced_words(line).alias("words"),
        F.xxhash64(F.substring_index(line, " ", OPENING_WORDS)).alias("opening")))


def with_shared_lines(docs: DataFrame, max_docs: int = MIN_DOCS) -> DataFrame:
    """Add to docs (doc_id, host, lines: see hashed_lines) ``shared``, those of its lines that more than
    max_docs documents of the host carry, and ``body``, which tells its own text from others (null if too
    short). Lines on more than COMMON_PERCENT of the host's documents as well are not its own text."""
    once = exploded(docs, ["doc_id", "host"], F.array_distinct(F.transform(
        "lines", lambda x: F.struct(x["line"].alias("line")))))
    hosts = docs.groupBy("host").agg(F.count("*").alias("host_docs"))
    counts = (once.groupBy("host", "line").agg(F.count("*").alias("docs")).where(F.col("docs") > max_docs)
              .join(hosts, "host")
              .select("host", "line", (100 * F.col("docs") > COMMON_PERCENT * F.col("host_docs")).alias("is_common")))
    shared = (once.join(counts, ["host", "line"]).groupBy("doc_id")
              .agg(F.collect_set("line").alias("shared"), F.collect_set(F.when(F.col("is_common"), F.col("line"))).alias("common")))
    own = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("common", x["line"]), F.lit(False)))
    n_own = F.aggregate("own", F.lit(0).cast("long"), lambda a, x: a + x["words"])
    longest = F.array_max(F.transform("own", lambda x: F.struct(x["words"], x["opening"].alias("opening"))))
    return (docs.join(shared, "doc_id", "left").withColumn("own", own)
            .withColumn("body", F.when(n_own >= MIN_WORDS, longest["opening"])).drop("own", "common"))


def boilerplate_lines(docs: DataFrame, max_docs: int = MIN_DOCS) -> DataFrame:
    """(host, line) of the lines that stand beside more than MAX_PERCENT_OF_HOST of a host's
    different bodies, and more than max_docs. ``docs`` has host, shared and body (see with_shared_lines)."""
    bodies = docs.where("body is not null")
    hosts = bodies.select("host", "body").distinct().groupBy("host").agg(F.count("*").alias("all_bodies"))
    return (bodies.select("host", "body", F.explode("shared").alias("line")).distinct()
            .groupBy("host", "line").agg(F.count("*").alias("bodies"))
            .where(F.col("bodies") > max_docs).join(hosts, "host")
            .where(100 * F.col("bodies") > MAX_PERCENT_OF_HOST * F.col("all_bodies")).select("host", "line"))


def base_failed() -> Column:
    """Too short, or too many words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def kept(words_left: Column) -> Column:
    """Not failed by its own measures, nor depleted once boilerplate lines are gone."""
    depleted = (words_left < MIN_WORDS) | (words_left < MIN_SHARE_LEFT * F.col("n_words"))
    return ~base_failed() & ~depleted


def _key(doc_id: Column, text: Column, host: Column) -> Column:
    """Tells documents apart in joins; unlike a null id by itself, it equals itself."""
    return F.struct(doc_id.alias("id"), F.xxhash64(text, host).alias("content"))


def _verdicts(docs: DataFrame, doc_id: str, text: str, host: str, max_docs: int) -> DataFrame:
    """The result of judge with the document's key (see _key) as doc_id."""
    measured = with_measures(docs.select(_key(F.col(doc_id), F.col(text), F.col(host)).alias("doc_id"), F.col(text).alias("text"),
                                         F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host")))
    measured = measured.select("doc_id", "host", *MEASURES, hashed_lines(F.col("text")).alias("lines"))
    # Written first: the boilerplate lines and the verdict both need it.
    measured = materialize(with_shared_lines(measured, max_docs))
    found = (measured.select("doc_id", "host", F.explode("shared").alias("line"))
             .join(boilerplate_lines(measured, max_docs), ["host", "line"])
             .groupBy("doc_id").agg(F.collect_set("line").alias("boilerplate")))
    gone = F.aggregate(F.filter("lines", lambda x: F.array_contains("boilerplate", x["line"])),
                       F.lit(0).cast("long"), lambda a, x: a + x["words"])
    return (measured.join(found, "doc_id", "left")
            .withColumn("words_left", F.col("n_words") - F.coalesce(gone, F.lit(0)))
            .select("doc_id", *MEASURES, base_failed().alias("base_failed"), kept(F.col("words_left")).alias("kept"),
                    "boilerplate", "words_left"))


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
          max_docs: int = MIN_DOCS) -> DataFrame:
    """One row per document: doc_id, the measures, base_failed, kept, the hashes of its
    boilerplate lines (null if none) and words_left without them."""
    return _verdicts(docs, doc_id, text, host, max_docs).withColumn("doc_id", F.col("doc_id.id"))


def clean_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                    max_docs: int = MIN_DOCS) -> DataFrame:
    """The documents that pass, with all their columns and without their boilerplate lines."""
    # Written first: a filter on the verdict would otherwise repeat all measures.
    verdict = materialize(_verdicts(docs, doc_id, text, host, max_docs).select("doc_id", "kept", "boilerplate"))
    good = verdict.where("kept").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("key"), "boilerplate")
    # Input columns are kept in a struct, so that any names may occur among them.
    rows = docs.select(F.struct("*").alias("row"), _key(docs[doc_id], docs[text], docs[host]).alias("key")).join(good, "key")
    old = F.col("row")[text]
    lines = F.filter(F.split(old, "\n"), lambda line: ~F.array_contains(
        "boilerplate", F.xxhash64(normalised_line(line))))
    left = F.when(F.col("boilerplate").isNull(), old).otherwise(F.array_join(lines, "\n"))
    return rows.select(*[(left if c == text else F.col("row")[c]).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(spark.read.parquet(f"{base_dir}/documents.parquet")).drop("boilerplate", "words_left")
