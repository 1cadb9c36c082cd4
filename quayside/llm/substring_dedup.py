"""Substring dedup: remove passages that already occurred in the corpus.

Passages are often pasted into the middle of a line, so lines are cut further
into phrases: a phrase ends after a word if a hash of that word and the one
before is a multiple of ``PHRASE_WORDS``. The same passage is thus cut the same
way wherever it stands. Every two neighbouring phrases form a unit, and so does
every whole line; they are compared in lower case and by words. Digests of units are grouped across the table; the
first occurrence (smallest document id, then position) stays. Later ones are
merged into spans of words, and spans of at least ``MIN_WORDS`` are removed.
Whole lines that occurred before are removed however short they are.

The first occurrence of a unit is a minimum that is combined before the
shuffle. Null and empty texts stay as they are. Rows with equal ids count as
one document and must have equal texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.batches import slices, word_hashes

PHRASE_WORDS = 5
MIN_WORDS = 20
WORD = re.compile(r"[^\x20\x09-\x0D]+")

_ODD = np.random.default_rng(7).integers(0, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def _digests(h: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One digest per stretch of word hashes between two edges."""
    place = np.arange(len(h)) - np.repeat(edges[:-1], np.diff(edges))
    return np.add.reduceat((h ^ (h >> np.uint64(31))) * (_ODD[place % 64] + (place // 64 * 2).astype(np.uint64)), edges[:-1])


def units(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(digest, start, stop) of every unit of a text, in words. Whole lines have odd digests, phrases even ones."""
    lines = [line.split() for line in text.encode("utf-8", "surrogatepass").lower().split(b"\n")] if text else []
    words = [w for line in lines for w in line]
    if not words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = word_hashes(words)
    anchor = h[1:] * _ODD[0] + h[:-1] * _ODD[1]
    ends = np.flatnonzero((anchor >> np.uint64(20)) % np.uint64(PHRASE_WORDS) == 0) + 2
    edges = np.unique(np.concatenate([[0], ends, [len(words)]]))
    digest = _digests(h, edges)
    if len(edges) > 2:
        digest = (digest[:-1] ^ (digest[:-1] >> np.uint64(29))) * _ODD[2] + digest[1:]
    breaks = np.cumsum([0, *(len(line) for line in lines if line)])
    both = np.concatenate([digest & ~np.uint64(1), _digests(h, breaks) | np.uint64(1)])
    return (both.view(np.int64), np.concatenate([edges[:len(digest)], breaks[:-1]]),
            np.concatenate([edges[-len(digest):], breaks[1:]]))


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for df in slices(batches):
        found = [units(t) for t in df["text"]]
        digest, start, stop = (np.concatenate(x) for x in zip(*found))
        yield pd.DataFrame({"digest": digest, "doc_id": df["doc_id"].repeat([len(f[0]) for f in found]).to_numpy(),
                            "start": start, "stop": stop})


def repeated_units(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, units): per document the units that occurred earlier, as word ranges
    [start, stop), and whether each is a whole line."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.mapInPandas(_units, f"digest long, doc_id {kind}, start int, stop int")
    first = (rows.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first"))
    later = rows.join(first, "digest").where("struct(doc_id, start) <> first")
    unit = F.struct("start", "stop", (F.col("digest").bitwiseAND(1) == 1).alias("line"))
    return later.groupBy("doc_id").agg(F.collect_list(unit).alias("units"))


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The unions of touching or overlapping ranges, in order."""
    done: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if done and start <= done[-1][1]:
            done[-1] = (done[-1][0], max(stop, done[-1][1]))
        else:
            done.append((start, stop))
    return done


def removed_spans(found: list[dict], min_words: int) -> list[tuple[int, int]]:
    """The word ranges to remove: merged units of at least min_words, and whole lines of any length."""
    long = [s for s in _merged([(u["start"], u["stop"]) for u in found]) if s[1] - s[0] >= min_words]
    return _merged(long + [(u["start"], u["stop"]) for u in found if u["line"]])


def cut_text(text: str, spans: list) -> tuple[str, list[dict]]:
    """The text without the word ranges, and their character offsets in the original."""
    places = [m.span() for m in WORD.finditer(text)]
    offsets = [{"start": places[start][0], "stop": places[stop - 1][1]} for start, stop in spans]
    edges = [0, *(x for o in offsets for x in (o["start"], o["stop"])), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), offsets


def _cut(min_words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in slices(batches):
            spans = [None if u is None else removed_spans(u, min_words) for u in df["units"]]
            done = [cut_text(t, s) if s else (t, None) for t, s in zip(df["text"], spans)]
            yield pd.DataFrame({"doc_id": df["doc_id"], "text": [d[0] for d in done], "removed": [d[1] for d in done]})
    return run


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             min_words: int = MIN_WORDS) -> DataFrame:
    """Every document with its repeated passages removed: doc_id, text, and ``removed``, the
    character ranges that were taken out of the original text (null if there are none)."""
    found = repeated_units(docs, doc_id, text)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.join(found, "doc_id", "left").mapInPandas(
        _cut(min_words), f"doc_id {kind}, text string, removed array<struct<start: int, stop: int>>")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
