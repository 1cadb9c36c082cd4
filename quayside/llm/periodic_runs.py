"""Periodic runs: passages that repeat one piece of text over and over.

A run is a stretch of consecutive words with smallest period q (words q apart
are identical) that is at least 24 words and three periods long and that no
neighbouring word continues. Of a run the first q words stay, the rest goes.

Method: a sparse dynamic program over diagonals. A diagonal is a lag q, and its
length grows while each next word equals the one q words before. Comparing a
word with all its earlier occurrences costs the square of the text where one
word is repeated, so a word looks back from its context, the k words that begin
with it, and only to the nearest earlier occurrence of that context. Inside a
run with a period of at most k this nearest one lies exactly one period back: a
nearer one would give the run a smaller period. So one diagonal is active at a
time; when the lag changes, it ends, and if it is long enough it is a run.
Contexts of 16 words find periods up to 16, contexts of 32 those up to 32, and
so on; a longer context is only looked at where both its halves repeat. Texts
without repetition end after the first pass, and any text of n words takes n log n steps.

Each text is handled by itself, whole, in slices of a few hundred texts, so one
very long text bounds the memory. Words and contexts are compared by 64-bit
hashes. Null and empty texts have no words and no runs. Every row is answered by
itself: repeated rows, ties and null ids are nothing special. Other columns of
the table aren't read, so their names can't clash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import slices, word_hashes
from quayside.llm.text import SPACE

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Every run has 16 words that stand again one period later: 24 - q for short periods, 2 q for longer ones.
CONTEXT = 16
PIECE = re.compile(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two neighbouring contexts."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def runs_of(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Runs in texts that stand one behind the other: rows of (first word, length, period).

    words has a hash per word, sizes the number of words of each text. First words count from the first text on.
    """
    stops = np.repeat(np.cumsum(sizes), sizes)
    # The text's number goes into the hash, so that only words of one text are equal.
    context = _joined(words, np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes))
    k = 1
    while k < CONTEXT:
        context, k = _joined(context[:-k], context[k:]), 2 * k
    at = np.flatnonzero(np.arange(len(context)) + k <= stops[:len(context)])
    context, found, shortest = context[at], [], 0
    while len(at):
        order = np.argsort(context, kind="stable")
        same = context[order[1:]] == context[order[:-1]]
        later, earlier = order[1:][same], order[:-1][same]
        lag = np.zeros(len(at), dtype=np.int64)
        lag[later] = at[later] - at[earlier]
        active = (lag > shortest) & (lag <= k)
        word, period = at[active], lag[active]
        if len(word):
            begins = np.flatnonzero(np.r_[True, (np.diff(word) != 1) | (np.diff(period) != 0)])
            steps, period = np.diff(np.r_[begins, len(word)]), period[begins]
            length = steps + k - 1 + period
            enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.stack([word[begins] - period, length, period], axis=1)[enough])
        repeats = np.zeros(len(at), dtype=bool)
        repeats[later] = repeats[earlier] = True
        at, context = at[repeats], context[repeats]
        half = np.searchsorted(at, at + k)
        both = half < len(at)
        both[both] = (at[half[both]] == at[both] + k) & (at[both] + 2 * k <= stops[at[both]])
        at, context = at[both], _joined(context[both], context[half[both]])
        shortest, k = k, 2 * k
    rows = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _collapse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for df in slices(batches):
        texts = [t or "" for t in df["text"]]
        words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        flat = [w for text in words for w in text]
        runs = runs_of(word_hashes(flat), sizes) if len(flat) >= LEAST_WORDS else np.zeros((0, 3), dtype=np.int64)
        firsts = np.cumsum(sizes) - sizes
        of_text = np.searchsorted(firsts, runs[:, 0], side="right") - 1
        found: list[list[dict]] = [[] for _ in texts]
        for i, (start, length, period) in zip(of_text.tolist(), runs.tolist()):
            found[i].append({"start": start - int(firsts[i]), "length": length, "period": period})
        for i in set(of_text.tolist()):
            pieces = PIECE.findall(texts[i])
            lead = texts[i][:len(texts[i]) - sum(map(len, pieces))]
            gone = bytearray(len(pieces))
            for r in found[i]:
                size = r["length"] - r["period"]
                gone[r["start"] + r["period"]:r["start"] + r["length"]] = b"\x01" * size
            texts[i] = lead + "".join(p for p, g in zip(pieces, gone) if not g)
        yield pd.DataFrame({"doc_id": df["doc_id"], "n_words": sizes, "runs": found,
                            "text": [None if t is None else new for t, new in zip(df["text"], texts)]})


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: doc_id, n_words, its runs (word number, length, period; in order), and the
    text with each run cut to its first period. White space behind words that stay is kept."""
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        _collapse, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def run_report(collapsed: DataFrame) -> DataFrame:
    """One row per row of collapse_runs: number of runs, the run with most repetitions (then the
    first, then that with the smallest period), and digests of all runs and of the words left."""
    more = lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = collapsed.withColumn("best", F.when(F.size("runs") > 0, F.reduce("runs", F.get("runs", F.lit(0)), more)))
    left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " "))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"), F.col("best.length").alias("length"), F.col("best.period").alias("period"),
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2(left, 256).alias("collapsed_sha256"))
