"""Benchmark decontamination with an FM-index per shard of the training texts.

Texts are cut into plain words (lower-cased ASCII) and packed into shards of
about a million words. Each shard gets an FM-index: its words in the order of
the suffixes that follow them, held in a wavelet matrix that answers "how often
does word w occur before position p", and every sixteenth suffix position. Test
phrases are found by backward search, all at once, and located by walking to
the nearest sampled position.

A phrase is any ten consecutive words of a test item, or the whole item if it
is shorter. The words inside an occurrence are hit, and overlapping occurrences
merge into spans, which can be cut out of the texts.

Test items go to every task as word hashes, in parts of about ``PART_BYTES`` of
text. Usually there is one part. With more, the texts are searched once for each,
and what was found is merged by row.

Null and empty texts and items have no words. Repeated rows are handled one by
one, and ids may be null. A very long text is a shard by itself.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quayside.llm.batches import ROWS, slices, word_hashes
from quayside.llm.text import count_plain_words
from quayside.session import materialize

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
PHRASE = 10
SHARD_WORDS = 1 << 20
SAMPLE = 16
#: Bytes of test items that are sent to a task together; an item is never split.
PART_BYTES = 64 << 20
#: Phrases that are searched for at once.
BATCH_PHRASES = 1 << 19


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


def suffix_order(s: np.ndarray, bits: int) -> np.ndarray:
    """Start positions of all suffixes of s in sorted order. The first sort looks at as many
    symbols as fit into 62 bits; each later one doubles that for suffixes that are still equal."""
    n, h = len(s), 62 // bits
    padded, key = np.concatenate([s, np.zeros(h, dtype=np.int64)]), np.zeros(n, dtype=np.int64)
    for j in range(h):
        key = (key << bits) | padded[j:n + j]
    order = np.argsort(key)
    slots, key, rank = np.arange(n), key[order], np.empty(n + 1, dtype=np.int64)
    rank[n] = -1
    while True:
        opens = np.concatenate([[True], key[1:] != key[:-1], [True]])
        rank[order[slots]] = np.maximum.accumulate(np.where(opens[:-1], slots, 0))
        slots = slots[~(opens[:-1] & opens[1:])]
        if not len(slots):
            return order
        at = order[slots]
        key = rank[at] * (n + 1) + rank[np.minimum(at + h, n)] + 1
        by = np.argsort(key)
        order[slots], key, h = at[by], key[by], 2 * h


class BitRank:
    """Bits with the number of ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(16 - len(packed) % 8, dtype=np.uint8)]).view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class FMIndex:
    """Index over the word hashes of a shard, in which 0 parts the documents."""

    def __init__(self, hashed: np.ndarray, is_word: np.ndarray):
        self.vocabulary, ids = np.unique(hashed[is_word], return_inverse=True)
        s = np.zeros(len(hashed), dtype=np.int64)
        s[is_word] = ids + 1
        bits = max(1, len(self.vocabulary).bit_length())
        order = suffix_order(s, bits)
        self.size = len(s)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(s, minlength=len(self.vocabulary) + 1))])
        rest, self.levels = s[order - 1].astype(np.int32), []
        # The first word of a document is always sampled, so no walk leaves its document.
        sampled = (order % SAMPLE == 0) | (rest == 0)
        self.is_sampled, self.samples = BitRank(sampled), order[sampled]
        for level in reversed(range(bits)):
            ones = (rest >> level & 1).astype(bool)
            self.levels.append((level, BitRank(ones), len(ones) - int(ones.sum())))
            rest = np.concatenate([rest[~ones], rest[ones]])
        # Where the first occurrence of each symbol ends up in the last level.
        self.first = np.zeros(len(self.vocabulary) + 1, dtype=np.int64)
        symbols, starts = np.unique(rest, return_index=True)
        self.first[symbols] = starts

    def _step(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Row of the first suffix that begins with symbol and goes on with a suffix from row at on."""
        for level, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where(symbol >> level & 1, zeros + ones, at - ones)
        return self.smaller[symbol] + at - self.first[symbol]

    def _symbol(self, at: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(at)
        for level, bits, zeros in self.levels:
            one, ones = bits[at], bits.ones(at)
            symbol |= one.astype(np.int64) << level
            at = np.where(one, zeros + ones, at - ones)
        return symbol

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence. phrases holds word hashes, each row aligned to the right."""
        if not len(self.vocabulary) or not len(phrases):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        symbols = np.searchsorted(self.vocabulary, phrases).clip(max=len(self.vocabulary) - 1)
        known = (self.vocabulary[symbols] == phrases) | (np.arange(PHRASE) < PHRASE - lengths[:, None])
        which = np.flatnonzero(known.all(axis=1))
        low, high = np.zeros(len(which), np.int64), np.full(len(which), self.size)
        for j in range(1, PHRASE + 1):
            more = np.flatnonzero(lengths[which] >= j)
            symbol = symbols[which[more], -j] + 1
            low[more], high[more] = self._step(symbol, low[more]), self._step(symbol, high[more])
            which, low, high = (x[low < high] for x in (which, low, high))
        count = high - low
        row = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
        position, walking, steps = np.zeros(len(row), np.int64), np.arange(len(row)), 0
        while len(walking):
            there = self.is_sampled[row]
            position[walking[there]] = self.samples[self.is_sampled.ones(row[there])] + steps
            walking, row, steps = walking[~there], row[~there], steps + 1
            row = self._step(self._symbol(row), row)
        return np.repeat(which, count), position


class Items(NamedTuple):
    """Test items: their ids, the word hashes of all of them in a row, and how many each has."""
    names: list[str]
    words: np.ndarray
    lengths: np.ndarray

    def phrases(self, batch: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Batches of phrases: their word hashes (aligned to the right), their lengths and their items."""
        windows = np.where(self.lengths > 0, np.maximum(self.lengths - PHRASE + 1, 1), 0)
        until, begins = np.cumsum(windows), np.cumsum(self.lengths) - self.lengths
        for at in range(0, int(windows.sum()), batch):
            window = np.arange(at, min(at + batch, until[-1]))
            item = np.searchsorted(until, window, side="right")
            size = np.minimum(self.lengths[item], PHRASE)
            stop = begins[item] + window - until[item] + windows[item] + size
            place = stop[:, None] - np.arange(PHRASE, 0, -1)
            used = np.arange(PHRASE) >= PHRASE - size[:, None]
            yield np.where(used, self.words[np.where(used, place, 0)], np.uint64(0)), size, item


def _search_shard(ids: list, words: list[np.ndarray], items: Items) -> pd.DataFrame:
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths + 1) - lengths - 1
    is_word = np.ones(lengths.sum() + len(words), dtype=bool)
    is_word[starts + lengths] = False
    hashed = np.zeros(len(is_word), dtype=np.uint64)
    hashed[is_word] = np.concatenate(words)
    index, parts = FMIndex(hashed, is_word), [np.zeros((3, 0), np.int64)]
    for table, sizes, owners in items.phrases(BATCH_PHRASES):
        phrase, start = index.find(table, sizes)
        parts.append(np.stack([start, start + sizes[phrase], owners[phrase]]))
    start, stop, item = np.concatenate(parts, axis=1)
    doc = np.searchsorted(starts, start, side="right") - 1
    by = np.lexsort((start, doc))
    found = pd.DataFrame({"doc": doc[by], "start": (start - starts[doc])[by], "stop": (stop - starts[doc])[by], "item": item[by]})
    spans, matched = [None] * len(ids), [None] * len(ids)
    for d, rows in found.groupby("doc"):
        reach = rows["stop"].cummax().shift(fill_value=-1)
        merged = rows.groupby((rows["start"] > reach).cumsum()).agg({"start": "min", "stop": "max"})
        spans[d] = merged.to_dict("records")
        matched[d] = sorted({items.names[i] for i in rows["item"].unique()})
    return pd.DataFrame({"doc_id": ids, "n_words": lengths, "spans": spans, "items": matched})


def _search(items: Items):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, words, size = [], [], 0
        for df in slices(batches):
            for doc_id, text in zip(df["doc_id"], df["text"]):
                ids.append(doc_id)
                words.append(word_hashes(words_of(text)))
                size += len(words[-1]) + 1
                if size >= SHARD_WORDS:
                    yield _search_shard(ids, words, items)
                    ids, words, size = [], [], 0
        if ids:
            yield _search_shard(ids, words, items)
    return run


def item_parts(items: DataFrame, item_id: str = "item_id", item_text: str = "text") -> Iterator[Items]:
    """All test items, in parts of about PART_BYTES that are read one after another; at least one part."""
    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("id") + F.coalesce(F.octet_length("text"), F.lit(0)))).first()[0] or 0
    n = -(-size // PART_BYTES) or 1
    for part in range(n):
        chosen = rows if n == 1 else rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == part)
        names, words = [], [np.zeros(0, np.uint64)]
        for r in chosen.toLocalIterator():
            names.append(r["id"])
            words.append(word_hashes(words_of(r["text"])))
        yield Items(names, np.concatenate(words), np.array([len(w) for w in words[1:]], dtype=np.int64))


def _found(docs: DataFrame, items: Items) -> DataFrame:
    """The result of find_items for one part of the items; docs has doc_id and text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(_search(items), f"doc_id {kind}, n_words long, "
                            "spans array<struct<start: long, stop: long>>, items array<string>")


def _merged(spans: Column) -> Column:
    """The unions of touching or overlapping spans, in order."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        wider = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        joins = (F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["stop"])
        return F.when(joins, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider))).otherwise(F.array_append(done, span))
    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start: bigint, stop: bigint>>"), add)


def _found_in_parts(rows: DataFrame, first: Items, others: Iterator[Items]) -> DataFrame:
    """(doc_id, spans, items) of the rows that hold test items, from all parts. doc_id must be unique."""
    found = None
    for part in itertools.chain([first], others):
        # Written each time, so that the driver holds one part of the items only.
        more = materialize(_found(rows, part).where("spans is not null").drop("n_words"))
        found = more if found is None else found.unionAll(more)
    return (found.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"),
                                        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .withColumn("spans", _merged(F.col("spans"))))


def _numbered(docs: DataFrame) -> DataFrame:
    """Every row of docs as a struct, with a number of its own; written, so that the numbers stay."""
    return materialize(docs.select(F.monotonically_increasing_id().alias("n"), F.struct("*").alias("row")))


def find_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, the merged word spans [start, stop) that
    occur in test items, and the ids of those items; both null if there are none."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    parts = item_parts(items, item_id, item_text)
    first, second = next(parts), next(parts, None)
    if second is None:
        return _found(docs, first)
    rows = _numbered(docs)
    found = _found_in_parts(rows.select(F.col("n").alias("doc_id"), "row.text"), first, itertools.chain([second], parts))
    return (rows.join(found.withColumnRenamed("doc_id", "n"), "n", "left")
            .select("row.doc_id", count_plain_words(F.col("row.text")).alias("n_words"), "spans", "items"))


def cut_words(text: str, spans: list) -> str:
    """The text without the plain words of the spans and what stands between them."""
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in WORD.finditer(raw.lower())]
    kept, at = [], 0
    for span in spans:
        kept.append(raw[at:places[span["start"]][0]])
        at = places[span["stop"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode("utf-8", "surrogatepass")


def _remove(items: Items, text: str):
    def cut(rows: list[pa.RecordBatch], words: list[np.ndarray]) -> pa.Table:
        table = pa.Table.from_batches(rows)
        spans = _search_shard(list(range(len(words))), words, items)["spans"]
        texts = [t.as_py() if s is None else cut_words(t.as_py(), s) for t, s in zip(table[text], spans)]
        at = table.schema.get_field_index(text)
        return table.set_column(at, table.schema.field(at), pa.array(texts, table.schema.field(at).type))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, words = [], []
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, b.num_rows, ROWS)):
            rows.append(batch)
            words += [word_hashes(words_of(t.as_py())) for t in batch[text]]
            if sum(map(len, words)) >= SHARD_WORDS:
                yield from cut(rows, words).to_batches()
                rows, words = [], []
        if rows:
            yield from cut(rows, words).to_batches()
    return run


@F.udf(StringType(), useArrow=True)
def _cut(text: str | None, spans: list | None) -> str | None:
    return cut_words(text, spans) if spans else text


def remove_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text") -> DataFrame:
    """All rows and columns of docs, with the words that occur in test items cut out of the texts."""
    parts = item_parts(items, item_id, item_text)
    first, second = next(parts), next(parts, None)
    if second is None:
        return docs.mapInArrow(_remove(first, text), docs.schema)
    rows = _numbered(docs)
    found = _found_in_parts(rows.select(F.col("n").alias("doc_id"), F.col("row")[text].alias("text")), first, itertools.chain([second], parts))
    rows = rows.join(found.withColumnRenamed("doc_id", "n"), "n", "left")
    rows = rows.withColumn("cut", _cut(F.col("row")[text], "spans"))
    return rows.select(*[(F.col("cut") if c == text else F.col("row")[c]).alias(c) for c in docs.columns])


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those inside test phrases, and the test items it contains."""
    found = find_items(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["stop"] - s["start"])
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (found.withColumn("n_hit", F.coalesce(hit, F.lit(0).cast("long")))
            .select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))
