"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact confirmation.

A document is the set of its five-word shingles (lower-cased ASCII, words
between white space). Documents with equal sets form one class, and only the
classes are compared:

1. A 256-value MinHash signature is cut into 42 bands of six values. Classes
   that share a band are candidates; a pair is missed with probability 3e-6 at
   similarity 0.80, and 2e-9 at 0.85.
2. Candidates' signatures are compared in batches of 32 values. After each one
   a pair is dropped if the posterior probability that it reaches the threshold
   has fallen below ``miss``.
3. The survivors' full shingle sets are compared.

Documents that are linked, directly or through others, form a component, and
only pairs in different components are compared. Each class first meets the
smallest one it shares a band with, then the smallest of each band. In large
groups of near copies that joins nearly all members. The few classes that are
still apart from a band's largest component are compared with the whole band in
blocks, within tasks, so no link between components is lost and no list of all
pairs of a group is ever made.

Null texts and texts without words have no shingles and are linked with
nothing. A text of fewer than five words is one shingle. Rows with equal ids
count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.llm.batches import slices, word_hashes
from quayside.llm.components import components
from quayside.session import materialize

SHINGLE = 5
BANDS, ROWS, VALUES, BATCH = 42, 6, 256, 32
THRESHOLD_PERCENT = 80
MISS = 1e-4
#: Signatures in a block, when a band is compared in blocks.
BLOCK = 1024

_rng = np.random.default_rng(20260101)
_XOR = _rng.integers(0, 2**32, VALUES, dtype=np.uint32)[:, None]
_MUL = _rng.integers(0, 2**32, VALUES, dtype=np.uint32)[:, None] | np.uint32(1)
_BAND = _rng.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_WORD = _rng.integers(0, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = [t.encode("utf-8", "surrogatepass").lower().split() if t else [] for t in texts]
    hashed = word_hashes([w for ws in words for w in ws] + [b""] * SHINGLE)
    n = len(hashed) - SHINGLE
    mixed = sum((hashed[j:n + j] * _WORD[j] for j in range(1, SHINGLE)), hashed[:n] * _WORD[0])
    mixed ^= mixed >> np.uint64(29)
    at = 0
    for ws in words:
        if 0 < len(ws) < SHINGLE:
            short = hashed[at:at + len(ws)] * _WORD[:len(ws)]
            yield short.sum(keepdims=True) + np.uint64(len(ws))
        else:
            yield np.unique(mixed[at:at + max(0, len(ws) - SHINGLE + 1)])
        at += len(ws)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Signature: for each of the permutations the smallest permuted hash."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 2**32 - 1, dtype=np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(least, ((low[i:i + 1024] ^ _XOR) * _MUL).min(axis=1), out=least)
    return least


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for df in slices(batches):
        rows = []
        for shingles in shingle_sets(df["text"]):
            if not len(shingles):
                rows.append((0, None, None, None))
                continue
            least = minhash(shingles)
            bands = (least[:BANDS * ROWS].reshape(BANDS, ROWS) * _BAND).sum(axis=1) + np.arange(BANDS, dtype=np.uint64)
            rows.append((len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(),
                         bands.view(np.int64), least.astype(np.uint8).tobytes()))
        yield pd.concat([df[["doc_id"]], pd.DataFrame(rows, columns=["n_shingles", "digest", "bands", "signature"])], axis=1)


def least_matches(threshold: float, miss: float) -> np.ndarray:
    """Matches needed after each batch: with fewer, a pair reaches the threshold with
    a posterior probability below miss (uniform prior; values are cut to their lowest 8 bits)."""
    t = threshold + (1 - threshold) / 256
    needed = []
    for n in range(BATCH, VALUES + 1, BATCH):
        below, m = 0.0, -1
        while below < miss:  # P(similarity >= t | m of n match) = P(Binomial(n + 1, t) <= m)
            m += 1
            below += comb(n + 1, m) * t**m * (1 - t)**(n + 1 - m)
        needed.append(m)
    return np.array(needed)


def _prune(needed: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in batches:
            left = np.arange(len(df))
            a, b = (np.frombuffer(b"".join(df[c]), np.uint8).reshape(-1, VALUES) for c in ("sig_a", "sig_b"))
            matches = np.zeros(len(df), dtype=int)
            for k, least in enumerate(needed):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches[left] += (a[left, part] == b[left, part]).sum(axis=1)
                left = left[matches[left] >= least]
            yield df.iloc[left][["a", "b"]]
    return run


def _confirm(percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in slices(batches):
            sets: dict[int, np.ndarray] = {}
            for ids, texts in (("a", "text_a"), ("b", "text_b")):
                new = df[~df[ids].isin(sets)].drop_duplicates(ids)
                sets.update(zip(new[ids], shingle_sets(new[texts])))
            good = []
            for a, b in zip(df["a"], df["b"]):
                x, y = sets[a], sets[b]
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield df[good][["a", "b"]]
    return run


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) with text_a and text_b."""
    for side in ("b", "a"):
        pairs = pairs.join(docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select("a", "b", "text_a", "text_b")


def _close(pairs: DataFrame, signed: DataFrame, needed: np.ndarray) -> DataFrame:
    """The pairs (a, b) that pass the pruning."""
    of = lambda side: signed.select(F.col("doc_id").alias(side), F.col("signature").alias(f"sig_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").mapInPandas(_prune(needed), pairs.schema)


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold."""
    return materialize(_with_texts(materialize(pairs), docs).mapInPandas(_confirm(percent), pairs.schema))


def _apart(shared: DataFrame, links: DataFrame) -> DataFrame:
    """The groups that still hold several components: key, doc_id, component, and the
    group's first document."""
    rows = (shared.join(components(links), F.col("doc_id") == F.col("id"), "left")
            .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mixed = (rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                     F.min("doc_id").alias("first"))
             .where("low < high").select("key", "first"))
    return materialize(rows.join(mixed, "key"))


def _low_halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted lower halves of each text's shingle hashes."""
    for df in slices(batches):
        yield pd.DataFrame({"doc_id": df["doc_id"], "shingles": [
            np.sort(x.astype(np.uint32)).tobytes() for x in shingle_sets(df["text"])]})


def _compare_blocks(needed: np.ndarray, percent: int):
    """Of one block of members and one of outsiders, the pairs whose signatures pass the
    pruning and whose halved hashes reach the threshold."""
    def run(df: pd.DataFrame) -> pd.DataFrame:
        values = np.frombuffer(b"".join(df["signature"]), np.uint8).reshape(-1, VALUES)
        sets = [np.frombuffer(x, np.uint32) for x in df["shingles"]]
        bands, key = np.stack(df["bands"]), df["key"].iloc[0]
        ids, component, outside = df["doc_id"].to_numpy(), df["component"].to_numpy(), df["outside"].to_numpy(dtype=bool)
        members, found = np.flatnonzero(~outside), [pd.DataFrame({"a": ids[:0], "b": ids[:0]})]
        for i in np.flatnonzero(outside):
            left = members[component[members] != component[i]]
            matches = np.zeros(len(left), dtype=int)
            for k, least in enumerate(needed):
                part = slice(k * BATCH, (k + 1) * BATCH)
                matches += (values[left, part] == values[i, part]).sum(axis=1)
                left, matches = left[matches >= least], matches[matches >= least]
            # A pair is looked at in the first band that it shares.
            shared = bands[left] == bands[i]
            left = left[bands[i][shared.argmax(axis=1)] == key]
            if len(left):
                size = np.array([len(sets[j]) for j in left])
                every, own = np.concatenate([sets[j] for j in left]), sets[i]
                there = own[np.searchsorted(own, every).clip(max=len(own) - 1)] == every
                both = np.add.reduceat(there.astype(int), np.cumsum(size) - size)
                other = ids[left[100 * both >= percent * (size + len(own) - both)]]
                found.append(pd.DataFrame({"a": np.maximum(other, ids[i]), "b": np.minimum(other, ids[i])}))
        return pd.concat(found)
    return run


def _in_blocks(rows: DataFrame) -> DataFrame:
    """Members of each group (key, doc_id, component), dealt to pairs of a block of members and a block of
    outsiders, those outside the group's largest component. A member is copied once for each block of outsiders."""
    sizes = rows.groupBy("key", "component").agg(F.count("*").alias("n"))
    blocks = lambda n: (n / BLOCK).cast("int")
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"), blocks(F.sum("n")).alias("blocks"),
                                    blocks(F.sum("n") - F.max("n")).alias("out_blocks"))
    rows = rows.join(main, "key")
    own = lambda last: F.pmod(F.xxhash64("doc_id"), F.col(last) + 1)
    every = lambda last: F.explode(F.sequence(F.lit(0), last))
    members = rows.select("key", "doc_id", "component", own("blocks").alias("block"), every("out_blocks").alias("other"),
                          F.lit(False).alias("outside"))
    return members.union(rows.where("component <> main").select(
        "key", "doc_id", "component", every("blocks").alias("block"), own("out_blocks").alias("other"), F.lit(True).alias("outside")))


def _outsiders(apart: DataFrame, signed: DataFrame, docs: DataFrame, percent: int, miss: float, schema: StructType) -> DataFrame:
    """Close pairs (a, b) of a band's members with those outside its largest component."""
    texts = docs.join(apart.select("doc_id").distinct(), "doc_id", "left_semi")
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = texts.mapInPandas(_low_halves, f"doc_id {kind}, shingles binary")
    both = materialize(signed.select("doc_id", "signature", "bands").join(sets, "doc_id"))
    return (_in_blocks(apart).join(both, "doc_id").groupBy("key", "block", "other")
            .applyInPandas(_compare_blocks(least_matches(percent / 100, miss), percent), schema).distinct())


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    percent: int = THRESHOLD_PERCENT, miss: float = MISS) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id it is linked with."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = materialize(docs.mapInPandas(
        _sign, f"doc_id {kind}, n_shingles long, digest binary, bands array<long>, signature binary"))
    classes = materialize(signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("class")))
    reps = signed.join(classes, (signed["doc_id"] == classes["class"]) & (signed["digest"] == classes["digest"]), "left_semi")
    rows = reps.select("doc_id", F.explode("bands").alias("key"))
    crowded = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    shared = materialize(rows.join(crowded.select("key", "first"), "key"))

    # The only texts that are read from now on.
    docs = materialize(docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    pair = lambda a, b: [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]
    # To begin with, each class against the smallest one that it shares a band with.
    tried = materialize(shared.groupBy("doc_id").agg(F.min("first").alias("first")).where("doc_id <> first")
                        .select(*pair("doc_id", "first")))
    needed = least_matches(percent / 100, miss)
    links = _confirmed(_close(tried, reps, needed), docs, percent)

    # Then the smallest one of each band against those that it isn't joined with yet.
    apart = _apart(shared.select("key", "doc_id"), links)
    first = apart.where("doc_id = first").select("key", F.col("component").alias("main"))
    pairs = apart.join(first, "key").where("component <> main").select(*pair("doc_id", "first")).distinct()
    pairs = _close(pairs.join(tried, ["a", "b"], "left_anti"), reps, needed)
    links = links.union(_confirmed(pairs, docs, percent))

    apart = _apart(apart.select("key", "doc_id"), links)
    links = links.union(_confirmed(_outsiders(apart, reps, docs, percent, miss, tried.schema), docs, percent))

    return (signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left")
            .join(components(links), F.col("class") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "class", "doc_id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's near-duplicate component; the smallest id of each is kept."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return near_duplicates(docs, percent=85).withColumn("kept", F.col("doc_id") == F.col("component_id"))
