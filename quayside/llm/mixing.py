"""Mixing sources to target weights, in blocks of fixed length.

The documents of each source are laid end to end in a pseudorandom order and
cut into blocks of ``BLOCK`` words. Weights give each source a target; it is met
by drawing whole blocks. The draws are dealt to output shards as multinomial
counts that add up to the totals. The j-th draw of a source takes the block that
a pseudorandom permutation of its block numbers has at place j, so every block
is taken once before any is taken again. The blocks themselves come by a join.

Weights repeat over the sources in code-point order, null last. A target stops
at ``max_repeats`` times the size of its source; the excess goes to the others by
weight. The same table and seed give the same mix. Null and empty texts have no
words and are never taken. Each of several rows with one id counts by itself,
except that rows with equal id and text share what is taken of them.

Only one row per source passes through the driver. Output shards are dealt in
tasks, ``GROUP_SHARDS`` of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from quayside.llm.text import SPACE, SPACED_WORD, count_spaced_words, whole
from quayside.session import materialize

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2.0
BLOCK = 256
SHARD_BLOCKS = 1 << 16
#: Output shards among which one task deals draws.
GROUP_SHARDS = 64
#: Words of one source that are put in order together.
RUN_WORDS = 1 << 24


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            max_repeats: float = MAX_REPEATS) -> list[float]:
    """Words wanted of each source, for the sizes of the sources in order."""
    size = np.array(sizes, dtype=float)
    weight = np.resize(np.array(weights, dtype=float), len(size))
    wanted, left, open_ = np.zeros(len(size)), share * size.sum(), np.ones(len(size), dtype=bool)
    while open_.any():
        part = left * weight / weight[open_].sum()
        full = open_ & (part > max_repeats * size)
        if not full.any():
            wanted[open_] = part[open_]
            break
        wanted[full] = max_repeats * size[full]
        left, open_ = left - wanted[full].sum(), open_ & ~full
    return wanted.tolist()


def deal(draws: np.ndarray, group: int, shards: int, seed: int) -> pd.DataFrame:
    """(shard, source_no, first, n): which of a source's draws go to each output shard of a group.

    Each group has an equal part of every source's draws. Within it, the counts are
    multinomial, given that they add up to that part."""
    low, high = group * GROUP_SHARDS, min(shards, (group + 1) * GROUP_SHARDS)
    first = draws * low // shards
    left = draws * high // shards - first
    rng, rows = np.random.default_rng([seed, group]), []
    for shard in range(low, high):
        size = -(-int(left.sum()) // (high - shard))
        n = rng.multivariate_hypergeometric(left, size, method="marginals")
        rows.append(pd.DataFrame({"shard": shard, "source_no": np.arange(len(n)), "first": first, "n": n})[n > 0])
        first, left = first + n, left - n
    return pd.concat(rows)


def _deal_groups(draws: np.ndarray, shards: int, seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in batches:
            for group in df["id"]:
                yield deal(draws, group, shards, seed)
    return run


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Place of each index in a pseudorandom permutation of range(size): a Feistel
    network over the next power of four, repeated while the result is out of range."""
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask, out, todo = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            mixed = (right + k + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(33)) & m
        out[todo] = left << h | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def _block_at(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


def laid_out(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[float, ...] = WEIGHTS, share: float = SHARE) -> tuple[DataFrame, pd.DataFrame]:
    """Documents with their size, the size and target of their source, and the place
    (source_no, start) where their words begin; and the table of sources."""
    sized = materialize(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"), F.xxhash64(text).alias("text_hash"),
        count_spaced_words(F.col(text)).alias("size")))
    sums = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    sums.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sources = pd.DataFrame({"source_no": range(len(sums)), "name": [r["source"] for r in sums],
                            "source_size": [r["n"] for r in sums]})
    sources["target"] = targets(sources["source_size"].tolist(), weights, share)
    known = docs.sparkSession.createDataFrame(
        [tuple(r) for r in sources.astype(object).to_numpy().tolist()], "source_no long, name string, source_size long, target double")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    # Long sources are ordered in runs of bounded length.
    rows = rows.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.ceil((F.col("source_size") + 1) / RUN_WORDS)))
    runs = rows.groupBy("source_no", "run").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("source_no", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("run_start"))
    own = (Window.partitionBy("source_no", "run").orderBy(F.xxhash64("doc_id"), "doc_id", "text_hash")
           .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.join(runs, ["source_no", "run"])
              .withColumn("start", F.col("run_start") + F.coalesce(F.sum("size").over(own), F.lit(0))))
    return materialize(placed.drop("run", "run_start")), sources


def drawn_blocks(spark: SparkSession, sources: pd.DataFrame, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """(shard, position, source_no, block): the mix, as block numbers in a random order within each shard."""
    blocks = -(-sources["source_size"] // block)
    draws = (sources["target"] * blocks / sources["source_size"].clip(lower=1)).round().astype("int64").to_numpy()
    shards = -(-int(draws.sum()) // SHARD_BLOCKS)
    dealt = spark.range(-(-shards // GROUP_SHARDS)).mapInPandas(
        _deal_groups(draws, shards, seed), "shard long, source_no long, first long, n long")
    sizes = spark.createDataFrame(list(enumerate(blocks.tolist())), "source_no long, blocks long")
    # One group's shards go to several tasks, which list the draws.
    dealt = dealt.join(sizes, "source_no").repartition(max(shards, spark.sparkContext.defaultParallelism), "shard", "source_no")
    slots = dealt.select("shard", "source_no", "blocks", F.explode(F.expr("sequence(first, first + n - 1)")).alias("draw"))
    key = F.xxhash64(F.lit(seed), "source_no", F.floor(F.col("draw") / F.col("blocks")))
    return slots.select("shard", F.xxhash64(F.lit(seed), "source_no", "draw").alias("position"), "source_no",
                        _block_at(F.col("draw") % F.col("blocks"), "blocks", key).alias("block"))


def pieces(placed: DataFrame, block: int = BLOCK) -> DataFrame:
    """placed with one row per block that a document reaches into: block, and the
    document's words [skip, skip + n) that lie in it."""
    last = F.floor((F.col("start") + F.col("size") - 1) / block)
    rows = placed.where("size > 0").withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), last)))
    skip = F.greatest(F.col("block") * block - F.col("start"), F.lit(0))
    return rows.withColumn("skip", skip).withColumn(
        "n", F.least((F.col("block") + 1) * block - F.col("start"), F.col("size")) - F.col("skip"))


def taken_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                block: int = BLOCK, seed: int = 0) -> DataFrame:
    """Per document: size, source_size, target of its source, and the words that the mix takes."""
    placed, sources = laid_out(docs, doc_id, text, source)
    times = drawn_blocks(docs.sparkSession, sources, block, seed).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    taken = (pieces(placed, block).join(times, ["source_no", "block"])
             .groupBy("source_no", "start").agg(F.sum(F.col("n") * F.col("times")).alias("taken")))
    return (placed.join(taken, ["source_no", "start"], "left")
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken")))


def _ends(parts: Column) -> Column:
    """Characters up to each end of a document, in a text whose parts are joined with a line break after each end."""
    def after(state: Column, part: Column) -> Column:
        at = state["at"] + F.length(part["part"])
        return F.struct(F.when(part["ends"], at + 1).otherwise(at).alias("at"),
                        F.when(part["ends"], F.array_append(state["ends"], at)).otherwise(state["ends"]).alias("ends"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("ends"))
    return F.aggregate(parts, start, after, lambda state: state["ends"])


def mixed_blocks(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                 block: int = BLOCK, seed: int = 0) -> DataFrame:
    """The mix itself: shard, position, source, the ids of the documents in each block, its text, and
    ``ends``, the lengths of the text up to each place where a document ends.

    Words keep the white space around them, so the parts of a document give back its text. A
    line break, which isn't part of any document, follows each end.
    """
    placed, sources = laid_out(docs, doc_id, text, source)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    words = F.regexp_extract_all(whole(F.col("text")), F.lit(rf"((?:\A{SPACE})?{SPACED_WORD}(?:{SPACE})?)"))
    cut = (placed.join(texts.dropDuplicates(["doc_id", "text_hash"]), ["doc_id", "text_hash"])
           .withColumn("words", words).withColumn("first", F.floor(F.col("start") / block)))
    last = F.floor((F.col("start") + F.col("size") - 1) / block)
    skip = lambda b: F.greatest(b * block - F.col("start"), F.lit(0))
    parts = F.transform(F.sequence("first", last), lambda b: F.struct(b.alias("block"), F.array_join(F.slice(
        F.col("words"), (skip(b) + 1).cast("int"), F.lit(block) - F.greatest(F.col("start") - b * block, F.lit(0)).cast("int")), "").alias("part"), (b == last).alias("ends")))
    packed = (cut.where("size > 0").select("source_no", "source", "start", "doc_id", F.explode_outer(parts).alias("x"))
              .select("source_no", "source", "start", "doc_id", "x.*").groupBy("source_no", "block")
              .agg(F.first("source").alias("source"), F.sort_array(F.collect_list(F.struct("start", "doc_id", "part", "ends"))).alias("parts"))
              .select("source_no", "source", "block", F.col("parts.doc_id").alias("doc_ids"), F.array_join(
                  F.transform("parts", lambda p: F.concat(p["part"], F.when(p["ends"], "\n").otherwise(""))), "").alias("text"),
                  _ends(F.col("parts")).alias("ends")))
    return (drawn_blocks(docs.sparkSession, sources, block, seed).join(packed, ["source_no", "block"])
            .select("shard", "position", "source", "doc_ids", "text", "ends"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document the mix takes."""
    return taken_words(spark.read.parquet(f"{base_dir}/documents.parquet"))
