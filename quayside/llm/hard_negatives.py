"""Hard negatives: rows of another label that score nearly as high as a positive.

A row's score is the integer inner product of its vector with the anchor's,
after each component x has become floor(scale * x). Scoring every row for every
anchor in full is avoided by one-bit codes:

* All vectors are turned by one random rotation. A row's code keeps the signs
  of its components, so it is a unit vector u with equal steps along each axis.
  Beside the code stand the row's length and its alignment, the cosine of row and code.
* An anchor is cut into bit planes. Counting the bits that the code shares with
  each plane estimates the anchor's product with u.
* What the code doesn't cover of row and anchor is at right angles to u, so by
  the Cauchy-Schwarz inequality its share of the score is at most the product of
  both remainders. This gives an interval that holds the score for certain.
* Rows whose interval can't matter are left out; the others are scored exactly.

So the answer is exact. Anchors are a stated set of queries against all rows.
Both sides are dealt to blocks, each pair of blocks is one task, and a task
returns only its best rows, so memory is bounded by the block sizes.

Rows with a null id, label or vector, or with any null or non-finite component,
take no part. Shorter vectors are filled up with zeros. Ties go to the smaller
id; rows with equal ids are separate rows, but never positives of each other.
Empty tables give empty results. Other columns aren't read, so their names can't clash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import materialize

SCALE = 256
ROW_BLOCK, ANCHOR_BLOCK = 32_768, 4_096
PLANES = 7
CODE = "vec_id long, label int, anchor boolean, vector binary, code binary, norm double, alignment double"
#: Scores stay exact in 64 bits as long as components are below this.
LARGEST = 2 ** 26


def _rotation(dims: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(5).standard_normal((dims, dims)))[0]


def _bits(rows: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(rows, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def _encoder(turn: np.ndarray, scale: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    dims = len(turn)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for df in batches:
            rows = np.zeros((len(df), dims))
            for row, vector in zip(rows, df["vector"]):
                row[:len(vector)] = vector
            whole = np.floor(scale * rows)
            if np.abs(whole).max(initial=0) > LARGEST:
                raise ValueError("a component is too large for exact scores")
            turned = whole @ turn.T
            norm = np.linalg.norm(turned, axis=1)
            along = np.abs(turned).sum(axis=1) / np.sqrt(dims)
            yield pd.DataFrame({
                "vec_id": df["vec_id"], "label": df["label"], "anchor": df["anchor"],
                "vector": [v.tobytes() for v in whole.astype(np.int32)], "code": [c.tobytes() for c in _bits(turned > 0)],
                "norm": norm, "alignment": np.divide(along, norm, out=np.ones_like(norm), where=norm > 0)})
    return encode


class _Block:
    """Coded rows, ordered by label and id, that give the intervals of their scores."""

    def __init__(self, df: pd.DataFrame, turn: np.ndarray):
        df = df.sort_values(["label", "vec_id"], kind="stable")
        self.turn, self.ids, self.labels = turn, df["vec_id"].to_numpy(), df["label"].to_numpy()
        self.vectors = np.frombuffer(b"".join(df["vector"]), np.int32).reshape(len(df), -1)
        self.code = np.frombuffer(b"".join(df["code"]), np.uint64).reshape(len(df), -1)
        self.ones = np.bitwise_count(self.code).sum(axis=1, dtype=np.int64)
        self.norm, self.near = df["norm"].to_numpy(), (df["norm"] * df["alignment"]).to_numpy()
        self.rest = np.sqrt(np.maximum(0, self.norm ** 2 - self.near ** 2))

    def of_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))

    def intervals(self, rows: slice, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of rows for an anchor."""
        turned = self.turn @ anchor
        size, low = np.linalg.norm(turned), turned.min()
        step = max((turned.max() - low) / (2 ** PLANES - 1), 1e-9)
        steps = np.rint((turned - low) / step).astype(np.int64)
        planes = _bits((steps >> np.arange(PLANES)[:, None] & 1).astype(bool))
        shared = np.zeros(rows.stop - rows.start, dtype=np.int64)
        for bit, plane in enumerate(planes):
            shared += np.bitwise_count(self.code[rows] & plane).sum(axis=1, dtype=np.int64) << bit
        read = low + step * steps
        estimate = (2 * (low * self.ones[rows] + step * shared) - read.sum()) / np.sqrt(len(turned))
        slack = np.linalg.norm(turned - read)
        across = np.sqrt(np.maximum(0, size ** 2 - np.maximum(0, np.abs(estimate) - slack) ** 2))
        middle, width = self.near[rows] * estimate, self.near[rows] * slack + self.rest[rows] * across
        width += 0.01 + 1e-9 * size * self.norm[rows]
        return middle - width, middle + width

    def scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        return self.vectors[rows].astype(np.int64) @ anchor


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """The n highest scores; ties by smaller id."""
    if len(scores) > n:
        rows = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    else:
        rows = np.arange(len(scores))
    return rows[np.lexsort((ids[rows], -scores[rows]))[:n]]


def _anchors(df: pd.DataFrame):
    for row in df.itertuples(index=False):
        yield row, np.frombuffer(row.vector, np.int32).astype(np.int64)


def _found(rows: list[tuple]) -> pd.DataFrame:
    ids = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*[(np.full(len(b), a), b, c) for a, b, c in rows])]
    return pd.DataFrame(dict(zip(["anchor_id", "vec_id", "score"], ids or [np.zeros(0, np.int64)] * 3)))


def _positives(turn: np.ndarray, n: int):
    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        """Per anchor the n best other rows of its label in this block."""
        block, found = _Block(rows, turn), []
        for anchor, vector in _anchors(anchors):
            own = block.of_label(anchor.label)
            other = np.flatnonzero(block.ids[own] != anchor.vec_id)
            if len(other):
                low, high = (x[other] for x in block.intervals(own, vector))
                rows = own.start + other[high >= (np.partition(low, -n)[-n] if len(low) > n else -np.inf)]
                scores = block.scores(rows, vector)
                top = _best(scores, block.ids[rows], n)
                found.append((anchor.vec_id, block.ids[rows][top], scores[top]))
        return _found(found)
    return search


def _negatives(turn: np.ndarray, n: int, percent: int):
    def search(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        """Per anchor the rows of other labels that are among the n best below one of its positives."""
        block, found = _Block(rows, turn), []
        for anchor, vector in _anchors(anchors):
            own, bounds = block.of_label(anchor.label), np.array(anchor.scores)
            least, most = percent * bounds.min() / 100, bounds.max()
            rows = []
            for part in (slice(0, own.start), slice(own.stop, len(block.ids))):
                if part.stop > part.start:
                    low, high = block.intervals(part, vector)
                    rows.append(part.start + np.flatnonzero((high >= least) & (low <= most)))
            if rows and len(rows := np.concatenate(rows)):
                scores, taken = block.scores(rows, vector), []
                for bound in bounds:
                    fits = np.flatnonzero((100 * scores >= percent * bound) & (scores <= bound))
                    taken.append(fits[_best(scores[fits], block.ids[rows][fits], n)])
                taken = np.unique(np.concatenate(taken))
                found.append((anchor.vec_id, block.ids[rows][taken], scores[taken]))
        return _found(found)
    return search


def _search(codes: DataFrame, anchors: DataFrame, blocks: tuple[int, int], search) -> DataFrame:
    """Apply a search to each pair of a block of rows and a block of anchors."""
    dealt = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = codes.select("*", dealt(blocks[0], 1).alias("r"), every(blocks[1]).alias("a")).groupBy("r", "a")
    anchors = anchors.select(*[F.col(c).alias(c) for c in anchors.columns])
    right = anchors.select("*", dealt(blocks[1], 2).alias("a"), every(blocks[0]).alias("r")).groupBy("r", "a")
    return left.cogroup(right).applyInPandas(search, "anchor_id long, vec_id long, score long")


def hard_negatives(vectors: DataFrame, anchor: Column, vec_id: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score
    at least ``percent`` of the positive and not more than it: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score. ``anchor`` says which rows of vectors are anchors."""
    x = F.col(vector)
    sound = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("int").alias("label"), x.alias("vector"),
                          F.coalesce(anchor, F.lit(False)).alias("anchor")).where(
        F.col(vec_id).isNotNull() & F.col(label).isNotNull() & x.isNotNull() & sound)
    dims, n, n_anchors = rows.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*"), F.count_if("anchor")).first()
    turn = _rotation(max(dims, 1))
    codes = materialize(rows.mapInPandas(_encoder(turn, scale), CODE))
    blocks = max(1, -(-n // ROW_BLOCK)), max(1, -(-n_anchors // ANCHOR_BLOCK))
    anchors = codes.where("anchor")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    top = materialize(_search(codes, anchors, blocks, _positives(turn, positives))
                      .withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
                      .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    bounds = top.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    near = _search(codes, anchors.join(bounds, "vec_id"), blocks, _negatives(turn, negatives, percent))
    fits = (100 * F.col("score") >= percent * F.col("positive_score")) & (F.col("score") <= F.col("positive_score"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return (top.join(near, "anchor_id").where(fits).withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
