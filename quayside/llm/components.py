"""Connected components of a large graph, as a loop of joins.

Each pass links the neighbours of every node to the smallest of them, first for
larger and then for smaller neighbours, until only stars around the smallest
node of each component are left. A node with very many links costs one minimum,
combined before the shuffle. No part of the graph reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _to_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every node that has a link; component is the smallest id
    it reaches. links has two id columns; their order, repeats and loops don't matter."""
    a, b = links.columns
    links = materialize(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        total = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == total:
            break
        state, links = total, materialize(_to_smaller(_to_larger(links)))
    roots = links.select(F.col("b").alias("id")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots.select("id", "id"))
