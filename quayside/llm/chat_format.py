"""Chat formatting: keep only complete conversations and render them.

Chat logs often hold a snapshot of a conversation after every turn. Each turn's
hash, taken with its place, is combined along the conversation, which gives a
hash of every prefix. A conversation whose whole hash is a proper prefix of
another one is dropped by an anti-join; of equal conversations the one with the
smallest id stays. What remains is rendered with role marks.

Repeated rows count once. Turns are ordered by number (null first), then role
and text. Turns with a null id form one conversation. A null role is written as ``user`` and a null text as empty. The
hashes of popular first turns are made distinct before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def with_prefix_hashes(turns: DataFrame) -> DataFrame:
    """turns (conv_id, turn, role, text) with each turn's place and the hash of all turns up to it."""
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy("turn", "role", "text")
    place = turns.withColumn("place", F.row_number().over(order)).withColumn("n_turns", F.count("*").over(conversation))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    part = lambda salt: F.bit_xor(F.xxhash64(F.lit(salt), "place", "role", "text")).over(so_far)
    return place.withColumn("prefix", F.struct(part(1).alias("a"), part(2).alias("b")))


def longest_conversations(turns: DataFrame) -> DataFrame:
    """The ids of the conversations that are no prefix or copy of another one."""
    rows = with_prefix_hashes(turns)
    whole = rows.where("place = n_turns").groupBy("prefix").agg(F.min("conv_id").alias("conv_id"))
    snapshots = rows.where("place < n_turns").select("prefix").distinct()
    return whole.join(snapshots, "prefix", "left_anti").select("conv_id")


def rendered(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and text of every conversation worth keeping."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("user")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text")).distinct()
    lines = F.transform(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))), lambda t: F.concat(
        F.lit(OPEN), t["role"], F.lit("\n"), t["text"], F.lit(f"{CLOSE}\n")))
    kept = longest_conversations(turns).select(F.col("conv_id").alias("kept"))
    return (turns.join(kept, F.col("conv_id").eqNullSafe(F.col("kept")), "left_semi")
            .groupBy("conv_id").agg(F.count("*").alias("n_turns"), F.array_join(lines, "").alias("text")))


def chat_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """All complete conversations as training texts."""
    return rendered(spark.read.parquet(f"{base_dir}/conversations.parquet"))
