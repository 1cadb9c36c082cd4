"""From raw documents to a training mix, in five stages.

Every stage gets the documents that the one before kept, as a table with the
columns of ``documents``, and writes its own result. The last one returns the
mix: blocks of words, dealt to output shards.

1. Documents of poor quality go, and boilerplate lines are taken out.
2. Passages of three or more lines that an earlier document has are taken out.
3. Of each group of near copies one document stays.
4. Words that occur in test items are taken out.
5. The sources are mixed to their target weights.

Texts that a stage leaves without words are dropped by the next one. ``n_chars``
follows the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import fm_index, line_dedup, mixing, near_dedup, quality_rules
from quayside.llm.text import SPACED_WORD
from quayside.session import materialize


def _with_words(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("text").rlike(SPACED_WORD))


def _measured(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents, with n_chars for the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return _measured(quality_rules.clean_documents(docs), docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return _measured(line_dedup.remove_repeated_lines(_with_words(docs)), docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    # Rows are numbered, because ids may be null or repeated; of near copies the first row stays.
    rows = materialize(_with_words(docs).select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    copies = near_dedup.near_duplicates(rows, "row", "doc.text", percent=80).where("doc_id <> component_id")
    return rows.join(copies.select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def without_test_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return _measured(fm_index.remove_items(_with_words(docs), items), docs.columns)


def training_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mixing.mixed_blocks(docs)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_test_items),
    ("mixing", training_mix),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages on the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir))
    return docs
