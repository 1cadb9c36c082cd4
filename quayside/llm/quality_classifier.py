"""Quality classifier: a factorisation machine over words and text structure.

A text's features are its hashed plain words (relative frequencies of unit
length), measures of its structure, and its recorded length. The machine scores
them with a weight per feature and a low-rank weight per pair of features; the
sum over all pairs takes linear time, as half the difference between the square
of the sum and the sum of the squares.

It is trained on at most about ``MAX_TRAINING_ROWS`` labelled rows, chosen by a
hash of their ids. Null and empty texts have no words and are scored by their
structure alone. Rows without a label aren't used for training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.text import PLAIN_WORD, SPACED_WORD, whole

MAX_TRAINING_ROWS = 20_000
WORD_FEATURES = 1 << 12
THRESHOLD = 0.3
STRUCTURE = ("length", "recorded", "symbols", "digits", "line_words", "word_length", "distinct", "repeated_lines")


def with_features(docs: DataFrame, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """Add the words of each text and the measures of its structure, each about 0 to 1."""
    t = whole(F.col(text))
    rows = docs.withColumns({
        "words": F.regexp_extract_all(F.lower(t), F.lit(f"({PLAIN_WORD})")),
        "_lines": F.filter(F.split(t, "\n"), lambda line: line.rlike(SPACED_WORD)),
        "_size": F.length(t), "_symbols": F.length(F.regexp_replace(t, r"[^#*$%&|<>@{}\[\]=_~^\\]+", "")),
        "_digits": F.length(F.regexp_replace(t, r"[^0-9]+", "")),
    })
    n, lines, size = F.size("words"), F.size("_lines"), F.col("_size")
    per = lambda a, b: F.when(b > 0, a / b).otherwise(0.0)
    return rows.withColumns({
        "length": F.log1p("_size") / 12, "recorded": F.log1p(F.greatest(F.coalesce(F.col(n_chars), F.lit(0)), F.lit(0))) / 12,
        "symbols": F.least(per(F.col("_symbols"), size) * 10, F.lit(1.0)), "digits": F.least(per(F.col("_digits"), size) * 10, F.lit(1.0)),
        "line_words": F.log1p(per(n, lines)) / 6, "word_length": F.least(per(size, n) / 20, F.lit(1.0)),
        "distinct": per(F.size(F.array_distinct("words")), n),
        "repeated_lines": per(lines - F.size(F.array_distinct("_lines")), lines),
    }).drop("_lines", "_size", "_symbols", "_digits")


def machine() -> Pipeline:
    """Word hashing, assembly of all features, and the factorisation machine."""
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="counts", outputCol="frequencies"),
        VectorAssembler(inputCols=["frequencies", *STRUCTURE], outputCol="features"),
        FMClassifier(factorSize=4, maxIter=120, stepSize=0.05, regParam=1e-4, initStd=0.05, seed=1, labelCol="label"),
    ])


def train(labelled: DataFrame, text: str = "text", n_chars: str = "n_chars", doc_id: str = "doc_id",
          label: str = "label", max_rows: int = MAX_TRAINING_ROWS) -> PipelineModel:
    """Fit on rows with a 0/1 label; beyond max_rows a hash of the id picks about that many.
    Raises ValueError if no row has a label."""
    rows = labelled.where(F.col(label).isNotNull())
    n = rows.count()
    if not n:
        raise ValueError("no labelled rows to train on")
    chosen = rows.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < int(max_rows / n * 1_000_000))
    return machine().fit(with_features(chosen.select(
        F.col(text).alias("text"), F.col(n_chars).alias("n_chars"), F.col(label).cast("double").alias("label"))))


def scored(docs: DataFrame, model: PipelineModel, text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """docs with ``score``, the probability of label 1. An input column of that name is replaced."""
    # Input columns are kept in a struct, so that none clashes with a feature.
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.col(n_chars).alias("n_chars"))
    return model.transform(with_features(rows)).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != "score"], vector_to_array("probability")[1].alias("score"))


def is_held_out(doc_id: Column) -> Column:
    """One row in five, by the checksum of its id, never takes part in training."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, with a machine trained on the labelled ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "n_chars")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = train(docs.join(labels.where(~is_held_out(F.col("doc_id"))), "doc_id"))
    return scored(docs, model).select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
