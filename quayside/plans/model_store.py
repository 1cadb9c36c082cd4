"""Trained models on shared storage: fitted once, loaded by every job that scores.

Below a folder each kind of model has versions. A version holds the model, its
feature importances as CSV and, written last, a description with the feature
list and the fill values; without it a version is unfinished and is passed over.
Nothing is ever overwritten, so a job that loaded a version can go on reading it.

``ModelStore.of`` gives the store of a set of feeds. Its folder is named after
the names, sizes and times of their files: when a feed changes, models are fitted anew.
It lies below the session setting ``quayside.models.dir``, or else in the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import checkpoint_root
from quayside.sources.feeds import feed_path, path_exists
from quayside.sources.sinks import write_csv

ABOUT = "type string, version string, features array<string>, medians array<double>"
CHOICE = "model string, version string, chosen_at timestamp"
TRAINING_FEEDS = ("port_calls", "crane_ops", "yard_gate", "weather_obs")


def files_version(spark: SparkSession, paths: list[str]) -> str:
    """A short name for the present state of these files, from their names, sizes and times."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    mark = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.count("*")).first()
    return f"{(mark[0] or 0) & (2 ** 64 - 1):016x}-{mark[1]}"


class ModelStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @classmethod
    def of(cls, spark: SparkSession, base_dir: str) -> ModelStore:
        root = spark.conf.get("quayside.models.dir", None) or f"{checkpoint_root(spark)}/models"
        return cls(spark, f"{root}/{files_version(spark, [feed_path(base_dir, f) for f in TRAINING_FEEDS])}")

    def save(self, kind: str, model) -> str:
        """Store a model (see ``quayside.plans.ml``) as the newest version of its kind."""
        version = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
        path = f"{self.folder}/{kind}/version={version}"
        model.write(f"{path}/model")
        write_csv(self.spark.createDataFrame(model.importances(), "feature string, importance double").coalesce(1),
                  f"{path}/importance")
        about = (type(model).__name__, version, model.features, [model.medians.get(f) for f in model.features])
        self.spark.createDataFrame([about], ABOUT).coalesce(1).write.parquet(f"{path}/about")
        return version

    def newest(self, kind: str) -> tuple[str, str] | None:
        """(version, path) of the newest finished version."""
        if not path_exists(self.spark, f"{self.folder}/{kind}"):
            return None
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{kind}/version=*/about/_SUCCESS")
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        versions = sorted(f.getPath().getParent().getParent().getName() for f in files or [])
        return (versions[-1].removeprefix("version="), f"{self.folder}/{kind}/{versions[-1]}") if versions else None

    def load(self, kind: str, types: dict[str, type]):
        """The newest model of a kind, or None. ``types`` maps type names to their classes."""
        found = self.newest(kind)
        if found is None:
            return None
        about = self.spark.read.schema(ABOUT).parquet(f"{found[1]}/about").first()
        model = types[about["type"]].read(self.spark, f"{found[1]}/model", about["features"],
                                          dict(zip(about["features"], about["medians"])))
        model.version = about["version"]
        return model

    def importances(self, kind: str) -> DataFrame:
        """(feature, importance) as stored with the newest version."""
        return self.spark.read.schema("feature string, importance double").option("header", True).csv(
            f"{self.newest(kind)[1]}/importance.csv")

    def choose(self, kind: str) -> None:
        """Record the model to serve from now on."""
        row = [(kind, self.newest(kind)[0] if self.newest(kind) else None)]
        self.spark.createDataFrame(row, "model string, version string").withColumn(
            "chosen_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.folder}/chosen")

    def chosen(self) -> str | None:
        """The kind of model chosen last."""
        if not path_exists(self.spark, f"{self.folder}/chosen"):
            return None
        rows = self.spark.read.schema(CHOICE).parquet(f"{self.folder}/chosen")
        return rows.agg(F.max_by("model", "chosen_at")).first()[0]
