"""Writers for cleaned tables, reports and stored result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside.sources.feeds import path_exists


def _csv_safe(df: DataFrame) -> DataFrame:
    """Drop hidden columns and turn nested values into JSON text for CSV."""
    from pyspark.sql import functions as F
    cols = []
    for f in df.schema.fields:
        if f.name.startswith("_"):
            continue
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, formats: tuple[str, ...] = ("parquet", "csv"),
                skip_empty: bool = True, partition_by: list[str] | None = None) -> dict[str, str] | None:
    """Overwrite ``path``.parquet / ``path``.csv. Nothing is written for an empty
    result, unless an earlier one has to be replaced."""
    out = df.drop(*[c for c in df.columns if c.startswith("_")])
    if skip_empty and not any(path_exists(df.sparkSession, f"{path}.{fmt}") for fmt in formats) and out.isEmpty():
        return None
    written = {}
    for fmt in formats:
        target = f"{path}.{fmt}"
        w = (out if fmt == "parquet" else _csv_safe(out)).write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        if fmt == "csv":
            w.option("header", True).csv(target)
        else:
            w.parquet(target)
            # Other formats are copies of the stored rows, which are worked out only once.
            out = out.sparkSession.read.schema(out.schema).parquet(target).select(*out.columns)
        written[fmt] = target
    return written


def write_csv(df: DataFrame, path: str) -> str:
    """Overwrite a CSV report at ``path``.csv (one file per partition)."""
    target = f"{path}.csv"
    _csv_safe(df).write.mode("overwrite").option("header", True).csv(target)
    return target


def write_json_rows(df: DataFrame, path: str) -> str:
    """Overwrite JSON-lines output at ``path``.json."""
    target = f"{path}.json"
    df.write.mode("overwrite").json(target)
    return target


def write_text(spark: SparkSession, lines: list[str], path: str) -> str:
    """Overwrite a small text document (a handful of summary lines)."""
    target = f"{path}.txt"
    spark.createDataFrame([(ln,) for ln in lines], "value string").coalesce(1) \
        .write.mode("overwrite").text(target)
    return target


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Append rows to a stored parquet table."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def append_new_rows(df: DataFrame, path: str, key: list[str]) -> str:
    """Append the rows whose key the stored table doesn't hold yet; repeats in df count once."""
    df = df.dropDuplicates(key)
    if path_exists(df.sparkSession, path):
        df = df.join(df.sparkSession.read.parquet(path).select(*key), key, "left_anti")
    return append_table(df, path)


def replace_partition(df: DataFrame, path: str, partition_col: str) -> str:
    """Overwrite only the partitions present in ``df`` (idempotent re-runs keyed by that column)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    return path


# Impact documents are stored either nested under "impact" or at the top level.
IMPACT_SCHEMA = (
    "impact struct<before: map<string, double>, after: map<string, double>, improvements: map<string, double>>, "
    "before map<string, double>, after map<string, double>, improvements map<string, double>, "
    "run_id string")


def read_impact(spark: SparkSession, path: str) -> DataFrame:
    """Read impact documents of either layout into before / after / improvements maps."""
    from pyspark.sql import functions as F
    df = spark.read.schema(IMPACT_SCHEMA).json(path)
    return df.select("run_id",
                     F.coalesce(F.col("impact.before"), F.col("before")).alias("before"),
                     F.coalesce(F.col("impact.after"), F.col("after")).alias("after"),
                     F.coalesce(F.col("impact.improvements"), F.col("improvements")).alias("improvements"))
