"""Merging of overlapping spans within documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merged_spans(rows: DataFrame) -> DataFrame:
    """(doc_id, start, stop) of the unions of touching or overlapping half-open spans of each document."""
    order = Window.partitionBy("doc_id").orderBy("start", "stop")
    reach = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("start") > reach).cast("int"), F.lit(1))
    return (rows.select("doc_id", "start", "stop", opens.alias("opens"))
            .withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "span").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
            .drop("span"))


def by_document(spans: DataFrame) -> DataFrame:
    """(doc_id, spans) with the spans of each document in order."""
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
