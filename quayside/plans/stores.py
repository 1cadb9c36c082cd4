"""Write steps of the jobs: accepted/quarantined requests, prediction stores,
backfill tables and model artefacts.

Appends that must not duplicate on a rerun use dynamic partition overwrite
keyed by a run or batch column (rewrites exactly that run's partitions);
plain appends add new rows with their creation time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import ml
from quayside.plans.context import PortData
from quayside.plans.requests import validate_optimization_requests, validate_risk_requests
from quayside.plans.risk import heuristic_scores
from quayside.plans.serving import backfill_grid
from quayside.sources.feeds import ORDER
from quayside.sources.sinks import append_table, write_json_rows, write_table

PREDICTION_COLUMNS = ["timestamp", "predicted_risk_class", "predicted_risk_label", "probability_low",
                      "probability_medium", "probability_high", "max_probability"]


def write_request_validation(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Accepted scoring requests, and rejected ones with their reason in a quarantine table."""
    feeds = PortData(spark, base_dir).feeds
    risk_v = validate_risk_requests(feeds.raw("risk_requests")).drop(ORDER)
    opt_v = validate_optimization_requests(feeds.raw("optimization_requests")).drop(ORDER)
    out = {
        "risk_accepted": f"{out_dir}/risk_requests_accepted",
        "risk_quarantine": f"{out_dir}/quarantine/risk_requests",
        "optimization_quarantine": f"{out_dir}/quarantine/optimization_requests",
    }
    write_table(risk_v.where("valid").drop("valid", "reject_reason"), out["risk_accepted"], formats=("parquet",))
    write_table(risk_v.where(~F.col("valid")), out["risk_quarantine"], formats=("parquet",))
    write_table(opt_v.where(~F.col("valid")), out["optimization_quarantine"], formats=("parquet",))
    return out


def append_heuristic_predictions(spark: SparkSession, base_dir: str, predictions_path: str) -> str:
    """Append heuristic predictions with model type and creation time (partitioned by day)."""
    s = heuristic_scores(PortData(spark, base_dir).yard()).select(*PREDICTION_COLUMNS)
    s = s.withColumns({"model_type": F.lit("heuristic"), "model_version": F.lit(None).cast("string"),
                       "created_at": F.current_timestamp(), "day": F.to_date("timestamp")})
    return append_table(s, predictions_path, partition_by=["day"])


def append_request_predictions(spark: SparkSession, base_dir: str, predictions_path: str,
                               model_version: str) -> str:
    """Score valid requests with the forest and append them with model type and version."""
    s = ml.batch_risk_scoring(spark, base_dir)
    s = s.withColumns({"model_type": F.lit("random_forest"), "model_version": F.lit(model_version),
                       "created_at": F.current_timestamp(), "day": F.current_date()})
    return append_table(s, predictions_path, partition_by=["day"])


def write_backfill(spark: SparkSession, base_dir: str, out_dir: str, backfill_id: str) -> str:
    """Backfilled predictions and run rows in one bulk write; a rerun of the same
    backfill id replaces its partitions instead of adding rows."""
    grid = backfill_grid(PortData(spark, base_dir).yard()).withColumn("backfill_id", F.lit(backfill_id))
    path = f"{out_dir}/backfill"
    (grid.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("backfill_id").parquet(path))
    return path


def save_horizon_models(spark: SparkSession, base_dir: str, out_dir: str) -> list[str]:
    """Fit and save one forest per horizon."""
    saved = []
    for h, m in ml.multi_horizon_models(PortData(spark, base_dir)).items():
        path = f"{out_dir}/forest_{h}h"
        m.trees.write.mode("overwrite").parquet(path)
        saved.append(path)
    return saved


def write_payload_ingest(spark: SparkSession, base_dir: str, weather_path: str, quarantine_path: str) -> int:
    """Append parsed weather records; quarantine skipped payloads; return the skipped count."""
    from quayside.plans.serving import weather_payload_ingest, weather_payload_skips
    append_table(weather_payload_ingest(spark, base_dir), weather_path)
    skipped = weather_payload_skips(spark, base_dir)
    append_table(skipped, quarantine_path)
    return skipped.count()


def write_sequence_training(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the scores of every training pass as CSV and those of the pass that is kept as JSON."""
    history = ml.sequence_passes(spark, base_dir)
    write_table(history, f"{out_dir}/sequence_history", formats=("csv",))
    metrics = history.where("kept").select("split", "rows", "accuracy", "macro_f1")
    write_json_rows(metrics, f"{out_dir}/sequence_metrics")
    return metrics
