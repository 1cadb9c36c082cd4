"""What became of recommendations and optimisation requests: decisions taken, runs kept.

Decisions and runs are stored in append-only tables; rows that a table already
holds are not added again, so a job can be repeated after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.context import PortData
from quayside.plans.recommend import recommend_windows, summarize_windows
from quayside.plans.requests import answer_requests, validate_optimization_requests
from quayside.plans.serving import with_window_ids
from quayside.sources.sinks import append_new_rows

RECOMMENDATION = ["window_id", "start_time", "end_time", "recommended_cranes", "recommended_yard_util", "expected_risk_reduction"]


def follow_up(recommendations: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per recommendation: its decisions by approval state and whether it is carried out.
    ``decisions`` are normalised and have the window_id that they answer."""
    is_ = lambda status: F.coalesce(F.col("approval_status") == status, F.lit(False))
    counts = ["decisions", "approved", "pending", "rejected"]
    per_window = decisions.groupBy("window_id").agg(
        F.count("*").alias("decisions"), *[F.count_if(is_(s)).alias(s) for s in counts[1:]],
        F.max("decision_timestamp").alias("last_decision_at"),
        F.max(is_("approved") & (F.col("decision_type") != "no_action")).alias("implemented"))
    return recommendations.join(per_window, "window_id", "left").select(
        *RECOMMENDATION, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "last_decision_at",
        F.coalesce("implemented", F.lit(False)).alias("implemented"))


def open_recommendations(followed: DataFrame) -> DataFrame:
    """Recommendations that are not carried out yet, by start time."""
    return followed.where(~F.col("implemented")).orderBy("start_time", "window_id")


def recommendations_of_run(stored: DataFrame, run_id: str) -> DataFrame:
    """The stored recommendations of one run, by start time."""
    return stored.where(F.col("run_id") == run_id).orderBy("start_time", "window_id")


def append_decisions(decisions: DataFrame, yard: DataFrame, path: str) -> None:
    """Store decisions with the window_id of the recommendation that they answer."""
    append_new_rows(with_window_ids(decisions, yard), path, ["decision_id"])


def request_runs(requests: DataFrame) -> DataFrame:
    """One run per valid optimisation request, with its settings and impact."""
    valid = validate_optimization_requests(requests).where("valid")
    return answer_requests(valid, keep=["received_at", "min_cranes", "max_cranes", "safe_util", "max_util"])


def runs_per_day(runs: DataFrame) -> DataFrame:
    """How many runs each day had and what those with a solution achieved."""
    before, after, solved = F.col("risk"), F.col("after_risk"), F.col("status") != "infeasible"
    reduction = 100 * (before - after) / F.greatest(F.lit(0.01), before)
    return runs.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("runs"), F.count_if(~solved).alias("infeasible_runs"),
        F.coalesce(F.sum(F.when(solved, F.col("n_windows"))), F.lit(0)).alias("windows"),
        F.avg(F.when(solved, before)).alias("avg_risk_before"), F.avg(F.when(solved, after)).alias("avg_risk_after"),
        F.avg(F.when(solved, reduction)).alias("avg_reduction_pct"),
        F.count_if(solved & (F.col("expected_risk_reduction") < 0)).alias("worse_runs"))


def append_runs(runs: DataFrame, path: str) -> None:
    """Store runs, each once."""
    append_new_rows(runs, path, ["request_id"])


def newest_runs(runs: DataFrame, n: int = 50) -> DataFrame:
    """The newest n runs: id, time, status and number of recommendations."""
    given = F.when(F.col("status") == "infeasible", 0).otherwise(F.col("n_windows"))
    return (runs.orderBy(F.desc("received_at"), "request_id").limit(n)
            .select("request_id", "received_at", "status", given.alias("recommendations")))


# Query entry points -------------------------------------------------------

def recommendation_follow_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which recommendations operators carried out and which are still open."""
    data = PortData(spark, base_dir)
    return follow_up(recommend_windows(summarize_windows(data.yard())), with_window_ids(data.feeds.plain("decisions"), data.yard()))


def optimization_run_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Optimisation runs per day and their effect on delay risk."""
    return runs_per_day(request_runs(PortData(spark, base_dir).feeds.raw("optimization_requests")))
