"""Per-run cache of cleaned feeds and shared derived tables.

Several jobs start from the same cleaned feeds and aligned table; building
them once per run keeps their eager statistics (exact medians, bucket
boundaries) from being recomputed, and persists the aligned table that
feeds targets, features, reports and models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import cleaning
from quayside.plans.model_store import ModelStore
from quayside.session import materialize
from quayside.sources.feeds import Feeds


class PortData:
    """Cleaned and derived tables of one base folder, built on first use."""

    def __init__(self, spark: SparkSession, base_dir: str, salt: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.feeds = Feeds(spark, base_dir)
        self.salt = salt
        self._memo: dict[str, DataFrame | ModelStore] = {}

    def _get(self, key, build, persist=False):
        if key not in self._memo:
            df = build()
            if persist:
                df = materialize(df)
            self._memo[key] = df
        return self._memo[key]

    def yard(self) -> DataFrame:
        return self._get("yard", lambda: cleaning.clean_yard_readings(self.feeds.raw("yard_gate"),
                                                                      measures=cleaning.YARD_CORE))

    def weather(self) -> DataFrame:
        return self._get("weather", lambda: cleaning.clean_weather_readings(self.feeds.raw("weather_obs")))

    def calls(self) -> DataFrame:
        return self._get("calls", lambda: cleaning.clean_call_records(self.feeds.raw("port_calls")))

    def cranes(self) -> DataFrame:
        return self._get("cranes", lambda: cleaning.clean_crane_spells(self.feeds.raw("crane_ops")))

    def costs(self) -> DataFrame:
        return self._get("costs", lambda: cleaning.clean_cost_records(self.feeds.raw("vessel_costs")))

    def ais(self) -> DataFrame:
        return self._get("ais", lambda: cleaning.clean_ais_reports(
            self.feeds.raw("ais_positions"), cleaning.session_salt(self.spark, self.salt)))

    def aligned(self) -> DataFrame:
        from quayside.plans.features import align_calls
        return self._get("aligned", lambda: align_calls(self.calls(), self.cranes(), self.yard(),
                                                        self.weather()), persist=True)

    def targets(self) -> DataFrame:
        from quayside.plans.features import add_delay_targets
        return self._get("targets", lambda: add_delay_targets(self.aligned()), persist=True)

    def features(self) -> DataFrame:
        from quayside.plans.features import build_feature_table
        return self._get("features", lambda: build_feature_table(self.targets()), persist=True)

    def models(self) -> ModelStore:
        """Stored models for the present state of the training feeds."""
        return self._get("models", lambda: ModelStore.of(self.spark, self.base_dir))

    def release(self) -> None:
        """Drop persisted tables of this run."""
        for df in self._memo.values():
            if isinstance(df, DataFrame) and df.is_cached:
                df.unpersist()
        self._memo.clear()
