"""Plan checks: the headline jobs plan no Cartesian product and no Python UDF."""

from __future__ import annotations

import pytest

from quayside.plans import costs, features, quality
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    features.aligned_dataset, features.trailing_yard_features,
    features.nearest_weather_lookup, costs.delay_cost_per_call, quality.correlation_matrix,
])
def test_no_cartesian_product_or_python_udf(spark, query):
    text = plan_text(query(spark, data_dir("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad
