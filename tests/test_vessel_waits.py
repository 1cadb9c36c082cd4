"""Predicted berth waits: what each vessel's past adds up to, and errors on later calls."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from quayside.plans import vessel_waits
from quayside.plans.context import PortData
from quayside.sources.feeds import Feeds
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predicted_waits(spark, folder):
    calls = vessel_waits.berthed_calls(Feeds(spark, data_dir(folder)).raw("port_calls")).toPandas().set_index("port_call_id")
    got = vessel_waits.vessel_wait_prediction(spark, data_dir(folder)).toPandas().set_index("port_call_id")
    assert got.index.is_unique and set(got.index) == set(calls.index[calls["split"] != "train"])
    for call, r in got.iterrows():
        past = calls[(calls["vessel_id"] == r.vessel_id) & (calls["berth_start"] <= r.actual_arrival) & (calls.index != call)]
        assert r.past_calls == len(past)
        assert np.isclose(r.past_wait_hours, past["wait_hours"].mean(), equal_nan=True)
    assert (got["predicted_wait_hours"] >= 0).all()
    test, mean = got[got["split"] == "test"], calls.loc[calls["split"] == "train", "wait_hours"].mean()
    error = lambda guess: np.sqrt(((test["wait_hours"] - guess) ** 2).mean())
    assert error(test["predicted_wait_hours"]) <= 1.1 * error(mean)
    # The second run answers with the stored model.
    assert PortData(spark, data_dir(folder)).models().newest(vessel_waits.KIND)
    again = vessel_waits.vessel_wait_prediction(spark, data_dir(folder)).toPandas().set_index("port_call_id")
    pd.testing.assert_series_equal(got["predicted_wait_hours"].sort_index(), again["predicted_wait_hours"].sort_index())
