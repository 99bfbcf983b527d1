"""A table with a single series needs no key column."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, lit

from panelcast.models import arima, search
from panelcast.models.stepwise import auto_arima
from panelcast.operators import (
    custom,
    decompose,
    long_series,
    profile,
    seasonality,
    windows,
)
from panelcast.operators.packed import to_series
from panelcast.operators.resample import resample, to_panel
from panelcast.operators.stationarity import adf_test
from panelcast.operators.trend import trend_score
from tests.support import assert_rows, from_pandas, to_pandas

ORDERS = arima.order_grid([0, 1], [1], [0, 1])


def monthly(rows, keys):
    return to_series(rows, keys, "time", "x", "MS")


def rolling_mean(rows, keys):
    return long_series.rolling(
        rows,
        keys,
        ["time"],
        4,
        lambda window: {"mean": windows.rolling_mean("x", window, 5)},
    )


OPERATIONS = {
    "resample": lambda rows, keys: resample(
        rows, keys, "time", "30T", {"x": avg("x")}, carry=["x"]
    ),
    "decompose": lambda rows, keys: decompose.classical(
        to_panel(rows, keys, "time", "x", "MS"), keys, 12
    ),
    "rolling": rolling_mean,
    "ewma": lambda rows, keys: long_series.ewmas(
        rows, keys, ["time"], "x", mean=windows.Ewm(0.3)
    ),
    "head_and_tail": lambda rows, keys: long_series.head_and_tail(rows, keys, ["time"]),
    "describe": lambda rows, keys: profile.describe(rows, keys, "x"),
    "transform": lambda rows, keys: custom.series_apply(
        rows, keys, "time", lambda pdf: pdf[["x"]].diff(), "x double"
    ),
    "stationarity": lambda rows, keys: adf_test(monthly(rows, keys)),
    "trend": lambda rows, keys: trend_score(rows, keys, "time", "x", "W"),
    "peaks": lambda rows, keys: seasonality.find_significant_peaks(
        seasonality.weekly_cycles(rows, keys, "time", "x"), keys
    ),
    "search": lambda rows, keys: search.walk_forward_search(
        monthly(rows, keys), keys, ORDERS, 3
    ),
    "stepwise": lambda rows, keys: auto_arima(monthly(rows, keys), keys, 1, 1).select(
        "p", "d", "q", "aic"
    ),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_unkeyed_result_matches_constant_key_result(spark, name):
    weeks = pd.date_range("2020-01-01", "2023-12-31", freq="W")
    values = np.random.default_rng(0).integers(10, 20, len(weeks)) + 60.0 * (
        weeks.month == 12
    )
    df = from_pandas(spark, pd.DataFrame({"time": weeks, "x": values}))
    expected = to_pandas(
        OPERATIONS[name](df.withColumn("key", lit(1)), ["key"]).drop("key")
    )
    assert len(expected) > 0
    assert_rows(to_pandas(OPERATIONS[name](df, [])), expected)
