import re

import numpy as np
import pandas as pd
import pytest

from panelcast.models.archive import accuracy_by_step
from panelcast.models.forecast import normal_bounds
from panelcast.plans import forecasting
from panelcast.session import session_settings
from tests.support import assert_rows, from_pandas, get_executed_plan, to_pandas


def test_stored_forecasts_are_packed_before_shuffle_without_sorting(built):
    with session_settings(built.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            forecasting.forecast_accuracy_tracking(built.spark, built.folder)
        )
    assert "ShuffledHashJoin" in plan and not re.search(r"\bSort", plan)
    assert re.search(r"Exchange .*\n(.*Filter .*\n)?.*MapInArrow", plan)


@pytest.mark.parametrize(
    "level, order", [(None, ["key", "period"]), (0.95, ["period", "key"])]
)
def test_accuracy_includes_null_keys_and_forecasts_but_excludes_missing_actuals(
    spark, level, order
):
    rng = np.random.default_rng(0)
    issued = [
        (key, period, step)
        for key in ("a", "unseen", None)
        for period in range(-2, 12)
        for step in (1, 2)
    ]
    forecasts = pd.DataFrame(issued, columns=["key", "period", "step"])
    forecasts = forecasts.assign(forecast=rng.normal(size=len(issued)), std_error=0.5)
    forecasts.loc[forecasts.period == 2, "forecast"] = None
    observed = [
        (key, period) for key in ("a", None) for period in (0, 1, 2, 5, 6, 7, 9)
    ]
    actuals = pd.DataFrame(observed, columns=["key", "period"]).assign(
        value=rng.normal(size=len(observed))
    )
    actuals.loc[actuals.period == 6, "value"] = None

    joined = forecasts.merge(actuals.dropna(subset="value"))
    expected = []
    for key, errors in (joined.forecast - joined.value).groupby(
        [joined.key.fillna(""), joined.step]
    ):
        abs_err = errors.dropna().abs()
        covered = abs_err <= 0.5 * 1.959964
        expected.append(
            (
                *key,
                len(errors),
                errors.mean(),
                abs_err.mean(),
                (abs_err**2).mean() ** 0.5,
                covered.mean(),
            )
        )

    archive_df = from_pandas(spark, forecasts.sort_values(order)).withColumns(
        normal_bounds(0.95)
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        metrics = to_pandas(
            accuracy_by_step(archive_df, from_pandas(spark, actuals), ["key"], level)
        )
    assert_rows(metrics.fillna({"key": ""}), expected)
