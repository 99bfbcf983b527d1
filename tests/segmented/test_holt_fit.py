import itertools
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from panelcast.segmented import holt_fit
from panelcast.segmented.series import LongSeries
from tests import brute_force
from tests.support import assert_rows, from_pandas, to_pandas

STATE_COLUMNS = ["sse", "start_level", "start_slope", "level", "slope"]


@pytest.mark.parametrize(
    "segment_rows, alpha, beta",
    [(1, 0.4, 0.1), (32, 0, 0), (7, 1, 1), (5000, 0.002, 0.01)],
)
def test_initial_state_matches_least_squares_for_any_segment_size(
    series, by_key, segment_rows, alpha, beta
):
    models = holt_fit.fit(replace(series, segment_rows=segment_rows), "x", alpha, beta)
    expected = [
        (
            key,
            len(group),
            len(group) - 1,
            *brute_force.fit_holt_initial_state(group.x, alpha, beta),
        )
        for key, group in by_key.items()
        if len(group) >= 5
    ]
    assert_rows(
        to_pandas(models.select("key", "n", "last_period", *STATE_COLUMNS)),
        expected,
        atol=1e-7,
    )


def test_search_recovers_true_parameters_and_is_no_worse_than_grid_search(spark):
    true_params = {0: (0.5, 0.2), 1: (0.05, 0.02)}
    rng, pdfs = np.random.default_rng(1), {}
    for key, (alpha, beta) in true_params.items():
        shocks = rng.normal(size=4000)
        slopes = np.cumsum(np.append(0, alpha * beta * shocks))[:-1]
        levels = np.cumsum(np.append(50, slopes + alpha * shocks))[:-1]
        pdfs[key] = pd.DataFrame(
            {"key": key, "step": range(len(shocks)), "x": levels + slopes + shocks}
        )
    series = LongSeries.of(
        from_pandas(spark, pd.concat(pdfs.values())),
        ["key"],
        ["step"],
        ["x"],
        segment_rows=500,
    )

    models = holt_fit.fit(series, "x").collect()
    assert len(models) == 2
    for model in models:
        x = pdfs[model.key].x
        np.testing.assert_allclose(
            [model.alpha, model.beta], true_params[model.key], rtol=0.25
        )
        expected = brute_force.fit_holt_initial_state(x, model.alpha, model.beta)
        np.testing.assert_allclose(
            [model[name] for name in STATE_COLUMNS], expected, rtol=1e-7
        )
        candidates = [
            true_params[model.key],
            *itertools.product([0, 0.01, 0.04, 0.1, 0.3, 0.55, 1], repeat=2),
        ]
        assert model.sse <= min(
            brute_force.fit_holt_initial_state(x, *params)[0] for params in candidates
        )


def test_prediction_intervals_accumulate_variance_over_horizon(spark):
    schema = "key string, last_period long, alpha double, beta double, level double, slope double, sigma2 double"
    models = spark.createDataFrame([("a", 99, 0.4, 0.25, 10.0, -0.5, 4.0)], schema)

    def build_expected(step):
        margin = (
            brute_force.Z
            * 2
            * np.sqrt(1 + sum((0.4 * (1 + 0.25 * lag)) ** 2 for lag in range(1, step)))
        )
        return "a", step, 99 + step, *(10 - 0.5 * step + np.array([0, -margin, margin]))

    assert_rows(
        to_pandas(holt_fit.forecast(models, ["key"], 30)),
        map(build_expected, range(1, 31)),
        atol=1e-5,
    )


@pytest.mark.parametrize(
    "options", [{"alpha": 1.1}, {"beta": -0.1}, {"passes": 0}, {"zoom": 1}]
)
def test_rejects_invalid_options(series, options):
    with pytest.raises(ValueError):
        holt_fit.fit(series, "x", **options)
