"""Test how ARIMA fits are partitioned across tasks and that batch optimizations do not change the results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from panelcast.kernels import arma
from panelcast.kernels.lags import LagPolynomial, lagged
from panelcast.models import arima, search
from panelcast.plans import summaries
from tests.support import as_series, write_test_tables

ORDER_COLUMNS = ["p", "q", "sp", "sq"]


@pytest.fixture
def fitted(monkeypatch):
    """Record the input DataFrame of every ``arima.fit`` call."""
    input_dfs, original_fit = [], arima.fit
    monkeypatch.setattr(
        arima, "fit", lambda df, *args: input_dfs.append(df) or original_fit(df, *args)
    )
    return input_dfs


def assert_orders_contiguous(fits_df):
    """Assert that rows with the same ARIMA order are split only at partition boundaries."""
    pdf = pd.DataFrame(
        fits_df.select(spark_partition_id(), *ORDER_COLUMNS).collect(),
        columns=["task", *ORDER_COLUMNS],
    )
    assert len(pdf.drop_duplicates()) < pdf.task.nunique() + len(
        pdf[ORDER_COLUMNS].drop_duplicates()
    )


def test_auto_arima_search_and_refit_keep_orders_contiguous(spark, tmp_path, fitted):
    rng = np.random.default_rng(0)
    months = pd.date_range("2015-01", periods=60, freq="MS")
    series = (
        np.convolve(rng.normal(size=61), [1, key % 3 * 0.4], "valid")
        for key in range(40)
    )
    monthly = pd.concat(
        pd.DataFrame({"series_id": k, "month_date": months, "amount": y})
        for k, y in enumerate(series)
    )
    days = pd.date_range("2020-01-01", periods=60)
    births = pd.DataFrame(
        {"district_id": 1, "birth_date": days, "births": rng.poisson(40, 60)}
    )
    tables = write_test_tables(
        spark, tmp_path, monthly_series=monthly, daily_births=births
    )
    summaries.auto_arima_summary(
        spark,
        tables.folder,
        max_daily_p=1,
        max_monthly_p=1,
        max_q=1,
        monthly_season=None,
    )
    assert len(fitted) >= 3
    for fits_df in fitted:
        assert_orders_contiguous(fits_df)


def test_walk_forward_search_keeps_orders_contiguous(spark, fitted):
    series = as_series(spark, *np.random.default_rng(0).normal(size=(40, 20)))
    search.walk_forward_search(
        series, ["key"], arima.order_grid(range(3), range(2), range(3)), 2
    )
    assert_orders_contiguous(*fitted)


@pytest.mark.parametrize("delays", [7, 13, 26])
def test_lagged_gram_matrix_matches_direct_computation(delays):
    x = np.random.default_rng(0).normal(size=(70, 3, 4))
    ends = np.array([70, 69, 41, delays + 1])
    columns = np.concatenate([lagged(x[:, 0], delays), x[:, 1:]], axis=1) * (
        np.arange(70)[:, None, None] < ends
    )
    np.testing.assert_allclose(
        arma._lagged_gram(x, delays, ends), arma._gram(columns), rtol=0, atol=1e-12
    )


def test_zero_mean_model_is_unaffected_by_other_mean_terms_in_batch():
    rng = np.random.default_rng(0)
    ar, ma = (LagPolynomial(*rng.uniform(-0.3, 0.3, (2, 2, 2)), 12) for _ in range(2))
    w = rng.normal(size=(50, 2))
    lengths = np.array([50, 50])

    def evaluate_first_model(other_has_mean):
        fit = arma.exact_likelihood(
            ar, ma, w, lengths, np.array([False, other_has_mean])
        )
        return np.vstack([*fit[:5], fit.shocks(), *fit.gradient()])[:, 0]

    np.testing.assert_array_equal(
        evaluate_first_model(False), evaluate_first_model(True)
    )
