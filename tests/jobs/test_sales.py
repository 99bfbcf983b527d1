import itertools

import numpy as np
import pandas as pd
import pytest

from panelcast.plans import sales
from tests.brute_force import apply_differences, lag_polynomials
from tests.jobs.test_arima import (
    assert_forecast_rows,
    verify_conditional_forecast,
    is_conditional_minimum,
)

KEYS = ["store_id", "category"]


def min_grid_mse(w, q):
    """Return the minimum residual MSE from a grid search over five values per coefficient."""
    grid = itertools.product((-0.9, -0.5, 0, 0.5, 0.9), repeat=3 + q)
    ar_polys, ma_polys = map(
        np.array,
        zip(*(lag_polynomials([ar], ma, [sar], [sma]) for ar, sar, sma, *ma in grid)),
    )
    residuals = np.zeros((len(ar_polys), 1 + len(w)))
    for t in range(13, len(w)):
        lagged_residuals = residuals[:, t + 2 - ma_polys.shape[1] : t + 1][:, ::-1]
        residuals[:, t + 1] = ar_polys @ w[t - 13 : t + 1][::-1] - np.sum(
            ma_polys[:, 1:] * lagged_residuals, axis=1
        )
    return np.mean(residuals[:, 14:] ** 2, axis=1).min()


def test_sales_forecast_run(tables, tmp_path):
    plans = {"Furniture": ("mean", 12, (), 1), "Office Supplies": ("sum", 18, (1,), 2)}
    orders = tables["store_orders"].dropna(subset="amount").set_index("order_date")
    daily = {
        key: x.resample("D").sum()
        for key, x in orders[orders.category.isin(plans)].groupby(KEYS).amount
    }
    monthly = {key: x.resample("MS").agg(plans[key[1]][0]) for key, x in daily.items()}
    result = (
        tables.run(sales.sales_forecast_run, output_dir=str(tmp_path))
        .sort_values("step")
        .groupby(KEYS)
    )
    not_converged = set(
        pd.read_parquet(tmp_path / "not_converged")[KEYS].itertuples(
            index=False, name=None
        )
    )
    assert list(result.groups) == [
        key for key, y in monthly.items() if len(y) - plans[key[1]][1] >= 36
    ]
    for key, rows in result:
        (_, holdout, differences, q), y, model = (
            plans[key[1]],
            monthly[key],
            rows.iloc[0],
        )
        factors = {
            "ar": [model.ar1],
            "ma": [model.ma1, model.ma2][:q],
            "sar": [model.sar1],
            "sma": [model.sma1],
        }
        forecast = verify_conditional_forecast(
            y[:-holdout], differences, 13, factors, model.sigma2, (), 50
        )
        assert_forecast_rows(rows, y, holdout, *forecast)
        w = np.asarray(apply_differences(y[:-holdout], *differences))
        assert model.sigma2 <= min_grid_mse(w, q) * (1 + 1e-9) and (
            q == 2 or model.ma2 == 0
        )
        assert model.converged == (key not in not_converged)
        assert not model.converged or is_conditional_minimum(w, factors, 13)


def test_rerun_with_different_order_overwrites_stale_output(built, tmp_path):
    for order in [(1, 0, 1, 1, 0, 0), (2, 1, 0)]:
        categories = {"Furniture": ("sum", order, 6, 9)}
        result = built.run(
            sales.sales_forecast_run, output_dir=str(tmp_path), categories=categories
        )
    stored = {
        name: pd.read_parquet(tmp_path / name)
        for name in ("models", "forecasts", "coefficients", "skipped")
    }
    assert len(result) == len(stored["forecasts"]) == 9 * len(stored["models"]) > 0
    assert built.spark.read.parquet(str(tmp_path / "forecasts")).count() == len(result)
    assert (
        set(stored["coefficients"].term) == {"ar1", "ar2", "sigma2"}
        and stored["coefficients"].p_value.notna().any()
    )
    assert not stored["skipped"].duplicated(KEYS).any()


@pytest.mark.parametrize("plan", [("median", (1, 0, 0), 6), ("sum", (1, 0, 0), 6, 5)])
def test_rejects_invalid_plans(built, plan):
    with pytest.raises(ValueError):
        built.run(sales.sales_forecast_run, categories={"Furniture": plan})
