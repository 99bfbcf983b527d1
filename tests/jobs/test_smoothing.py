import numpy as np
import pandas as pd
import pytest

from panelcast.plans import decomposition, smoothing
from tests import brute_force
from tests.support import assert_rows, write_test_tables


def build_monthly_frame(tables, columns):
    frames = [
        pd.DataFrame({"series_id": key, **columns(y)})
        for key, y in tables.monthly.items()
    ]
    return pd.concat(frames).rename_axis("month_date").reset_index()


def test_ewma_long_series(tables):
    vehicles_by_site = tables.readings.groupby("site_id").vehicles
    expected = tables.readings[["reading_id", "site_id", "counted_at"]].assign(
        ewma_recursive=vehicles_by_site.transform(
            lambda x: x.ewm(span=12, adjust=False).mean()
        ),
        ewma_adjusted=vehicles_by_site.transform(lambda x: x.ewm(halflife=6).mean()),
    )
    assert_rows(tables.run(smoothing.ewma_long_series), expected, rtol=0)


def test_smoothing_comparison(tables):
    def build_columns(y):
        level = y.ewm(alpha=0.7, adjust=False).mean()
        return {
            "observed": y,
            "sma_6": y.rolling(6).mean(),
            "sma_12": y.rolling(12).mean(),
            "ewma_span_12": y.ewm(span=12, adjust=False).mean(),
            "ewma_halflife_6": y.ewm(halflife=6).mean(),
            "ses_level": level,
            "ses_fitted": level.shift().fillna(y),
        }

    assert_rows(
        tables.run(smoothing.smoothing_comparison),
        build_monthly_frame(tables, build_columns),
    )


@np.errstate(over="ignore", invalid="ignore")
def test_holt_trend_smoothing(tables):
    trend_ops = {"add": (np.add, np.subtract), "mul": (np.multiply, np.divide)}
    expected = []
    for key, y in tables.monthly.items():
        for trend_form, (apply_trend, compute_trend) in trend_ops.items():
            if len(y) < 2 or (trend_form == "mul" and y.min() <= 0):
                continue
            level = y.iloc[0]
            trend = compute_trend(y.iloc[1], y.iloc[0])
            for month, value in y.items():
                fitted = apply_trend(level, trend)
                prev_level = level
                level = 0.7 * value + 0.3 * fitted
                trend = 0.1 * compute_trend(level, prev_level) + 0.9 * trend
                values = np.array([fitted, level, trend, apply_trend(level, trend)])
                expected.append(
                    (
                        key,
                        trend_form,
                        month,
                        *np.where(np.isfinite(values).cumprod(), values, np.nan),
                    )
                )
    assert_rows(tables.run(smoothing.holt_trend_smoothing), expected)


def test_holt_values_are_null_from_first_overflow(spark, tmp_path):
    months = pd.date_range("2020-01", periods=5, freq="MS")
    spike_df = pd.DataFrame(
        {"series_id": 1, "month_date": months, "amount": [1.0, 1e120, 1.0, 1.0, 1.0]}
    )
    result = smoothing.holt_trend_smoothing(
        spark, write_test_tables(spark, tmp_path, monthly_series=spike_df).folder
    )
    values = [
        value
        for row in result.where("trend_form = 'mul'").orderBy("month_date").collect()
        for value in row[3:]
    ]
    assert np.isfinite(values[:7]).all() and values[7:] == [None] * 13


def test_fitted_initial_state_does_not_increase_sse(tables):
    def compute_sse(job):
        joined_df = tables.run(job).merge(
            build_monthly_frame(tables, lambda y: {"observed": y})
        )
        squared_errors = ((joined_df.observed - joined_df.fitted) ** 2).fillna(np.inf)
        return squared_errors.groupby([joined_df.series_id, joined_df.trend_form]).sum()

    fitted_sse = compute_sse(smoothing.holt_fitted_start)
    baseline_sse = compute_sse(smoothing.holt_trend_smoothing)
    assert (fitted_sse <= baseline_sse * (1 + 1e-9) + 1e-9).all()
    for key, sse in fitted_sse.xs("add", level="trend_form").items():
        y, jacobian = tables.monthly[key], np.eye(14)[:, :2]
        errors = brute_force.holt_winters_additive(y, 0.7, 0.1, 0, np.zeros(14))[0]
        jacobian = brute_force.holt_winters_additive(0 * y, 0.7, 0.1, 0, jacobian)[0]
        assert sse == pytest.approx(
            np.sum((errors - jacobian @ np.linalg.lstsq(jacobian, errors)[0]) ** 2),
            1e-9,
            1e-9,
        )


def test_holt_winters_smoothing(tables):
    expected = []
    for key, y in tables.monthly.items():
        if len(y) < 24 or y.min() <= 0:
            continue
        level = y[:12].mean()
        trend = (y[12:24].mean() / level) ** (1 / 12)
        seasonals = list(y[:12] / level)
        for month, value in y.items():
            seasonal = seasonals.pop(0)
            projected_level = level * trend
            prev_level = level
            level = 0.7 * value / seasonal + 0.3 * projected_level
            trend = 0.1 * level / prev_level + 0.9 * trend
            seasonals.append(0.7 * value / projected_level + 0.3 * seasonal)
            expected.append(
                (key, month, projected_level * seasonal, level, trend, seasonals[-1])
            )
    assert_rows(tables.run(smoothing.holt_winters_smoothing), expected)


def test_macro_trend_cycle(tables):
    economies = brute_force.resample_by_key(
        tables["macro_quarters"], "economy_id", "quarter_end", "realgdp", "QE"
    )
    expected = []
    for key, y in economies.items():
        trend = (
            brute_force.hp_trend(y, 1600) if len(y) >= 3 else np.full(len(y), np.nan)
        )
        expected += [(key, *row) for row in zip(y.index, y, trend, y - trend)]
    assert_rows(tables.run(decomposition.macro_trend_cycle), expected)


def test_detrend_polynomial(tables):
    def build_columns(y, degree):
        x = np.arange(len(y))
        trend = (
            np.polynomial.Polynomial.fit(x, y, degree)(x) if len(y) > degree else np.nan
        )
        return {"degree": degree, "trend": trend, "detrended": y - trend}

    expected = pd.concat(
        [
            build_monthly_frame(tables, lambda y: build_columns(y, 1)),
            build_monthly_frame(tables, lambda y: build_columns(y, 2)),
        ]
    )
    assert_rows(tables.run(decomposition.detrend_polynomial), expected, atol=1e-6)


def test_stabilize_and_detrend(tables):
    def build_columns(y):
        log_y = np.log(y.where(y > 0))
        return {
            "log_value": log_y,
            "sqrt_value": np.sqrt(y.where(y >= 0)),
            "cbrt_value": np.cbrt(y),
            "minus_rolling": log_y - log_y.rolling(12).mean(),
            "minus_ewma": log_y - log_y.ewm(halflife=12).mean(),
        }

    assert_rows(
        tables.run(decomposition.stabilize_and_detrend),
        build_monthly_frame(tables, build_columns),
    )


def test_trend_removal_report(tables):
    expected = []
    for key, y in tables.monthly.items():
        if len(y) < 36 or y.min() <= 0 or brute_force.is_constant(y):
            continue
        log_y = np.log(y)
        detrended = log_y - log_y.rolling(12).mean().rolling(2).mean().shift(-6)
        seasonals = detrended.groupby(log_y.index.month).mean()
        methods = {
            "none": y,
            "rolling": log_y - log_y.rolling(12).mean(),
            "ewma": log_y - log_y.ewm(halflife=12).mean(),
            "diff1": log_y.diff(),
            "diff2": log_y.diff().diff(),
            "decompose": detrended
            - (seasonals - seasonals.mean())[log_y.index.month].to_numpy(),
        }
        for method, values in methods.items():
            statistic, p_value, lags, _ = brute_force.dickey_fuller(values.dropna())
            is_stationary = None if p_value is None else p_value <= 0.05
            expected.append(
                (key, method, values.count(), statistic, p_value, lags, is_stationary)
            )
    assert_rows(tables.run(decomposition.trend_removal_report), expected, atol=1e-6)
