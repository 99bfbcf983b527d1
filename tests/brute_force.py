"""Naive reference implementations of the library's computations, using dense linear algebra on single series."""

import csv
import datetime as dt
import math
import re
from statistics import NormalDist
from types import SimpleNamespace

import numpy as np
import pandas as pd

Z = 1.959964


def resample_by_key(pdf, key, time, value, rule):
    groups = pdf.dropna(subset=[time, value]).groupby(key)
    return {
        name: group.set_index(time)[value].resample(rule).mean().ffill()
        for name, group in groups
    }


def parse_csv_lines(text):
    return [
        next(csv.reader([line]), [])
        for line in re.split(r"\r?\n", text.removeprefix("\ufeff"))
    ]


def parse_time(text, pattern, time_format):
    try:
        return (
            dt.datetime.strptime(text, time_format)
            if re.fullmatch(pattern, text)
            else None
        )
    except ValueError:
        return None


def export_cells(files):
    date_formats = {
        "Week": (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
        "Month": (r"\d{4}-\d\d", "%Y-%m"),
    }
    rows = []
    for file in files.itertuples():
        lines = parse_csv_lines(file.csv_text)
        header = lines[2] if len(lines) > 2 else []
        if not header or header[0] not in date_formats:
            continue
        keywords = [
            name[: name.rindex(": (")] if ": (" in name and name.endswith(")") else name
            for name in header
        ]
        for line_no, fields in enumerate(lines[3:], start=4):
            date = len(fields) == len(header) and parse_time(
                fields[0], *date_formats[header[0]]
            )
            for column_index, cell in enumerate(fields if date else []):
                cell = "0" if cell == "<1" else cell
                if column_index and cell.isdigit() and int(cell) <= 100:
                    position = (file.export_id, line_no, column_index + 1)
                    rows.append(
                        (
                            *position,
                            keywords[column_index],
                            header[0],
                            date,
                            int(cell),
                            file.exported_at,
                        )
                    )
    columns = (
        "export_id line_no column_no keyword grain period_date interest exported_at"
    )
    return pd.DataFrame(rows, columns=columns.split())


def is_constant(x):
    return len(x) == 0 or np.ptp(x) < 1e-9


def apply_differences(y, *lags):
    y = np.asarray(y, dtype=float)
    for lag in lags:
        y = y[lag:] - y[:-lag]
    return y


def least_squares(columns, target):
    """Fit an OLS regression with an intercept using SVD. Return None if the design matrix is singular."""
    target = np.asarray(target, dtype=float)
    design = np.column_stack([np.ones(len(target)), *columns])
    norms = np.linalg.norm(design, axis=0)
    if (
        len(target) < design.shape[1]
        or not norms.all()
        or np.linalg.cond(design / norms) > 1e11
    ):
        return None
    pseudoinverse = np.linalg.pinv(design / norms) / norms[:, None]
    coefficients = pseudoinverse @ target
    coefficients += pseudoinverse @ (target - design @ coefficients)
    residuals = target - design @ coefficients
    ssr = residuals @ residuals
    return SimpleNamespace(
        coefficients=coefficients,
        residuals=residuals,
        ssr=ssr,
        rows=len(target),
        unit_errors=np.linalg.norm(pseudoinverse, axis=1),
        perfect=ssr <= 1e-20 * max(target @ target, 1),
    )


def autoregression(y, lags, skip=None):
    y, skip = np.asarray(y), max(lags, default=0) if skip is None else skip
    return (
        least_squares([y[skip - lag : len(y) - lag] for lag in lags], y[skip:])
        if len(y) > skip
        else None
    )


def dickey_fuller(y):
    """Return the ADF statistic, p-value, lag order and observation count, or four Nones if the test is undefined."""
    y, n = np.asarray(y), len(y)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    diffs = np.diff(y)

    def regress(lags, skip):
        return least_squares(
            [y[skip:-1], *(diffs[skip - k : -k] for k in range(1, lags + 1))],
            diffs[skip:],
        )

    if n < 4 or not regress(max_lag, max_lag) or regress(max_lag, max_lag).perfect:
        return None, None, None, None
    lags = min(
        range(max_lag + 1),
        key=lambda k: (n - 1 - max_lag) * math.log(regress(k, max_lag).ssr) + 2 * k,
    )
    fit = regress(lags, lags)
    s = (
        fit.coefficients[1]
        / fit.unit_errors[1]
        / math.sqrt(fit.ssr / (fit.rows - lags - 2))
    )
    z = (
        2.1659 + 1.4412 * s + 0.038269 * s**2
        if s <= -1.61
        else 1.7339 + 0.93202 * s - 0.12745 * s**2 - 0.010368 * s**3
    )
    return (
        s,
        0.0 if s < -18.83 else 1.0 if s > 2.74 else NormalDist().cdf(z),
        lags,
        fit.rows,
    )


def autocovariance(x, max_lag):
    deviations = np.asarray(x) - np.mean(x)
    return np.array(
        [deviations[k:] @ deviations[: len(x) - k] for k in range(max_lag + 1)]
    ) / len(x)


def correlogram(x, max_lag):
    """Return the ACF, PACF and Bartlett confidence bands, each indexed by lag."""
    acf = autocovariance(x, max_lag) / np.var(x)
    pacf = [1.0] + [
        np.linalg.solve(toeplitz(acf[:k]), acf[1 : k + 1])[-1]
        for k in range(1, max_lag + 1)
    ]
    bands = [0.0] + [
        Z * math.sqrt((1 + 2 * np.sum(acf[1:k] ** 2)) / len(x))
        for k in range(1, max_lag + 1)
    ]
    return acf, pacf, bands


def kpss(x):
    lags = int(4 * (len(x) / 100) ** 0.25)
    covariances = autocovariance(x, lags)
    long_run_variance = covariances[0] + 2 * sum(
        (1 - k / (lags + 1)) * covariances[k] for k in range(1, lags + 1)
    )
    return np.sum(np.cumsum(x - np.mean(x)) ** 2) / len(x) ** 2 / long_run_variance


def toeplitz(column):
    index = np.arange(len(column))
    return np.asarray(column)[np.abs(index[:, None] - index)]


def hp_trend(y, smoothing):
    y = np.asarray(y, dtype=float)
    second_diff = np.diff(np.eye(len(y)), 2, axis=0)
    system = np.eye(len(y)) + smoothing * second_diff.T @ second_diff
    trend = np.zeros(len(y))
    for _ in range(3):
        trend += np.linalg.solve(
            system, y - trend - smoothing * second_diff.T @ np.diff(trend, 2)
        )
    return trend


def trend_score(values, smoothing, sign):
    trend = hp_trend(values, smoothing)
    n = len(values)
    rise = trend[-1] - trend[0]
    if abs(rise) < 1e-6:
        return 0.0, None, None, 0.0
    line = trend[0] + np.arange(n) * rise / n
    angle = sign * math.degrees(math.atan(rise / n)) / 90
    r2 = max(-2, 1 - np.mean((trend - line) ** 2) / trend.var())
    correlation = np.corrcoef(trend, line)[0, 1]
    return angle, r2, correlation, (3 + correlation + r2) * angle / 5


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(300)


def _integral(integrand, low, high):
    return (
        _WEIGHTS
        @ integrand((high - low) / 2 * _NODES + (high + low) / 2)
        * (high - low)
        / 2
    )


def f_tail(statistic, numerator_dof, denominator_dof):
    """Compute the survival function of the F distribution by quadrature.

    With one numerator degree of freedom, this equals the two-sided t-test p-value at ``sqrt(statistic)``.
    """

    def density(angle):
        return np.sin(angle) ** (numerator_dof - 1) * np.cos(angle) ** (
            denominator_dof - 1
        )

    end = min(math.pi / 2, 20 / math.sqrt(denominator_dof))
    start = min(math.atan(math.sqrt(statistic * numerator_dof / denominator_dof)), end)
    return _integral(density, start, end) / _integral(density, 0, end)


def chi_square_tail(statistic, dof):
    def density(chi):
        return chi ** (dof - 1) * np.exp(-(chi**2) / 2)

    return _integral(density, min(math.sqrt(statistic), 30), 30) / _integral(
        density, 0, 30
    )


def uplift(baseline, segment):
    """Return the uplift, its confidence bounds and the p-value. Inputs must already be scaled to [0, 1]."""
    n1 = len(baseline)
    n2 = len(segment)
    m1 = baseline.mean()
    m2 = segment.mean()
    pooled_std = math.sqrt(
        ((n1 - 1) * baseline.var() + (n2 - 1) * segment.var()) / (n1 + n2 - 2)
    )
    lift = 100 * (m2 - m1) / m1
    margin = 100 * Z * pooled_std / math.sqrt(n1 + n2) / m1
    return (
        lift,
        lift - margin,
        lift + margin,
        f_tail((m1 - m2) ** 2 / pooled_std**2 / (1 / n1 + 1 / n2), 1, n1 + n2 - 2),
    )


def holt_winters_additive(y, alpha, beta, gamma, initial_state, horizon=0):
    """Return the one-step-ahead errors and the forecasts for the next ``horizon`` periods."""
    level, trend, *seasonals = initial_state
    errors = []
    for value in y:
        seasonal = seasonals.pop(0)
        errors.append(value - level - trend - seasonal)
        seasonals.append(gamma * (value - level - trend) + (1 - gamma) * seasonal)
        new_level = alpha * (value - seasonal) + (1 - alpha) * (level + trend)
        level, trend = new_level, beta * (new_level - level) + (1 - beta) * trend
    return np.array(errors), np.array(
        [level + (h + 1) * trend + seasonals[h % 12] for h in range(horizon)]
    )


def lag_polynomials(ar=(), ma=(), sar=(), sma=(), differences=()):
    def multiply_polynomials(nonseasonal, seasonal):
        return np.convolve(
            np.r_[1, nonseasonal], np.r_[1, np.kron(seasonal, np.eye(12)[-1])]
        )

    ar_poly = multiply_polynomials(-np.array(ar, float), -np.array(sar, float))
    for lag in differences:
        ar_poly = np.convolve(ar_poly, np.r_[1, np.zeros(lag - 1), -1])
    return ar_poly, multiply_polynomials(np.array(ma, float), np.array(sma, float))


def impulse_responses(ar_poly, ma_poly, num_steps):
    psi = np.zeros(num_steps)
    for j in range(num_steps):
        ar_term = sum(
            ar_poly[i] * psi[j - i] for i in range(1, min(j + 1, len(ar_poly)))
        )
        psi[j] = (ma_poly[j] if j < len(ma_poly) else 0) - ar_term
    return psi


def arma_covariance(ar_poly, ma_poly, n):
    """Return the covariance matrix of ``n`` consecutive observations, assuming unit innovation variance."""
    size = max(len(ar_poly), len(ma_poly))
    psi = impulse_responses(ar_poly, ma_poly, size)
    equations = np.zeros((size, size))
    for k in range(size):
        for i, coefficient in enumerate(ar_poly):
            equations[k, abs(k - i)] += coefficient
    moments = [
        sum(ma_poly[j] * psi[j - k] for j in range(k, len(ma_poly)))
        for k in range(size)
    ]
    gamma = list(np.linalg.solve(equations, moments))
    while len(gamma) < n:
        gamma.append(-sum(ar_poly[i] * gamma[-i] for i in range(1, len(ar_poly))))
    return toeplitz(gamma[:n])


def exact_fit(w, ar_poly, ma_poly, with_mean=False):
    """Return the Gaussian log-likelihood at the maximum-likelihood mean and variance, with one-step-ahead errors."""
    if len(ar_poly) > 1 and np.abs(np.roots(ar_poly)).max() > 1 - 1e-12:
        return SimpleNamespace(loglik=-math.inf)
    cholesky = np.linalg.cholesky(arma_covariance(ar_poly, ma_poly, len(w) + 1))
    whitened, whitened_ones = np.linalg.solve(
        cholesky[:-1, :-1], np.column_stack([w, np.ones(len(w))])
    ).T
    mean = with_mean * (whitened @ whitened_ones) / (whitened_ones @ whitened_ones)
    whitened = whitened - mean * whitened_ones
    scales = cholesky.diagonal()[:-1]
    variance = whitened @ whitened / len(w)
    return SimpleNamespace(
        loglik=(
            -len(w) * (math.log(2 * math.pi * variance) + 1) / 2 - np.log(scales).sum()
            if variance
            else math.inf
        ),
        mean=mean,
        variance=variance,
        errors=whitened * scales,
        white=whitened,
        next_value=mean + cholesky[-1, :-1] @ whitened,
    )


def dense_loglik(w, ar_poly, ma_poly, variance, mean=0.0):
    """Return the Gaussian log-likelihood at the given mean and variance."""
    covariance = variance * arma_covariance(ar_poly, ma_poly, len(w))
    centred = np.asarray(w) - mean
    return (
        -(
            np.linalg.slogdet(2 * math.pi * covariance)[1]
            + centred @ np.linalg.solve(covariance, centred)
        )
        / 2
    )


def hessian(func, point, steps):
    """Approximate the Hessian of ``func`` at ``point`` using central differences."""
    offsets = np.diag(steps)

    def mixed_diff(a, b):
        return (
            func(point + a + b)
            - func(point + a - b)
            - func(point - a + b)
            + func(point - a - b)
        )

    upper = np.array(
        [
            [mixed_diff(a, b) if i <= j else 0 for j, b in enumerate(offsets)]
            for i, a in enumerate(offsets)
        ]
    )
    return (upper + np.triu(upper, 1).T) / np.outer(steps, steps) / 4


def conditional_shocks(w, ar_poly, ma_poly, burn_in):
    shocks = np.zeros(len(w) + len(ma_poly))
    filtered = np.convolve(w, ar_poly)
    for t in range(burn_in, len(w)):
        shocks[t + len(ma_poly)] = (
            filtered[t] - ma_poly[:0:-1] @ shocks[t + 1 : t + len(ma_poly)]
        )
    return shocks[len(ma_poly) :]


def forecast_recursively(y, shocks, ar_poly, ma_poly, horizon, constant=0.0):
    y, shocks = list(y), [0.0] * len(ma_poly) + list(shocks)
    for _ in range(horizon):
        ar_term = -sum(ar_poly[i] * y[-i] for i in range(1, len(ar_poly)))
        y.append(
            constant
            + ar_term
            + sum(ma_poly[j] * shocks[-j] for j in range(1, len(ma_poly)))
        )
        shocks.append(0.0)
    return np.array(y[-horizon:])


def forecast_deviations(ar_poly, ma_poly, variance, horizon):
    return np.sqrt(
        variance * np.cumsum(impulse_responses(ar_poly, ma_poly, horizon) ** 2)
    )


def rmse(actual, predicted):
    return math.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2))


def months_after(y, num_months):
    return pd.date_range(y.index[-1], periods=num_months + 1, freq="MS")[1:]


def fit_holt_initial_state(y, alpha, beta):
    """Return Holt's minimum SSE for ``alpha`` and ``beta``, then the initial and final level and slope."""
    level, slope, constant = np.eye(3)
    errors = []
    for value in y:
        errors.append(value * constant - level - slope)
        level = level + slope + alpha * errors[-1]
        slope = slope + alpha * beta * errors[-1]
    errors = np.array(errors)
    initial_state = np.append(np.linalg.lstsq(errors[:, :2], -errors[:, 2])[0], 1)
    return (
        np.sum((errors @ initial_state) ** 2),
        *initial_state[:2],
        level @ initial_state,
        slope @ initial_state,
    )
