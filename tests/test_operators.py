import datetime as dt
import itertools
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sqrt

from panelcast.functions import arrays, distributions
from panelcast.operators import (
    autocorrelation,
    custom,
    decompose,
    neighbours,
    packed,
    panel,
    stationarity,
    trend,
)
from panelcast.operators.causality import granger
from tests import brute_force
from tests.support import as_series, assert_rows, get_executed_plan, to_pandas

NOISE = np.random.default_rng(5).normal(size=(3, 500))


def test_survival_functions_match_quadrature(spark):
    cases = list(
        itertools.product(
            (0.0, 0.3, 2.0, 9.0, 60.0), (1, 2, 3, 6, 7), (1, 2, 5, 58, 199, 200, 5001)
        )
    )
    x, a, b = map(col, "xab")
    p_values = [
        distributions.student_t_two_sided_pvalue(-sqrt(x), b),
        distributions.f_sf(x, a, b),
        distributions.chi_square_sf(x, a),
    ]
    actual = (
        spark.createDataFrame(cases, "x double, a int, b long")
        .select(x, a, b, *p_values)
        .toDF(*"xabtfc")
    )
    expected = [
        (
            x,
            a,
            b,
            brute_force.f_tail(x, 1, b),
            brute_force.f_tail(x, a, b),
            brute_force.chi_square_tail(x, a),
        )
        for x, a, b in cases
    ]
    assert_rows(to_pandas(actual), expected, atol=1e-12)


def test_normal_quantile_is_inverse_of_cdf(spark):
    probabilities = [1e-9, 0.001, 0.3, 0.5, 0.975]
    quantile = distributions.normal_quantile(col("share"))
    df = spark.createDataFrame(
        [(p,) for p in [*probabilities, 0.0, None]], "share double"
    )
    actual = to_pandas(
        df.select(quantile, distributions.normal_cdf(quantile)).toDF("z", "share")
    )
    assert_rows(
        actual,
        [(NormalDist().inv_cdf(p), p) for p in probabilities] + [(None, None)] * 2,
    )


def test_correlogram_of_five_points(spark):
    row = autocorrelation.correlogram(as_series(spark, [12, 5, 11, 12, 9])).first()
    assert row.acf == pytest.approx(
        [1, -0.443678, -0.255172, 0.249425, -0.050575], abs=1e-6
    )
    assert row.pacf[2] == pytest.approx(-0.562813, abs=1e-6)


def test_cycle_length_is_detected_only_for_periodic_series(spark):
    series = as_series(
        spark, np.sin(np.arange(500) * 2 * np.pi / 30) + 0.1 * NOISE[0], np.arange(9)
    )
    assert [
        row.cycle_length
        for row in autocorrelation.cycle_length(series).orderBy("key").collect()
    ] == [30, None]


def test_linear_trend_is_scored_by_slope_angle(spark):
    series = as_series(spark, [9, 0, 1, 2, 3], [5] * 4)
    rising, flat = trend.score_recent(series, 4, invert=False).orderBy("key").collect()
    expected = pytest.approx((0.409666, 0.825, 1, 0.395327), abs=1e-6)
    assert (rising.angle, rising.r2, rising.correlation, rising.score) == expected
    assert (flat.angle, flat.r2, flat.correlation, flat.score) == (0, None, None, 0)


def test_to_series_packs_only_latest_periods_at_high_frequency(spark):
    times = [
        dt.datetime(1990, 1, 1),
        dt.datetime(2020, 1, 1),
        dt.datetime(2020, 1, 1, 0, 0, 2),
    ]
    df = spark.createDataFrame(
        [(1, time, x) for x, time in enumerate(times)],
        "key int, time timestamp_ntz, x int",
    )
    assert packed.to_series(df, ["key"], "time", "x", "S", latest=5).first()[
        "values"
    ] == [0, 0, 1, 1, 2]
    with pytest.raises(ValueError, match="latest periods"):
        packed.to_series(df, ["key"], "time", "x", "S")


def test_classical_decomposition_recovers_exact_seasonality(spark):
    pattern = np.array([3.0, -1, 4, -1, -5, 9, -9])
    df = packed.unpack(
        as_series(spark, np.arange(28) + np.tile(pattern, 4)), ["key"], value="values"
    )
    components = to_pandas(decompose.classical(df, ["key"], 7)).sort_values("period")
    np.testing.assert_allclose(components.seasonal, np.tile(pattern, 4))
    np.testing.assert_allclose(
        components.residual, [np.nan] * 3 + [0] * 22 + [np.nan] * 3, atol=1e-12
    )
    with pytest.raises(ValueError, match="model must be"):
        decompose.classical(df, ["key"], 7, "multiplicate")


def test_polynomial_trends_of_higher_degree(spark):
    df = packed.unpack(as_series(spark, NOISE[0, :40]), ["key"], value="values")
    x = np.arange(40)
    trends = (
        to_pandas(decompose.polynomial_trends(df, ["key"], [0, 4]))
        .sort_values("period")
        .groupby("degree")
        .trend
    )
    for degree, fitted in trends:
        np.testing.assert_allclose(
            fitted,
            np.polynomial.Polynomial.fit(x, NOISE[0, :40], degree)(x),
            atol=1e-12,
        )


def test_stationarity_tests_detect_order_of_integration(spark):
    series = as_series(spark, NOISE[0], NOISE[0].cumsum(), NOISE[0].cumsum().cumsum())
    result = stationarity.differencing_order(series).withColumn(
        "by_kpss", stationarity.kpss_differences("values")
    )
    assert [(row.d, row.by_kpss) for row in result.orderBy("key").collect()] == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]


def test_only_seasonal_random_walk_needs_seasonal_differencing(spark):
    seasonal_walk = NOISE[0, :480].reshape(-1, 12).cumsum(axis=0).ravel()
    series = as_series(spark, NOISE[0], NOISE[0].cumsum(), seasonal_walk, [1, 2])
    assert [
        row.sd
        for row in stationarity.seasonal_differences(series, 12)
        .orderBy("key")
        .collect()
    ] == [0, 0, 1, 0]


def test_dickey_fuller_with_fixed_lag(spark):
    row = stationarity.adf_test(
        as_series(spark, NOISE[1]), max_lag=3, autolag=False
    ).first()
    assert (row.lags_used, row.nobs, row.stationary) == (3, 496, True)


def test_rounding_error_is_not_treated_as_variance(spark):
    differenced_df = packed.replace_values(
        as_series(spark, 1e4 + np.arange(60) / 10), arrays.difference("values")
    )
    assert autocorrelation.correlogram(differenced_df).isEmpty()
    assert stationarity.adf_test(differenced_df).first().statistic is None


def test_granger_detects_lag_and_direction(spark):
    pair_df = as_series(spark, NOISE[0, :-2] + NOISE[1, 2:]).withColumn(
        "other", lit(NOISE[0, 2:].tolist())
    )
    forward = granger(pair_df, "values", "other", 3).orderBy("lag_no").collect()
    backward = granger(pair_df, "other", "values", 3).orderBy("lag_no").collect()
    assert [row.f_p < 0.01 for row in forward + backward] == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "start, stop", [(0, 3), (2, None), (-4, None), (1, -2), (-20, 20), (5, 2)]
)
def test_slice_rows_matches_python_slicing(spark, start, stop):
    df = packed.unpack(as_series(spark, range(9), range(2)), ["key"], value="values")
    expected = [
        (key, value)
        for key, size in enumerate((9, 2))
        for value in range(size)[start:stop]
    ]
    assert_rows(
        to_pandas(panel.slice_rows(df, ["key"], start, stop).drop("period")), expected
    )


def test_slice_time_includes_end_period_and_pushes_down_filter(built):
    df = built.spark.read.parquet(f"{built.folder}/traffic_counts.parquet")
    times = built["traffic_counts"].counted_at
    assert (
        panel.slice_time(df, "counted_at", "2013").count()
        == (times.dt.year == 2013).sum()
    )
    january_df = panel.slice_time(df, "counted_at", "2013-01-01", "2013-01-31")
    assert january_df.count() == (times.dt.month == 1).sum()
    assert "GreaterThanOrEqual(counted_at" in get_executed_plan(january_df)


def test_to_long_validates_column_types(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), "x")], "id long, day date, text string"
    )
    with pytest.raises(TypeError, match="'text' of type string cannot be a value"):
        panel.to_long(df, ["id"], "day", ["text"])
    with pytest.raises(ValueError, match="time column 'date' is missing"):
        panel.to_long(df, ["id"], "date", ["id"])


@pytest.fixture
def days(spark):
    rows = [
        ("a", dt.date(2020, month, day), float(day))
        for month in (1, 8)
        for day in (9, 2, 5)
    ]
    return spark.createDataFrame(
        [*rows, (None, dt.date(2020, 1, 1), None)], "key string, day date, x double"
    )


def test_custom_aggregate_can_return_any_type(days):
    result = custom.resample_apply(
        days,
        ["key"],
        "day",
        "x",
        "QS",
        lambda x: x.astype(str).str.cat(sep=" "),
        "string",
    )
    expected = [
        ("a", 1, 3, "2.0 5.0 9.0"),
        ("a", 4, 0, None),
        ("a", 7, 3, "2.0 5.0 9.0"),
        (None, 1, 0, None),
    ]
    assert_rows(to_pandas(result.withColumn("label", F.month("label"))), expected)


def test_custom_transform_can_return_arbitrary_rows(days):
    def take_first_two(pdf):
        return pdf.dropna().head(2)[["x", "key"]]

    result = custom.series_apply(
        days, ["key"], "day", take_first_two, "key string, x double"
    )
    assert_rows(to_pandas(result), [("a", 2), ("a", 5)])


def test_custom_functions_reject_oversized_groups(days):
    with pytest.raises(Exception, match="more than 5 rows"):
        custom.series_apply(
            days, ["key"], "day", lambda pdf: pdf, days.schema, max_rows=5
        ).collect()
    with pytest.raises(Exception, match="more than 2 rows"):
        custom.resample_apply(
            days, ["key"], "day", "x", "M", len, "int", max_rows=2
        ).collect()


def test_neighbour_search_is_accurate_under_skew_and_invariant_to_shard_and_block_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    duplicates = np.tile(rng.normal(size=60), (400, 1))
    near_duplicates = rng.normal(size=60) + rng.normal(0, 0.4, (400, 60))
    values = np.vstack([duplicates, near_duplicates, rng.normal(size=(400, 60))])
    result = to_pandas(
        neighbours.most_correlated(as_series(spark, *values), "key")
    ).sort_values(["key", "place"])
    exact_corr = np.corrcoef(values) - 3 * np.eye(len(values))
    np.testing.assert_allclose(
        result.correlation, exact_corr[result.key, result.neighbour], atol=1e-12
    )
    assert not result.duplicated(["key", "neighbour"]).any()
    assert (
        np.mean(-np.sort(-exact_corr)[:, :5].ravel() - result.correlation <= 0.05)
        > 0.97
    )

    monkeypatch.setattr(neighbours, "SHARD_SIZE", 40)
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 60 * 100)
    sharded_result = to_pandas(
        neighbours.most_correlated(as_series(spark, *values), "key")
    )
    # The first 400 series are identical, so they are interchangeable as neighbours.
    sharded_result, result = (
        pdf.assign(neighbour=pdf.neighbour.clip(lower=399))
        for pdf in (sharded_result, result)
    )
    assert_rows(sharded_result, result, key=["key", "place"])
