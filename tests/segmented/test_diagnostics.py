from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get, lit, posexplode, sequence, when

from panelcast.operators import autocorrelation, decompose, stationarity
from panelcast.segmented import holt_fit
from panelcast.segmented.decompose import classical
from panelcast.segmented.regression import LagFactors
from panelcast.segmented.series import LongSeries
from panelcast.segmented.stationarity import kpss_tests
from tests.support import as_series, assert_rows, to_pandas

COMPONENT_COLUMNS = ["trend", "seasonal", "residual"]


@pytest.mark.parametrize("segment_rows", [2, 32, 5000])
def test_kpss_matches_packed_result_for_any_segment_size(
    spark, series, by_key, segment_rows
):
    diffs = {
        (key, d): np.diff(group.x, d)
        for key, group in by_key.items()
        for d in range(min(3, len(group)))
    }
    packed = (
        stationarity.kpss_test(as_series(spark, *diffs.values()))
        .orderBy("key")
        .collect()
    )
    expected = [
        (*case, row.n, row.lags_used, row.statistic, row.stationary)
        for case, row in zip(diffs, packed)
    ]
    kpss_df = kpss_tests(replace(series, segment_rows=segment_rows), "x", max_d=2)
    assert_rows(to_pandas(kpss_df.drop("chosen")), expected, atol=1e-8)


def test_chosen_differencing_order_matches_integration_order(spark):
    noise = np.random.default_rng(3).normal(size=600)
    integrated = [
        noise,
        noise.cumsum(),
        noise.cumsum().cumsum(),
        noise.cumsum().cumsum().cumsum(),
    ]
    packed = as_series(spark, *integrated, 0.1 * np.arange(600), np.zeros(600))
    df = packed.select("key", posexplode("values").alias("step", "x"))
    kpss_df = kpss_tests(
        LongSeries.of(df, ["key"], ["step"], ["x"], segment_rows=200), "x", max_d=2
    )
    assert dict(kpss_df.where("chosen").select("key", "d").collect()) == {
        0: 0,
        1: 1,
        2: 2,
        4: 1,
        5: 0,
    }


def test_pacf_matches_packed_result(spark, series, by_key):
    packed = autocorrelation.regression_pacf(
        as_series(spark, *(group.x for group in by_key.values())), 6
    ).collect()
    expected = [
        (list(by_key)[row.key], row.n, row.lag_no, row.nobs, row.pacf) for row in packed
    ]
    assert_rows(
        to_pandas(LagFactors.of(series, ["y", "x"], 9).pacf("x", 6)),
        expected,
        atol=1e-8,
    )


@pytest.mark.parametrize(
    "season, model",
    [(2, "additive"), (7, "multiplicative"), (4, "additive"), (100, "additive")],
)
def test_decomposition_matches_panel_result(rows, series, season, model):
    panel = rows.select(
        "key", col("step").alias("period"), "step", col("x").alias("value")
    )
    expected = decompose.classical(panel, ["key"], season, model).withColumnRenamed(
        "value", "x"
    )
    assert_rows(
        to_pandas(classical(series, "x", season, model).drop("y")),
        to_pandas(expected),
        atol=1e-8,
    )


def test_decomposition_returns_each_row_once_for_any_last_segment_size(spark):
    df = spark.range(45, 100).select(
        col("id").alias("n"), explode(sequence(lit(1), "id")).alias("x")
    )
    components = classical(
        LongSeries.of(df, ["n"], ["x"], ["x"], segment_rows=48), "x", 6
    )
    expected = [
        (n, x, x if 3 < x <= n - 3 else None)
        for n in range(45, 100)
        for x in range(1, n + 1)
    ]
    assert_rows(to_pandas(components.select("n", "x", "trend")), expected)


def test_multiplicative_decomposition_requires_positive_values(series):
    assert classical(series, "y", 12, "multiplicative").isEmpty()


def test_missing_values_propagate_only_to_dependent_results(spark):
    invalid_value = get(lit([None, np.nan, np.inf]), (col("id") % 3).cast("int"))
    x = when(col("id").between(93, 95), invalid_value).otherwise(F.hash("id") % 100)
    df = spark.range(300).select("id", (col("id") % 3).alias("key"), x.alias("x"))
    series = LongSeries.of(df, ["key"], ["id"], ["x"], segment_rows=32)
    kpss_df = kpss_tests(series, "x", max_d=1).select(
        "statistic", "stationary", "chosen"
    )
    assert list(map(tuple, kpss_df.collect())) == [(None, None, False)] * 6
    assert holt_fit.fit(series, "x", passes=2).isEmpty()
    components = to_pandas(classical(series, "x", 4))
    near_edge_or_gap = components.period.isin([0, 1, *range(29, 34), 98, 99])
    assert len(components) == 300 and np.isfinite(
        components[COMPONENT_COLUMNS][~near_edge_or_gap]
    ).all(axis=None)
    assert (
        components[["trend", "residual"]][near_edge_or_gap].isna().all(axis=None)
        and components.seasonal.notna().all()
    )


def test_empty_input_returns_no_rows(rows):
    series = LongSeries.of(rows.limit(0), ["key"], ["step"], ["x"])
    results = (
        kpss_tests(series, "x", 1),
        classical(series, "x", 4),
        holt_fit.fit(series, "x", passes=2),
    )
    assert all(result.isEmpty() for result in results)
