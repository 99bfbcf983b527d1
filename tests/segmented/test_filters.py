from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from panelcast.operators import decompose
from panelcast.segmented.autocorrelation import correlogram
from panelcast.segmented.backtest import walk_forward
from panelcast.segmented.regression import LagFactors
from panelcast.segmented.series import LongSeries
from panelcast.segmented.smoothing import holt
from panelcast.segmented.trend import LOOKBACK, hp_filter
from tests import brute_force
from tests.support import as_series, assert_rows, get_executed_plan, to_pandas


@pytest.mark.parametrize(
    "segment_rows, smoothing",
    [(4, 129600.0), (7, 0.01), (32, 1600.0), (5000, 129600.0)],
)
def test_hp_filter_matches_packed_result_for_any_segment_size(
    spark, series, by_key, segment_rows, smoothing
):
    packed = decompose.hp_filter(
        as_series(spark, *(group.x for group in by_key.values())), smoothing
    ).orderBy("key")
    expected = [
        (key, step, *components)
        for key, row in zip(by_key, packed.collect())
        for step, components in enumerate(zip(row.trend, row.cycle))
    ]
    filtered = hp_filter(
        replace(series, segment_rows=segment_rows).segments(LOOKBACK + 1),
        "x",
        smoothing,
    ).to_rows()
    assert_rows(
        to_pandas(filtered.select("key", "step", "trend", "cycle")),
        expected,
        atol=1e-7,
        rtol=0,
    )


def test_hp_filter_matches_least_squares_when_high_smoothing_couples_all_segments(
    series, by_key
):
    x = by_key["hot"].x.to_numpy()
    design_matrix = np.vstack(
        [1e6 * np.diff(np.eye(len(x)), 2, axis=0), np.eye(len(x))]
    )
    expected = (
        x.mean()
        + np.linalg.lstsq(design_matrix, np.append(np.zeros(len(x) - 2), x - x.mean()))[
            0
        ]
    )
    filtered = (
        hp_filter(series.segments(LOOKBACK), "x", 1e12)
        .to_rows()
        .where("key = 'hot'")
        .select("step", "trend")
    )
    assert_rows(to_pandas(filtered), enumerate(expected), atol=1e-5, rtol=0)


def test_chained_filters_share_one_shuffle_and_one_udf_pass(series):
    plan = get_executed_plan(
        holt(hp_filter(series.segments(LOOKBACK), "x"), "x", 0.5, 0.5).to_rows()
    )
    downstream_plan = plan.partition("REPARTITION_BY_NUM")[0]
    assert (
        downstream_plan.count("Exchange"),
        downstream_plan.count("ArrowEvalPython"),
    ) == (1, 1)


def test_rejects_insufficient_lookback_or_segment_size(series):
    with pytest.raises(ValueError, match="lookback of 2"):
        hp_filter(series.segments(), "x")
    with pytest.raises(ValueError, match="48 values"):
        holt(series.segments(), "x", 0.5, 0.5, season=24)


@pytest.mark.parametrize(
    "alpha, beta, gamma, season",
    [(0.7, 0.1, 0, 0), (0.002, 0.01, 0, 0), (0.3, 0.05, 0.2, 12)],
)
def test_holt_smoothing_matches_sequential_recurrence(
    series, by_key, alpha, beta, gamma, season
):
    def smooth_sequentially(x):
        cycle = max(season, 1)
        if len(x) < 2 * cycle:
            yield from [(None, None, None)] * len(x)
            return
        level = x[:cycle].mean()
        slope = (x[cycle : 2 * cycle].mean() - x[:cycle].mean()) / cycle
        seasonals = list(x[:cycle] - level)
        for value in x:
            base = level + slope
            seasonal = seasonals.pop(0)
            prev_level = level
            level = alpha * (value - seasonal) + (1 - alpha) * base
            slope = beta * (level - prev_level) + (1 - beta) * slope
            seasonals.append(gamma * (value - base) + (1 - gamma) * seasonal)
            yield base + seasonal, level, slope

    expected = [
        (key, t, *state)
        for key, group in by_key.items()
        for t, state in enumerate(smooth_sequentially(group.x.to_numpy()))
    ]
    smoothed = holt(series.segments(1), "x", alpha, beta, gamma, season).to_rows()
    assert_rows(
        to_pandas(smoothed.select("key", "step", "fitted", "level", "slope")),
        expected,
        atol=1e-7,
    )


@pytest.mark.parametrize("max_lag", [0, 5, 100])
def test_correlogram_matches_brute_force(series, by_key, max_lag):
    def build_expected(key, x):
        last_lag = min(max_lag, len(x) - 1)
        acf, _, bands = brute_force.correlogram(x, last_lag)
        columns = {
            "lag_no": range(last_lag + 1),
            "autocovariance": acf * np.var(x),
            "acf": acf,
            "bartlett_band": bands,
        }
        return pd.DataFrame(
            {
                "key": key,
                "n": len(x),
                **columns,
                "flat_band": brute_force.Z / len(x) ** 0.5,
            }
        )

    expected = pd.concat(
        build_expected(key, group.x)
        for key, group in by_key.items()
        if key not in ("flat", "1")
    )
    assert_rows(to_pandas(correlogram(series, "x", max_lag)), expected, atol=1e-7)


def test_missing_values_produce_nulls_without_raising(spark):
    invalid_value = get(lit([None, np.nan, np.inf]), (col("id") % 3).cast("int"))
    x = when(col("id").between(30, 32), invalid_value).otherwise(F.hash("id") % 100)
    df = spark.range(300).select("id", (col("id") % 3).alias("key"), x.alias("x"))
    series = LongSeries.of(df, ["key"], ["id"], ["x"], segment_rows=16)
    factors = LagFactors.of(series, ["x"], for_adf=True)
    after_gap_df = (
        holt(hp_filter(series.segments(LOOKBACK), "x"), "x", 0.5, 0.5)
        .to_rows()
        .where("period > 10")
    )
    results = [
        after_gap_df.select("trend", "level"),
        walk_forward(series, "x", 2, n_train=11).select("predicted"),
        correlogram(series, "x", 3).select("acf"),
        factors.fit("x", 2)
        .select("sigma2")
        .union(factors.adf_test("x").select("p_value")),
    ]
    assert {
        value for result in results for row in result.collect() for value in row
    } == {None}
