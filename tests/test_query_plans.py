"""Test the physical plan properties that jobs need in order to scale to a large cluster."""

import re

import numpy as np
import pytest

from panelcast.models import arima, starts
from panelcast.operators import long_series, seasonality
from panelcast.plans import inputs
from panelcast.plans.catalog import discover_jobs
from panelcast.plans.sql import load_statements
from tests.support import as_series, get_executed_plan

CUSTOM_FUNCTION_JOBS = {
    "resample_custom_aggregate",
    "series_custom_transform",
    "long_series_user_functions",
}
SEGMENTED_JOBS = {
    "long_series_differencing",
    "long_series_trend",
    "network_daily_pattern",
    "network_minute_correlogram",
}
JVM_ONLY_JOBS = sorted(
    {name for name in load_statements() if not name.startswith("stream_")}
    - CUSTOM_FUNCTION_JOBS
    - SEGMENTED_JOBS
    | {
        "autocorrelation",
        "detrend_polynomial",
        "peak_hour_uplift_test",
        "smoothing_comparison",
    }
)

# Jobs that run on period aggregates, mapped to their expected number of ArrowEvalPython nodes.
TWO_SHUFFLE_JOBS = {
    "decompose_additive": 0,
    "smoothing_comparison": 0,
    "seasonal_subseries": 0,
    "baseline_forecast_errors": 0,
    "stationarity_report": 1,
    "trend_removal_report": 1,
    "trend_score_horizons": 1,
    "ar_model_summary": 1,
    "series_diagnostics": 2,
}


def get_job_plan(built, name):
    return get_executed_plan(discover_jobs()[name](built.spark, built.folder))


@pytest.mark.parametrize("name", JVM_ONLY_JOBS)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(built, name):
    plan = get_job_plan(built, name)
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan
    )
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("name", TWO_SHUFFLE_JOBS)
def test_rows_are_preaggregated_and_stay_partitioned_by_series(built, name):
    plan = get_job_plan(built, name)
    assert plan.count("Exchange") == 2
    assert "partial_avg" in plan.rpartition("Exchange")[2]
    assert plan.count("ArrowEvalPython") == TWO_SHUFFLE_JOBS[name]


def test_scan_uses_predicate_pushdown_and_column_pruning(built):
    plan = get_job_plan(built, "category_alignment")
    assert (
        "ReadSchema: struct<store_id:bigint,order_date:date,category:string,amount:double>"
        in plan
    )
    assert "GreaterThanOrEqual(trade_date,2017-01-01)" in get_job_plan(
        built, "quote_time_slice"
    )


def test_head_and_tail_limits_apply_before_shuffle(built):
    assert (
        len(
            re.findall(
                r"WindowGroupLimit .* 5, Partial",
                get_job_plan(built, "series_head_tail"),
            )
        )
        == 2
    )


def test_seasonal_peaks_use_single_scan_and_no_join(built):
    interest_df = inputs.load_study_interest(built.spark, built.folder)
    cycles_df = seasonality.weekly_cycles(
        interest_df, ["keyword"], "week_date", "interest"
    )
    plan = get_executed_plan(seasonality.find_significant_peaks(cycles_df, ["keyword"]))
    assert [
        plan.count(node) for node in ("FileScan", "ArrowEvalPython", "Exchange", "Join")
    ] == [1, 1, 3, 0]
    assert "posexplode" not in plan.partition("Exchange")[2]


def test_rolling_means_shuffle_readings_twice(built, monkeypatch):
    checkpoint_plans = []
    checkpoint = long_series.checkpoint
    monkeypatch.setattr(
        long_series,
        "checkpoint",
        lambda df: checkpoint_plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    plan = get_job_plan(built, "rolling_mean_std")
    assert [
        subplan.count("Exchange")
        for subplan in (*checkpoint_plans, plan.partition("BroadcastExchange")[0])
    ] == [1, 1]


@pytest.mark.parametrize("name", ["traffic_multi_resample", "quote_calendar_resample"])
def test_rows_are_exploded_per_frequency_only_after_last_shuffle(built, name):
    assert "Generate" not in get_job_plan(built, name).partition("Exchange")[2]


def test_minmax_scaling_uses_no_join(built):
    assert "Join" not in get_job_plan(built, "minmax_scale")


def test_multistart_fit_evaluates_starts_as_rows_and_selects_best_with_min_by(
    spark, monkeypatch
):
    input_dfs, map_batches = [], starts.map_batches
    monkeypatch.setattr(
        starts,
        "map_batches",
        lambda df, *args: input_dfs.append(df) or map_batches(df, *args),
    )
    # Overdifferenced white noise this short has no optimal MA coefficient, which triggers restarts.
    noise_df = as_series(spark, *np.random.default_rng(0).normal(size=(12, 16)))
    estimator = arima.Estimator("unconstrained", start_grid=(-0.5, 0.1, 0.5))
    models = arima.fit(
        arima.with_orders(noise_df, ["key"], [arima.Order(1, 1, 1)]), how=estimator
    )
    grid_df, best_start_df, unconverged_df, restarts_df, _ = input_dfs
    assert (grid_df.count(), best_start_df.count(), models.count()) == (
        12 * (1 + 3 * 3),
        12,
        12,
    )
    assert restarts_df.count() == 9 * unconverged_df.count() > 0
    assert "partial_min_by(_start" in get_executed_plan(
        best_start_df
    ) and "partial_min_by(struct(" in get_executed_plan(models)
