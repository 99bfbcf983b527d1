import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, spark_partition_id

from panelcast.models import autoregression, lag_search
from panelcast.models.lag_search import search_lags
from tests import brute_force
from tests.support import as_series, get_executed_plan


def simulate_ar_series(seed, n, ar_coefs):
    y = np.random.default_rng(seed).normal(size=n)
    for t in range(n):
        y[t] += sum(coef * y[t - lag] for lag, coef in ar_coefs.items() if lag <= t)
    return y


@pytest.fixture(scope="module")
def samples():
    """Return white noise, seasonal and very smooth series of varying length, then three with no valid lag selection."""
    ar_specs = [
        {},
        {1: 0.6, 12: 0.8, 13: -0.48},
        {1: 2.0, 2: -1.0},
        {3: 0.3, 7: -0.3, 15: 0.3},
    ]
    simulated = [
        1e5 + simulate_ar_series(seed, n, coefs)
        for seed in range(3)
        for n in (34, 60, 400)
        for coefs in ar_specs
    ]
    return [*simulated, np.ones(60), np.arange(60.0), simulated[0][:20]]


@pytest.mark.parametrize(
    "criterion, first_budget", [("bic", 1024), ("bic", 1), ("aic", 16), ("hqic", 10**6)]
)
def test_search_lags_matches_exhaustive_search(spark, samples, criterion, first_budget):
    series = as_series(spark, *samples)
    expected = {
        row.key: row.lags
        for row in autoregression.select_lags(series, 15, criterion=criterion).collect()
    }
    actual = search_lags(series, ["key"], 15, criterion, first_budget)
    assert {row.key: row.lags for row in actual.collect()} == expected
    assert list(expected.values()).count(None) == 3 and (
        criterion != "bic" or [] in expected.values()
    )


def test_forty_lag_search_is_distributed_across_partitions(spark, monkeypatch):
    checkpoints = []
    checkpoint = lag_search.checkpoint
    monkeypatch.setattr(
        lag_search,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    y = simulate_ar_series(0, 3000, {1: 0.4, 24: 0.3, 39: -0.2})
    [actual] = search_lags(
        as_series(spark, y).drop("key"), [], 40, first_budget=64
    ).collect()
    fit = brute_force.autoregression(y, [1, 24, 39], skip=40)
    assert actual.lags == [1, 24, 39]
    assert actual.criterion == pytest.approx(
        fit.rows * math.log(fit.ssr / fit.rows) + 3 * math.log(fit.rows)
    )
    assert (
        max(
            df.select(spark_partition_id()).distinct().count() for df in checkpoints[1:]
        )
        > 1
    )


def test_many_series_are_not_split_and_factors_shuffle_once_per_pass(
    spark, monkeypatch
):
    checkpoints = []
    plans = []
    checkpoint = lag_search.checkpoint

    def record_checkpoint(df):
        plans.append(get_executed_plan(df))
        checkpoints.append(checkpoint(df))
        return checkpoints[-1]

    monkeypatch.setattr(lag_search, "checkpoint", record_checkpoint)
    num_series = 8 * spark.sparkContext.defaultParallelism
    series = as_series(
        spark,
        *(simulate_ar_series(seed, 40, {1: 0.6, 12: 0.3}) for seed in range(num_series))
    )
    actual = search_lags(series, ["key"], 15, "aic", first_budget=64).select(
        "key", "lags"
    )
    expected = autoregression.select_lags(series, 15, criterion="aic").select(
        "key", "lags"
    )
    assert sorted(actual.collect()) == sorted(expected.collect())
    _, first_pass_df, second_pass_df, *_ = checkpoints
    assert first_pass_df.agg(F.sum(size("subtrees"))).first()[0] > num_series
    assert second_pass_df.count() == first_pass_df.filter(size("subtrees") > 0).count()
    assert len(re.findall(r"Exchange .*\n.*Project \[.*_triangle", plans[2])) == 1


def test_preserves_rows_with_null_keys_or_no_values(spark):
    y = simulate_ar_series(0, 60, {1: 0.6, 12: 0.3}).tolist()
    series = spark.createDataFrame(
        [(None, y), (1, y), (2, None), (3, [])], "key long, values array<double>"
    )
    [expected] = autoregression.select_lags(as_series(spark, y), 15).collect()
    actual = (
        search_lags(series, ["key"], 15, first_budget=1)
        .select("key", "lags")
        .orderBy("key")
        .collect()
    )
    assert actual == [(None, expected.lags), (1, expected.lags), (2, None), (3, None)]


def test_invalid_arguments_fail_fast(spark):
    for max_lag, criterion in [(64, "bic"), (0, "bic"), (3, "best")]:
        with pytest.raises(ValueError):
            search_lags(as_series(spark), ["key"], max_lag, criterion)
