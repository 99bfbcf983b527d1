import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count, desc, lit, spark_partition_id

from panelcast.operators import long_series, profile, windows
from panelcast.operators.windows import Ewm
from panelcast.session import session_settings
from tests.support import assert_rows, from_pandas, to_pandas

KEYS, ORDER = ["key"], ["time", "id"]


@pytest.fixture(autouse=True)
def tiny_blocks(spark, monkeypatch):
    """Shrink blocks, Arrow batches and chunks to a few rows so that tests cross each kind of boundary many times."""
    monkeypatch.setattr(long_series, "ROWS_PER_CHUNK", 1)
    conf_overrides = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, conf_overrides):
        yield


@pytest.fixture(scope="module")
def readings():
    """Return skewed data: a hot key with half its rows tied on time, a NULL key, and keys with one or two rows."""
    rng = np.random.default_rng(0)
    keys = ["hot"] * 420 + [None] * 40 + ["a", "b", "b", "z"]
    pdf = pd.DataFrame({"key": keys, "time": rng.integers(0, 200, len(keys)).clip(100)})
    pdf["id"] = rng.permutation(len(keys))
    pdf["x"] = rng.normal(50, 20, len(keys))
    pdf["gappy"] = pdf.x.where(rng.random(len(keys)) > 0.02)
    return pdf.sort_values(ORDER)


def transform_per_series(readings, column, func):
    return readings.groupby("key", dropna=False)[column].transform(func)


def test_number_rows(spark, readings):
    actual = long_series.number_rows(from_pandas(spark, readings), KEYS, [desc("x")])
    assert_rows(
        to_pandas(actual),
        readings.assign(
            place=transform_per_series(readings, "x", lambda x: x.rank(ascending=False))
        ),
    )


def test_rolling_windows_span_multiple_blocks(spark, readings):
    def build_columns(window):
        return {
            "mean": windows.rolling_mean("gappy", window, 45),
            "before": windows.shift("x", window, 44),
        }

    expected = readings.assign(
        mean=transform_per_series(readings, "gappy", lambda x: x.rolling(45).mean()),
        before=transform_per_series(readings, "x", lambda x: x.shift(44)),
    )
    assert_rows(
        to_pandas(
            long_series.rolling(
                from_pandas(spark, readings), KEYS, ORDER, 44, build_columns
            )
        ),
        expected,
    )


def test_expanding_means(spark, readings):
    actual = long_series.expanding_means(
        from_pandas(spark, readings), KEYS, ORDER, "gappy", mean=3
    )
    expected = readings.assign(
        n_so_far=transform_per_series(readings, "gappy", lambda x: x.notna().cumsum()),
        mean=transform_per_series(readings, "gappy", lambda x: x.expanding(3).mean()),
    )
    assert_rows(to_pandas(actual), expected)


@pytest.mark.parametrize("column, adjust", [("x", False), ("gappy", True)])
def test_ewmas_match_pandas(spark, readings, column, adjust):
    ewm_specs = {
        "slow": Ewm(1e-4, adjust),
        "usual": Ewm(0.2, adjust),
        "memoryless": Ewm(1.0, adjust),
    }
    expected = {
        name: transform_per_series(
            readings,
            column,
            lambda x: x.ewm(alpha=spec.alpha, adjust=adjust).mean().where(x.notna()),
        )
        for name, spec in ewm_specs.items()
    }
    actual = long_series.ewmas(
        from_pandas(spark, readings), KEYS, ORDER, column, **ewm_specs
    )
    assert_rows(to_pandas(actual), readings.assign(**expected), atol=1e-11, rtol=0)


def test_unadjusted_ewma_rejects_missing_values(spark, readings):
    with pytest.raises(Exception, match="fill or drop missing values"):
        long_series.ewmas(
            from_pandas(spark, readings),
            KEYS,
            ORDER,
            "gappy",
            mean=Ewm(0.5, adjust=False),
        )


def test_exact_quantiles_of_distinct_values(spark, readings):
    expected = readings.groupby("key", dropna=False).gappy.describe()
    actual = profile.describe(from_pandas(spark, readings), KEYS, "gappy")
    assert_rows(to_pandas(actual), expected.itertuples(name=None))


def test_results_are_unchanged_after_shuffle_output_loss(spark, readings):
    means_df = long_series.expanding_means(
        from_pandas(spark, readings), KEYS, ORDER, "x", mean=1
    )
    expected = to_pandas(means_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(to_pandas(means_df), expected)


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(30_000).select(lit("hot").alias("key"), lit(0).alias("time"), "id")
    shifted_df = long_series.rolling(
        df, KEYS, ORDER, 10, lambda window: {"before": windows.shift("id", window, 10)}
    )
    counts_df = (
        shifted_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("before").alias("rows"))
    )
    assert to_pandas(counts_df).rows.max() < 3_500


def test_panel_ewma_matches_pandas_for_any_alpha(spark):
    @settings(max_examples=8, deadline=None, database=None, derandomize=True)
    @given(st.floats(1e-6, 1), st.booleans(), st.integers(-3000, 3000))
    def check(alpha, adjust, start):
        panel = pd.DataFrame(
            {
                "key": 1,
                "period": start + np.arange(1500),
                "value": np.cos(np.arange(1500)) * 1e6,
            }
        )
        actual = from_pandas(spark, panel).withColumn(
            "mean", windows.ewma("value", KEYS, Ewm(alpha, adjust))
        )
        assert_rows(
            to_pandas(actual),
            panel.assign(mean=panel.value.ewm(alpha=alpha, adjust=adjust).mean()),
            atol=1e-6,
        )

    check()


def test_ewm_decay_parameters_are_equivalent():
    assert Ewm.of(alpha=0.5) == Ewm.of(span=3) == Ewm.of(com=1) == Ewm.of(halflife=1)


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"span": 3, "com": 1},
        {"alpha": 0},
        {"span": 0.5},
        {"com": -1},
        {"halflife": 0},
    ],
)
def test_ewm_rejects_invalid_decay_parameters(options):
    with pytest.raises(ValueError):
        Ewm.of(**options)
