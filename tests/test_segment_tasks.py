"""Each task collects a bounded number of values into segments, even when the session has few cores."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import size, spark_partition_id

from panelcast.plans.catalog import discover_jobs
from panelcast.segmented import series
from panelcast.segmented.series import LongSeries

READINGS_PER_SITE = 80
SITES_PER_CORE = 30
VALUES_PER_TASK = 400


class SegmentsCaptured(Exception):
    """Raised to abort a job after segmentation, with the segments as its argument."""


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(series, "VALUES_PER_TASK", VALUES_PER_TASK, raising=False)


@pytest.fixture
def count(spark):
    """Return six times the number of values that would fit with one task per core."""
    return READINGS_PER_SITE * SITES_PER_CORE * spark.sparkContext.defaultParallelism


@pytest.fixture
def folder(tmp_path, count):
    ids = np.arange(count)
    times = pd.date_range("2014-01-01", periods=count, freq="min", unit="us")
    site_ids = ids // READINGS_PER_SITE
    readings = {
        "reading_id": ids,
        "site_id": site_ids,
        "counted_at": times,
        "vehicles": ids % 7.0,
        "received_at": times,
    }
    pd.DataFrame(readings).to_parquet(tmp_path / "traffic_counts.parquet")
    return str(tmp_path)


def count_values_by_task(segments):
    sizes = segments.rows.select(
        spark_partition_id(), sum(size(name) for name in segments.columns)
    )
    return (
        pd.DataFrame(sizes.collect(), columns=["task", "size"])
        .groupby("task")["size"]
        .sum()
    )


@pytest.mark.parametrize(
    "name",
    [
        "long_series_differencing",
        "long_series_forecast_run",
        "long_series_holt_forecast",
        "long_series_lag_selection",
        "long_series_pacf",
        "long_series_trend",
    ],
)
def test_segmentation_limits_values_per_task(spark, folder, count, monkeypatch, name):
    original_segments = LongSeries.segments

    def capture_segments(*args, **kwargs):
        raise SegmentsCaptured(original_segments(*args, **kwargs))

    monkeypatch.setattr(LongSeries, "segments", capture_segments)
    with pytest.raises(SegmentsCaptured) as exc_info:
        discover_jobs()[name](spark, folder)
    task_sizes = count_values_by_task(*exc_info.value.args)
    assert task_sizes.sum() == count * len(exc_info.value.args[0].columns)
    assert task_sizes.max() < 4 * VALUES_PER_TASK


def test_filled_gaps_and_lookback_overlap_count_towards_task_size(spark, count):
    endpoints_df = spark.createDataFrame(
        [(0, 1.0), (count // 6 - 1, 2.0)], "period long, value double"
    )
    segments = LongSeries.of_periods(endpoints_df, [], segment_rows=10).segments(
        lookback=60
    )
    assert segments.to_rows().count() == count // 6
    assert count_values_by_task(segments).max() < 4 * VALUES_PER_TASK
