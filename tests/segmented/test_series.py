import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, spark_partition_id

from panelcast.segmented import trees
from panelcast.segmented.series import FIRST, LEAD, LongSeries
from panelcast.segmented.trees import INFLOW, PART, SERIES, SUMMARY
from tests.support import assert_rows, from_pandas, get_executed_plan, to_pandas


@pytest.mark.parametrize("lookback", [0, 3, 80])
def test_segments_prepend_lookback_rows(series, readings, lookback):
    segments = series.segments(lookback)
    assert_rows(
        to_pandas(segments.to_rows()),
        readings.drop(columns="time").assign(period=readings.step),
    )
    for row in segments.rows.collect():
        assert row.step == list(range(max(row[FIRST] - lookback, 0), row.step[-1] + 1))
        assert row.step[row[LEAD]] == row[FIRST] and len(row.step) <= 32 + lookback


def test_hot_key_is_distributed_across_partitions_in_one_shuffle(spark, series):
    segments = series.segments(2).rows
    partition_counts = (
        segments.where(f"{SERIES}.key = 'hot'")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert len(partition_counts) >= min(spark.sparkContext.defaultParallelism, 6)
    values_plan = get_executed_plan(segments).partition("Scan ExistingRDD")[0]
    assert values_plan.count(
        "Exchange"
    ) == 1 and "SinglePartition" not in get_executed_plan(segments)


def test_tree_reduce_and_prefix_scan_preserve_order_and_limit_fan_in(series):
    def concat(parts):
        assert len(parts) <= 4
        return np.concatenate(parts)

    segments = series.segments()
    segment_index = array(PART)
    merged = {
        row[SERIES].key: row[SUMMARY]
        for row in segments.reduce(segment_index, concat).collect()
    }
    assert (merged["hot"], merged[None], merged["1"]) == (
        list(range(47)),
        list(range(5)),
        [0],
    )
    scanned = segments.sweep(
        segment_index, concat, trees.make_prefix_scan(concat), "array<long>"
    ).collect()
    assert len(scanned) == 47 + 5 + 3 + 3 + 2 and all(
        (row[INFLOW] or []) == list(range(row[PART])) for row in scanned
    )


@pytest.mark.parametrize("fill", [None, 0.0])
@pytest.mark.parametrize("keys", [["key"], []])
def test_gaps_between_periods_are_filled(spark, keys, fill):
    sparse = pd.Series(
        {
            -40: np.nan,
            -9: 1,
            -8: 2,
            -1: 3,
            0: 4,
            5: np.nan,
            7: 5,
            95: 6,
            96: 7,
            99: np.nan,
        }
    )
    periods = from_pandas(
        spark,
        pd.DataFrame({"key": "a", "period": sparse.index, "value": sparse.values}),
    )
    dense = sparse.reindex(range(-9, 97))
    actual = (
        LongSeries.of_periods(periods, keys, fill, segment_rows=8)
        .segments(1)
        .to_rows()
        .drop("key")
    )
    assert_rows(
        to_pandas(actual),
        (dense.ffill() if fill is None else dense.fillna(fill)).items(),
    )


def test_supports_single_series_without_keys(spark):
    series = LongSeries.of(spark.range(100), [], ["id"], ["id"], segment_rows=8)
    assert sorted(series.segments(2).to_rows().collect()) == [
        (i, i) for i in range(100)
    ]
