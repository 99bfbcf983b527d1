"""Streaming trend scoring matches the batch results and passes a minimal set of columns to pandas."""

import datetime as dt

import pytest
from pyspark.sql import GroupedData

from panelcast.operators.trend import trend_score
from panelcast.sources.store import BatchTable
from panelcast.streaming.feeds import read_feed
from panelcast.streaming.trend import trend_score_stream
from tests.support import assert_rows, to_pandas

SCHEMA = "name string, number long, opened timestamp, day date, x double"
SERIES_KEYS = [
    (None, 1, dt.datetime(2020, 7, 1, 9)),
    ("", None, dt.datetime(2020, 1, 1, 9)),
    ("a", 2, None),
]


def run_score_stream(spark, folder, keys, *batches):
    feed = BatchTable(spark, str(folder / "feed"))
    for rows in batches:
        feed.append(spark.createDataFrame(rows, SCHEMA).coalesce(1))
    return trend_score_stream(
        read_feed(spark, feed.path, SCHEMA, 1), str(folder), keys, "day", "x", "D", 5
    )


def days(*day_numbers):
    return [
        (*key, dt.date(2020, 1, day), day**1.5 % (7 + offset))
        for offset, key in enumerate(SERIES_KEYS)
        for day in day_numbers
    ]


@pytest.mark.parametrize(
    "keys", [["name", "number", "opened"], []], ids=["null keys", "no keys"]
)
def test_stream_matches_batch_with_late_duplicate_and_invalid_rows(
    spark, tmp_path, keys
):
    invalid_rows = [
        (*SERIES_KEYS[0], None, 1.0),
        *((*SERIES_KEYS[0], dt.date(2020, 2, 1), x) for x in (None, float("nan"))),
    ]
    revised_rows = [(*SERIES_KEYS[1], dt.date(2020, 1, 12), 40.0)]
    batches = [
        days(1, 2, 3, 4, 5, 10, 12, 12),
        invalid_rows,
        [*days(2, 6, 11, 12), *revised_rows],
    ]
    actual = run_score_stream(spark, tmp_path, keys, *batches).select(
        *keys, "n", "score"
    )
    full_df = spark.createDataFrame([row for rows in batches for row in rows], SCHEMA)
    expected = trend_score(full_df, keys, "day", "x", "D", 5, invert=False).select(
        *actual.columns
    )
    assert actual.count() == (len(SERIES_KEYS) if keys else 1)
    assert_rows(to_pandas(actual), to_pandas(expected))


def test_stateful_udf_receives_only_key_and_one_column(spark, tmp_path, monkeypatch):
    column_counts = []
    original_apply = GroupedData.applyInPandasWithState

    def spy_apply(grouped, update_fn, output_schema, *args):
        column_counts.append((len(grouped._df.columns), len(output_schema)))
        return original_apply(grouped, update_fn, output_schema, *args)

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", spy_apply)
    assert run_score_stream(spark, tmp_path, ["name"], days(1, 2, 3)).count() == len(
        SERIES_KEYS
    )
    assert column_counts == [(2, 1)]
