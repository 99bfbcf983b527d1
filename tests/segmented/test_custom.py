import datetime as dt
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, make_dt_interval, nullif

from panelcast.segmented import custom
from panelcast.segmented.custom import (
    MergeableAggregate,
    StatefulTransform,
    aggregate_periods,
    transform_series,
)
from panelcast.session import session_settings
from tests.support import assert_rows, get_executed_plan, to_pandas

CHUNK_SIZE = 32
SCHEMA = "step long, result double"


@pytest.fixture(autouse=True)
def small_batches(spark):
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(CHUNK_SIZE)}
    ):
        yield


def make_resetting_total(reset_every):
    """Return a running-total step function that resets every `reset_every` steps, bounding how long state persists."""

    def update_total(total, chunk):
        assert len(chunk) <= CHUNK_SIZE
        totals = []
        for step, x in zip(chunk.step.tolist(), chunk.x.tolist()):
            totals.append(total := x + (total if total and step % reset_every else 0))
        return total, chunk.assign(result=totals)[chunk.step % 5 != 1]

    return update_total


@pytest.mark.parametrize(
    "reset_every, wrap, streamed",
    [
        (7, lambda step_fn: StatefulTransform(step_fn, warm_up=8), False),
        (70, lambda step_fn: StatefulTransform(step_fn, warm_up=8), False),
        (5000, lambda step_fn: StatefulTransform(step_fn, warm_up=0, repairs=2), True),
        (5000, lambda step_fn: StatefulTransform(step_fn).__call__, True),
    ],
    ids=["guessed", "repaired", "never forgets", "plain generator"],
)
def test_chunked_transforms_match_pandas(rows, readings, reset_every, wrap, streamed):
    result = transform_series(
        rows,
        ["key"],
        ["time", "step"],
        wrap(make_resetting_total(reset_every)),
        SCHEMA,
        CHUNK_SIZE,
    )
    totals = readings.groupby(
        ["key", readings.step // reset_every], dropna=False
    ).x.cumsum()
    assert_rows(
        to_pandas(result),
        readings.assign(result=totals)[readings.step % 5 != 1][result.columns],
    )
    assert ("Sort [key" in get_executed_plan(result)) == streamed


def test_segments_are_shuffled_once_across_multiple_passes(spark, rows, monkeypatch):
    plans, original_checkpoint = [], custom.checkpoint
    monkeypatch.setattr(
        custom,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or original_checkpoint(df),
    )
    transform = StatefulTransform(make_resetting_total(70), warm_up=8)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plans.append(
            get_executed_plan(
                transform_series(
                    rows, ["key"], ["time", "step"], transform, SCHEMA, CHUNK_SIZE
                )
            )
        )
    grouping_plan, *pass_plans = plans
    assert (
        len(pass_plans) > 2
        and "collect_list" in grouping_plan
        and not any("collect_list" in plan for plan in pass_plans)
    )
    assert not any(
        re.search(r"Exchange .*\n(.*(Project|Filter) .*\n)*.*Scan .*_lead", plan)
        for plan in pass_plans
    )
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def every_value(chunks):
    return ",".join(str(value) for chunk in chunks for value in chunk[:CHUNK_SIZE])


ORDERED_CONCAT = MergeableAggregate(
    lambda values: values[:CHUNK_SIZE].tolist(),
    lambda a, b: a + b,
    lambda acc: ",".join(map(str, acc)),
)


@pytest.mark.parametrize(
    "aggregate", [ORDERED_CONCAT, every_value], ids=["merged", "streamed"]
)
def test_chunked_aggregates_match_pandas(rows, by_key, aggregate):
    def step_to_hours(step):
        return step + 2000 * (step >= 1000)

    timestamp_col = lit(dt.date(2020, 1, 20)).cast("timestamp_ntz") + make_dt_interval(
        hours="hours"
    )
    timestamped_df = rows.withColumn(
        "hours", col("step") + 2000 * (col("step") >= 1000).cast("int")
    ).withColumn("at", timestamp_col)
    actual = aggregate_periods(
        timestamped_df, ["key"], ["at"], "step", "MS", aggregate, "string", CHUNK_SIZE
    )
    expected = []
    for key, group in by_key.items():
        steps = pd.Series(
            group.step.values,
            pd.Timestamp("2020-01-20")
            + pd.to_timedelta(step_to_hours(group.step), "h"),
        )
        expected += [
            (key, period, len(values), ",".join(map(str, values)) or None)
            for period, values in steps.resample("MS")
        ]
    assert_rows(to_pandas(actual), expected)
    assert (
        min(row[2] for row in expected) == 0
        and max(row[2] for row in expected) > 10 * CHUNK_SIZE
    )


def test_count_is_complete_when_aggregate_exits_early(spark):
    df = spark.range(100).select(
        "id", lit(dt.date(2020, 1, 1)).alias("day"), nullif("id", lit(0)).alias("x")
    )
    result = aggregate_periods(
        df, [], ["day", "id"], "x", "D", lambda chunks: next(chunks).iloc[0], "long"
    )
    assert result.select("n", "result").collect() == [(99, 1)]


def test_transform_can_buffer_rows_until_end_of_series(rows, by_key):
    def emit_last_row(chunks):
        *_, last_row = (chunk.tail(1) for chunk in chunks)
        yield last_row.assign(result=np.nan)

    result = transform_series(rows, ["key"], ["step"], emit_last_row, SCHEMA)
    assert_rows(
        to_pandas(result),
        [(key, len(group) - 1, None) for key, group in by_key.items()],
    )
