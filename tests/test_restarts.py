"""Jobs that store tables must end in the same state regardless of interruptions or reruns."""

import datetime as dt
import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from panelcast.plans import arima, forecasting, loading, scoring, streams
from panelcast.sources.store import BatchTable, KeyedTable
from panelcast.sources.tables import SCHEMAS
from panelcast.streaming.aggregates import resample_stream
from panelcast.streaming.feeds import read_feed
from panelcast.streaming.smoothing import SmoothingJob
from panelcast.streaming.trend import trend_score_stream
from tests.support import assert_rows, get_executed_plan, write_test_tables

# Each job, with the write counts after which its successive runs are interrupted.
FAILURE_POINTS = [
    (loading.interest_export_load, [1, 2]),
    (loading.interest_history_upsert, [1, 2]),
    (scoring.seasonality_report_run, [2, 3]),
    (forecasting.ar_model_refresh, [1, 3]),
    (forecasting.forecast_accuracy_tracking, [1]),
    (arima.sarima_saved_model_forecast, [1]),
    (streams.stream_hourly_traffic, [5]),
    (streams.stream_monthly_sales, [2]),
    (streams.stream_holt_forecast, [1, 2, 2]),
    (streams.stream_trend_scores, [2]),
    (streams.stream_traffic_smoothing, [8, 5]),
]


def inject_failure_after(patch, num_writes, table_suffix=""):
    original_append = BatchTable.append
    write_counter = itertools.count(1)

    def append_then_fail(*args, **kwargs):
        batch_id = original_append(*args, **kwargs)
        if args[0].path.endswith(table_suffix) and next(write_counter) == num_writes:
            raise InterruptedError("stopped for the test")
        return batch_id

    patch.setattr(BatchTable, "append", append_then_fail)


@pytest.mark.parametrize(
    "job, stops", FAILURE_POINTS, ids=[job.__name__ for job, _ in FAILURE_POINTS]
)
def test_interrupted_job_resumes_without_data_loss_or_duplicates(
    built, tmp_path, monkeypatch, job, stops
):
    for num_writes in stops:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            inject_failure_after(patch, num_writes)
            built.run(job, output_dir=str(tmp_path))
    assert_rows(built.run(job, output_dir=str(tmp_path)), built.run(job))


def test_ingest_resumes_after_failure_at_each_table(built, tmp_path, monkeypatch):
    job = streams.stream_export_ingest
    expected = built.run(job)
    for folder, tables in {
        "first": ["arrivals", "weekly_interest"],
        "second": ["quarantine"],
    }.items():
        for table in tables:
            with monkeypatch.context() as patch, pytest.raises(
                Exception, match="stopped for the test"
            ):
                inject_failure_after(patch, 1, table)
                built.run(job, output_dir=str(tmp_path / folder))
        assert_rows(built.run(job, output_dir=str(tmp_path / folder)), expected)
    assert len(pd.read_parquet(tmp_path / "first/quarantine")) == len(
        pd.read_parquet(tmp_path / "second/quarantine")
    )


def test_long_stream_deduplicates_redelivered_rows_across_snapshots(spark, tmp_path):
    feed = BatchTable(spark, str(tmp_path / "feed"))
    schema = "id long, key string, day date, x double"
    for batch_id in range(18):
        feed.append(
            spark.createDataFrame(
                [(batch_id // 2, None, dt.date(2020, 1, 1), 1.5)], schema
            ).coalesce(1)
        )
    stream = read_feed(spark, feed.path, schema, files_per_batch=1)
    totals = resample_stream(
        stream, str(tmp_path), "id", ["key"], "day", "x", "MS", {"total": F.sum("x")}
    )
    assert totals.collect() == [(None, dt.date(2020, 1, 1), 13.5)]


def test_streams_quarantine_invalid_records(built, tmp_path):
    built.run(streams.stream_hourly_traffic, output_dir=str(tmp_path))
    is_invalid = built["traffic_counts"][["counted_at", "vehicles"]].isna().any(axis=1)
    assert len(pd.read_parquet(tmp_path / "set_aside")) == is_invalid.sum()
    built.run(streams.stream_export_ingest, output_dir=str(tmp_path))
    assert {"no_header", "bad_header", "bad_width", "bad_date"} <= set(
        pd.read_parquet(tmp_path / "quarantine").problem
    )


def test_saved_models_are_not_refitted(built, tmp_path):
    for _ in range(2):
        built.run(arima.sarima_saved_model_forecast, output_dir=str(tmp_path))
    assert set(pd.read_parquet(tmp_path / "models").batch) == {0}


def test_saved_models_are_not_reused_when_training_data_changes(built, tmp_path):
    earlier = built["monthly_series"].query("month_date < '2023-10-01'")
    job = arima.sarima_saved_model_forecast
    output_dir = str(tmp_path / "out")
    write_test_tables(built.spark, tmp_path, monthly_series=earlier).run(
        job, output_dir=output_dir
    )
    for holdout in (48, 24):
        assert_rows(
            built.run(job, output_dir=output_dir, holdout=holdout),
            built.run(job, holdout=holdout),
        )
    revised = write_test_tables(
        built.spark,
        tmp_path / "revised",
        monthly_series=earlier.eval("amount = 2 * amount"),
    )
    assert_rows(revised.run(job, output_dir=output_dir), revised.run(job))


def test_forecast_archive_appends_only_new_origins(built, tmp_path):
    job = forecasting.forecast_accuracy_tracking
    output_dir = str(tmp_path / "out")
    reports = built["monthly_series"].dropna(subset="amount")
    cutoff = reports.month_date.median().replace(day=1).normalize()
    write_test_tables(
        built.spark, tmp_path, monthly_series=reports[reports.month_date < cutoff]
    ).run(job, output_dir=output_dir)
    for _ in range(2):
        assert_rows(built.run(job, output_dir=output_dir), built.run(job), rtol=1e-6)
    archive = pd.read_parquet(tmp_path / "out/forecasts")
    assert (
        set(archive.batch) == {0, 1}
        and not archive.duplicated(["series_id", "origin", "step"]).any()
    )


def test_rerun_overwrites_reports(built, tmp_path):
    def run_and_count_rows():
        built.run(arima.sarima_grid_search, output_dir=str(tmp_path), sp=[0], sq=[0])
        return [
            len(pd.read_parquet(tmp_path / name))
            for name in ("skipped", "leaderboard", "best_orders")
        ]

    initial_counts = run_and_count_rows()
    assert min(initial_counts) > 0 and run_and_count_rows() == initial_counts


def test_single_series_batch_accesses_only_its_own_state(spark, tmp_path):
    def make_reading(reading_id, site_id, hour):
        timestamp = dt.datetime(2020, 1, 1) + dt.timedelta(hours=hour)
        return reading_id, site_id, timestamp, 1.0, timestamp

    feed = BatchTable(spark, str(tmp_path / "feed"))
    schema = SCHEMAS["traffic_counts"]
    job = SmoothingJob(spark, str(tmp_path / "means"), streams.TRAFFIC_SMOOTHING)
    for rows in (
        [*(make_reading(site, site, 0) for site in range(50)), make_reading(50, 7, 30)],
        [make_reading(51, 7, 60)],
    ):
        feed.append(spark.createDataFrame(rows, schema))
        stream = read_feed(spark, feed.path, schema)
        job.process(stream)
        trend_score_stream(
            stream, str(tmp_path), ["site_id"], "counted_at", "vehicles", "D", 9
        )
    for path in (tmp_path / "means/tails", tmp_path / "scores"):
        assert pd.read_parquet(path).groupby(
            "batch", observed=True
        ).site_id.nunique().tolist() == [50, 1]
    tails = KeyedTable(
        spark, str(tmp_path / "means/tails"), ["site_id"], bucket_by=["site_id"]
    )
    active_df, inactive_df = (
        tails.lookup(spark.createDataFrame([(site,)], "site_id long"))
        for site in (7, 8)
    )
    assert (
        not any("batch=0" in name for name in active_df.inputFiles())
        and active_df.count() == 1
    )
    assert (
        "PushedFilters: [IsNotNull(_bucket), EqualTo(_bucket,"
        in get_executed_plan(inactive_df)
        and inactive_df.count() == 1
    )
    assert pd.read_parquet(tmp_path / "means/frontier/batch=1").open_batches[
        0
    ].tolist() == [1]


def test_multi_series_batch_does_not_read_stored_scores(spark, tmp_path, monkeypatch):
    def append_batch(keys_df, days):
        dates = explode(lit([dt.date(2020, 1, day) for day in days])).alias("day")
        feed.append(keys_df.select("id", dates).withColumn("x", F.day("day")))
        return read_feed(spark, feed.path, "id long, day date, x int")

    feed = BatchTable(spark, str(tmp_path / "feed"))
    read_calls = []
    original_read = BatchTable.read
    trend_score_stream(
        append_batch(spark.range(10_000), [1, 2]),
        str(tmp_path),
        ["id"],
        "day",
        "x",
        "D",
        9,
    )
    monkeypatch.setattr(
        BatchTable,
        "read",
        lambda table, batches: read_calls.append(batches)
        or original_read(table, batches),
    )
    scores = trend_score_stream(
        append_batch(spark.range(0, 10_000, 50), [3]),
        str(tmp_path),
        ["id"],
        "day",
        "x",
        "D",
        9,
    )
    assert read_calls == [[0, 1]] and scores.where("n = 3 AND score > 0").count() == 200
    assert len(pd.read_parquet(tmp_path / "scores/batch=1")) == 200


def test_new_batch_refits_only_affected_series(built, tmp_path):
    result = built.run(forecasting.ar_model_refresh, output_dir=str(tmp_path))
    assert set(result.outcome) == {"kept", "inserted", "updated"}
    refitted = pd.read_parquet(tmp_path / "models/batch=1")
    assert set(refitted.series_id) == set(result.series_id[result.outcome != "kept"])


def test_smoothing_waits_for_late_data_and_quarantines_invalid_records(spark, tmp_path):
    def to_time(hour):
        return hour and dt.datetime(2020, 1, 1) + dt.timedelta(hours=hour)

    def process_batch(*readings):
        rows = [
            (row_id, 1, to_time(counted), vehicles, to_time(received))
            for row_id, counted, vehicles, received in readings
        ]
        feed.append(spark.createDataFrame(rows, SCHEMAS["traffic_counts"]))
        job.process(read_feed(spark, feed.path, SCHEMAS["traffic_counts"]))
        return sorted(pd.read_parquet(tmp_path / "results").reading_id)

    feed = BatchTable(spark, str(tmp_path / "feed"))
    job = SmoothingJob(spark, str(tmp_path), streams.TRAFFIC_SMOOTHING)
    assert process_batch(
        (1, 1, 10.0, 1),
        (3, 30, 60.0, 30),
        (7, None, 1.0, 30),
        (8, 31, 1.0, 30),
        (9, 2, 1.0, 30),
    ) == [1]
    duplicates = [(3, 30, 60.0, 30), (1, 1, 10.0, 1)]
    assert process_batch(
        *duplicates, (2, 20, 20.0, 44), (4, 50, 30.0, 50), (6, 50, None, 50)
    ) == [1, 2]
    assert [
        row.mean_so_far for row in job.finish().orderBy("reading_id").collect()
    ] == [10, 15, 30, 30]
    quarantined = pd.read_parquet(tmp_path / "set_aside")
    expected = {1: "out_of_turn", 6: "no_value", 7: "no_time", 8: "early", 9: "late"}
    assert dict(zip(quarantined.reading_id, quarantined.reason)) == expected
