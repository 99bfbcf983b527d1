"""Jobs that replay a stored table as a feed and run a streaming job over it.

To resume an interrupted run, call the job again with the same ``output_dir``.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, format_string, split

from panelcast.functions.columns import alias_columns
from panelcast.functions.frequencies import WEEK, frequency
from panelcast.operators.windows import Ewm
from panelcast.plans.inputs import KEYWORD_KEYS, SITE_KEYS, TICKER_KEYS
from panelcast.plans.outputs import NUM_SUBFOLDERS, Outputs
from panelcast.sources.exports import TITLE_LINES
from panelcast.sources.folders import TEXT, base_name, unpack_files
from panelcast.sources.splits import SPLIT, CsvFolder
from panelcast.sources.tables import read_table
from panelcast.streaming import aggregates, feeds
from panelcast.streaming.ingest import ingest_weekly_exports
from panelcast.streaming.smoothing import SmoothingJob, SmoothingConfig
from panelcast.streaming.trend import trend_score_stream

NUM_BATCHES = 3

TRAFFIC_SMOOTHING = SmoothingConfig(
    row_id="reading_id",
    keys=SITE_KEYS,
    time="counted_at",
    value="vehicles",
    arrival="received_at",
    max_delay=dt.timedelta(hours=24),
    window=12,
    alpha=Ewm.of(span=12).alpha,
)


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest exports from a landing folder and return the latest value for each keyword and week.

    Each file name encodes the export ID and the export timestamp in microseconds.
    """
    outputs = Outputs(spark, "stream_export_ingest", output_dir)
    microseconds = frequency("U")
    file_name = format_string(
        "%d.%d.csv", "export_id", microseconds.period("exported_at")
    )
    unpack_files(
        read_table(spark, data_dir, "interest_exports"),
        file_name,
        outputs.path("landing"),
        NUM_SUBFOLDERS,
    )

    landing = CsvFolder(spark, outputs.path("landing"), TITLE_LINES)
    files = feeds.stream_csv_folder(landing, outputs.path("arrivals"), NUM_BATCHES)
    export_id, export_micros = (
        split(base_name(), r"\.")[i].cast("long") for i in (0, 1)
    )
    files = files.select(
        *alias_columns(
            export_id=export_id, exported_at=microseconds.label(export_micros)
        ),
        SPLIT,
        TEXT
    )
    weekly_interest = ingest_weekly_exports(files, outputs.folder)
    return weekly_interest.select(
        "keyword", "week_date", "interest", "export_id", "exported_at", "n_cells"
    )


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate hourly traffic per site from a feed with duplicate, late and invalid readings."""
    outputs = Outputs(spark, "stream_hourly_traffic", output_dir)
    feed = feeds.replay(
        read_table(spark, data_dir, "traffic_counts"), outputs.path("feed"), NUM_BATCHES
    )
    aggs = {
        "readings": count("*"),
        "vehicles_sum": F.sum("vehicles"),
        "vehicles_mean": avg("vehicles"),
        "vehicles_max": F.max("vehicles"),
    }
    return aggregates.resample_stream(
        feed,
        outputs.folder,
        "reading_id",
        SITE_KEYS,
        "counted_at",
        "vehicles",
        "H",
        aggs,
        label="hour_start",
    )


def stream_monthly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly sales per store and category from a feed that delivers each order line exactly once."""
    outputs = Outputs(spark, "stream_monthly_sales", output_dir)
    keys = ["store_id", "category"]
    lines = read_table(spark, data_dir, "store_orders").select(
        *keys, "order_date", "amount"
    )
    aggs = {
        "n_lines": count("*"),
        "amount_sum": F.sum("amount"),
        "amount_mean": avg("amount"),
        "sale_days": aggregates.count_distinct_days("order_date"),
    }
    feed = feeds.replay(lines, outputs.path("feed"), NUM_BATCHES)
    return aggregates.resample_stream(
        feed,
        outputs.folder,
        None,
        keys,
        "order_date",
        "amount",
        "MS",
        aggs,
        label="month_date",
    )


def stream_holt_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each ticker's Holt level, trend and one-step forecast from quotes that may arrive out of order."""
    outputs = Outputs(spark, "stream_holt_forecast", output_dir)
    feed = feeds.replay(
        read_table(spark, data_dir, "daily_quotes").drop("volume"),
        outputs.path("feed"),
        NUM_BATCHES,
    )
    return aggregates.holt_stream(
        feed,
        outputs.folder,
        TICKER_KEYS,
        "trade_date",
        "close_price",
        alpha=0.7,
        beta=0.1,
    )


def stream_trend_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each keyword's 14-week trend score from a feed of new and revised weekly values."""
    outputs = Outputs(spark, "stream_trend_scores", output_dir)
    interest = read_table(spark, data_dir, "search_interest").drop("fetched_at")
    feed = feeds.replay(interest, outputs.path("feed"), NUM_BATCHES)
    scores = trend_score_stream(
        feed, outputs.folder, KEYWORD_KEYS, "week_date", "interest", WEEK, periods=14
    )
    return scores.select(
        "keyword", "n", WEEK.label("last_period").alias("last_week"), "score"
    )


def stream_traffic_smoothing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute rolling, expanding and exponentially weighted means per site from readings arriving up to a day late."""
    outputs = Outputs(spark, "stream_traffic_smoothing", output_dir)
    job = SmoothingJob(spark, outputs.folder, TRAFFIC_SMOOTHING)
    readings = read_table(spark, data_dir, "traffic_counts")
    for feed in feeds.replay_in_order(
        readings, outputs.path("feed"), "received_at", NUM_BATCHES
    ):
        job.process(feed)
    return job.finish().withColumnRenamed("rolling_mean", "mean_12")
