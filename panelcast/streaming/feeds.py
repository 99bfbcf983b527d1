"""Streaming sources for feeds (folders of incoming Parquet files), and helpers to replay a table as a feed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from panelcast.functions.frequencies import frequency
from panelcast.sources.folders import FILE_NAME, list_files
from panelcast.sources.splits import PLAN_FIELDS, CsvFolder
from panelcast.sources.store import BatchTable
from panelcast.workspace import checkpoint, task_count


def read_feed(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder's Parquet files recursively. By default, all available files go into one micro-batch."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(folder)
    )


def stream_csv_folder(
    source: CsvFolder, feed_path: str, num_batches: int = 1
) -> DataFrame:
    """Stream the splits of a folder's CSV files, spreading new splits over ``num_batches`` micro-batches.

    Each call lists the folder on the executors and appends the splits of new files to the feed at ``feed_path``. The
    stream reads that feed, so its checkpoint needs no entry per CSV file, and empty files are picked up too.
    """
    spark = source.spark
    feed = BatchTable(spark, feed_path)
    files_per_batch = task_count(spark)
    new_splits_df = source.plan_splits(
        feed.unseen(list_files(spark, source.folder), [FILE_NAME])
    )
    new_splits_df = checkpoint(
        new_splits_df.repartition(num_batches * files_per_batch, FILE_NAME, "start")
    )
    if new_splits_df.count() or not feed.batches():
        feed.append(new_splits_df)
    return source.read_splits(read_feed(spark, feed_path, PLAN_FIELDS, files_per_batch))


def replay(df: DataFrame, folder: str, num_batches: int) -> DataFrame:
    """Write ``df`` to a feed and stream it back in ``num_batches`` micro-batches."""
    spark = df.sparkSession
    files_per_batch = task_count(spark)
    BatchTable(spark, folder).append(
        df.repartition(num_batches * files_per_batch), batch=0
    )
    return read_feed(spark, folder, df.schema.toDDL(), files_per_batch)


def replay_in_order(
    df: DataFrame, folder: str, arrival: str, num_batches: int
) -> Iterator[DataFrame]:
    """Append ``df`` to a feed in ``num_batches`` consecutive ``arrival`` ranges, yielding the stream after each."""
    spark = df.sparkSession
    arrival_second = frequency("S").period(arrival)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = (
        df.agg(percentile_approx(arrival_second, quantiles, 100)).first()[0]
        or [0] * num_batches
    )
    span_id = sum(
        ((arrival_second > bound).cast("int") for bound in bounds[:-1]), lit(0)
    )
    # Persist the range assignments first so that a resumed replay uses the same boundaries.
    spans_df = BatchTable(spark, f"{folder}/spans").publish(
        df.withColumn("_span", span_id), batch=0
    )
    feed = BatchTable(spark, f"{folder}/delivered")
    for batch_id in range(num_batches):
        feed.append(spans_df.filter(col("_span") == batch_id).drop("_span"), batch_id)
        yield read_feed(spark, feed.path, df.schema.toDDL())
