"""Run streaming queries with the ``availableNow`` trigger, writing each micro-batch exactly once."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import session_settings
from panelcast.sources.store import BatchTable, KeyedTable
from panelcast.workspace import task_count

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _query_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for a streaming query.

    Adaptive query execution does not size stateful shuffles or file listings, so they get one task per core.
    The state store defaults to RocksDB unless the session configures another provider.
    """
    num_tasks = str(task_count(spark))
    return {
        "spark.sql.shuffle.partitions": num_tasks,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks,
        **{
            key: spark.conf.get(key, default)
            for key, default in _ROCKSDB_SETTINGS.items()
        },
    }


class Sink(NamedTuple):
    """A streaming DataFrame, the folder containing its checkpoint, and its ``foreachBatch`` handler.

    An interrupted micro-batch is replayed with the same batch ID and rows, so a handler that writes
    idempotently by batch ID processes each row exactly once.
    """

    stream: DataFrame
    folder: str
    handle: Callable[[DataFrame, int], object]


def make_append_sink(stream: DataFrame, path: str) -> Sink:
    """Create a sink that appends a stream to the :class:`BatchTable` at ``path``."""
    return Sink(stream, path, BatchTable(stream.sparkSession, path).append)


def process_available(*sinks: Sink) -> None:
    """Run one query per sink concurrently, and stop once all available input is processed."""
    spark = sinks[0].stream.sparkSession
    with session_settings(spark, _query_settings(spark)), ExitStack() as cleanup:
        queries = []
        for sink in sinks:
            writer = (
                sink.stream.writeStream.outputMode("update")
                .foreachBatch(sink.handle)
                .trigger(availableNow=True)
            )
            queries.append(
                writer.option("checkpointLocation", f"{sink.folder}/_progress").start()
            )
            cleanup.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def upsert_available(
    updates_df: DataFrame, path: str, keys: Sequence[str], *extra_sinks: Sink
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into the table at ``path``, and return that table."""
    table = KeyedTable(updates_df.sparkSession, path, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.log.has(batch_id):
            # Already committed before a restart. Spark must still evaluate the batch to update its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    process_available(Sink(updates_df, path, upsert_batch), *extra_sinks)
    snapshot_df = table.current()
    return (
        updates_df.sparkSession.createDataFrame([], updates_df.schema)
        if snapshot_df is None
        else snapshot_df
    )
