"""Shared DataFrame helpers for corpus operators: input cleaning and joins that avoid shuffling full texts."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    max_by,
    struct,
)

from panelcast.functions.columns import alias_columns, temp_column_name
from panelcast.workspace import checkpoint

BROADCAST_SETTING = "spark.panelcast.broadcastBytes"
BROADCAST_BYTES = 32 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def as_valid_text(col_name: str) -> Column:
    """Cast a column to valid UTF-8 text, replacing null with an empty string and malformed bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def as_utf8_bytes(col_name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(col_name).cast("string"), lit("")).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB for the rest of the session, unless a size is already configured.

    Each task holds several off-heap copies of a batch, and text data fills Spark's default 64 MB batches.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a size-bounded object with its class, which executors may lack. Workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def fits_broadcast(df: DataFrame, max_row_bytes: int | Column) -> bool:
    """Check whether ``df`` fits within ``spark.panelcast.broadcastBytes``, assuming ``max_row_bytes`` per row."""
    limit = int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))
    return (df.agg(F.sum(lit(max_row_bytes))).first()[0] or 0) <= limit


def broadcast_if_small(df: DataFrame, max_row_bytes: int | Column) -> DataFrame:
    """Prepare ``df`` for a join with rows that are expensive to shuffle, such as full texts.

    ``df`` is checkpointed, then broadcast if it is small enough. Otherwise a sort-merge join shuffles both sides.
    """
    df = checkpoint(df)
    return broadcast(df) if fits_broadcast(df, max_row_bytes) else df.hint("merge")


def keep_ids(df: DataFrame, id_col: str, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose id is in the single-column ``ids_df``."""
    return _filter_by_ids(df, id_col, ids_df, "left_semi")


def exclude_ids(df: DataFrame, id_col: str, ids_df: DataFrame) -> DataFrame:
    """Return the rows whose id is not in the single-column ``ids_df``."""
    return _filter_by_ids(df, id_col, ids_df, "left_anti")


def _filter_by_ids(
    df: DataFrame, id_col: str, ids_df: DataFrame, how: str
) -> DataFrame:
    join_key = temp_column_name("listed")
    return df.join(
        broadcast_if_small(ids_df.toDF(join_key), 8), col(id_col) == col(join_key), how
    )


def deduplicate_by_id(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Drop null ids and keep one row per id, preferring the longest, then lexicographically greatest, text.

    Only the id column is read to find duplicates, and only rows with a duplicate id are shuffled.
    """
    df = df.filter(col(id_col).isNotNull())
    duplicate_ids_df = (
        df.select(col(id_col).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .select("id")
    )
    if not duplicate_ids_df.count():
        return df
    best_row = max_by(
        struct("*"), struct(length(as_valid_text(text_col)), as_valid_text(text_col))
    )
    deduped_df = (
        keep_ids(df, id_col, duplicate_ids_df)
        .groupBy(col(id_col).alias("id"))
        .agg(best_row.alias("row"))
    )
    return exclude_ids(df, id_col, duplicate_ids_df).union(deduped_df.select("row.*"))


def prepare_documents(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Prepare documents for Python workers, returning non-null ``id`` and ``text`` columns with unique ids."""
    limit_arrow_batch_size(df.sparkSession)
    docs_df = deduplicate_by_id(df.select(id_col, text_col), id_col, text_col)
    return docs_df.select(
        *alias_columns(id=col(id_col).cast("long"), text=as_valid_text(text_col))
    )
