"""Deduplicate and upsert records into a history table, keeping the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from panelcast.functions.columns import null_safe_join
from panelcast.sources.store import KeyedTable


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key: the one with the greatest ``order_by`` values, compared left to right."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by)).alias("_newest"))
        .select(*keys, "_newest.*")
    )


def upsert_latest_records(
    history: KeyedTable, source_df: DataFrame, order_by: Sequence[str]
) -> int:
    """Upsert records that are new or more recent than the stored version, and return the batch number.

    The merge is order-independent and idempotent: merging the same records again writes no rows.
    """
    updates_df = get_latest_records(source_df, history.keys, order_by)
    existing_df = history.current()
    if existing_df is not None:
        existing_df = existing_df.select(
            *history.keys, struct(*order_by).alias("_stored")
        )
        should_upsert = isnull("_stored") | (struct(*order_by) > col("_stored"))
        updates_df = (
            null_safe_join(updates_df, existing_df, history.keys, "left")
            .filter(should_upsert)
            .drop("_stored")
        )
    return history.upsert(updates_df)
