"""Salted joins and group aggregates that keep partitions balanced when keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, lit, pmod, xxhash64

from panelcast.functions.columns import alias_columns, temp_column_name
from panelcast.workspace import task_count


def _add_salt_column(rows: DataFrame, salt: str) -> tuple[DataFrame, str]:
    """Hash ``salt`` into one bucket per shuffle partition. Return the salted rows and the bucket column's name."""
    bucket_col = temp_column_name("lane")
    return (
        rows.withColumn(
            bucket_col,
            pmod(xxhash64(salt), lit(task_count(rows.sparkSession))).cast("int"),
        ),
        bucket_col,
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], salt: str, **totals: Column
) -> DataFrame:
    """Add group aggregates to each row, as a window would, without shuffling a whole group into one partition.

    The totals use map-side partial aggregation and are replicated to each salt bucket in which the group has rows.
    ``salt`` names a column that varies within a group. ``rows`` is read twice, and keys must not be null.
    """
    salted, bucket_col = _add_salt_column(rows, salt)
    group_totals = salted.groupBy(*keys).agg(
        *alias_columns(**totals), collect_set(bucket_col).alias(bucket_col)
    )
    return salted.join(
        group_totals.withColumn(bucket_col, explode(bucket_col)), [*keys, bucket_col]
    ).drop(bucket_col)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``lookup`` (one row per key) onto ``rows``, whose join keys may be skewed. ``rows`` is read twice.

    A lookup row is replicated only to the salt buckets in which its key occurs, so rare keys add no overhead.
    """
    salted, bucket_col = _add_salt_column(rows, salt)
    replicated_lookup = (
        salted.select(*keys, bucket_col).distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, bucket_col], how).drop(bucket_col)
