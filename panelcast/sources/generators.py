"""Generate date spines, and deterministic noise to compare real series against."""

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    signum,
    sqrt,
    when,
    xxhash64,
)

from panelcast.functions.columns import ColumnOrName
from panelcast.functions.frequencies import Frequency, frequency
from panelcast.workspace import repartition_across_cores

# Long date spines are generated in parallel, in chunks of this many periods.
PERIODS_PER_CHUNK = 4096


def _explode_period_labels(bounds: DataFrame, freq: Frequency) -> DataFrame:
    """Explode a row with the period bounds ``first`` and ``last`` into one ``label`` per period."""
    chunk_starts = when(
        col("first") <= col("last"), sequence("first", "last", lit(PERIODS_PER_CHUNK))
    )
    chunks = bounds.select(explode(chunk_starts).alias("first"), "last")
    periods = sequence("first", least("last", col("first") + (PERIODS_PER_CHUNK - 1)))
    spine_df = repartition_across_cores(chunks, "first").select(
        explode(periods).alias("period")
    )
    return spine_df.select(freq.label("period").alias("label"))


def build_date_spine(df: DataFrame, time_col: str, freq: Frequency | str) -> DataFrame:
    """Return one ``label`` per period, covering the minimum through the maximum of ``time_col``."""
    freq = frequency(freq)
    bounds = df.agg(
        freq.period(F.min(time_col)).alias("first"),
        freq.period(F.max(time_col)).alias("last"),
    )
    return _explode_period_labels(bounds, freq)


def date_range(
    spark: SparkSession,
    start: str,
    end: str | None = None,
    periods: int | None = None,
    freq: Frequency | str = "D",
    include_end: bool = True,
) -> DataFrame:
    """Return one ``label`` per period, from ``start`` up to ``end`` or for a number of ``periods``.

    Fixed-length frequencies step from ``start`` itself; other frequencies yield their anchor dates.
    """
    if (end is None) == (periods is None):
        raise ValueError("give either end or periods")
    freq = frequency(freq, origin=dt.datetime.fromisoformat(start))

    def get_period_and_offset_sign(time_text: str) -> tuple[Column, Column]:
        timestamp = lit(time_text).cast("timestamp_ntz")
        period = freq.period(timestamp)
        return period, signum(freq.label(period).cast("timestamp_ntz") - timestamp)

    first, offset_sign = get_period_and_offset_sign(start)
    first += (offset_sign < 0).cast("int")
    if end is None:
        last = first + (periods - 1)
    else:
        last, offset_sign = get_period_and_offset_sign(end)
        last -= (offset_sign > 0 if include_end else offset_sign >= 0).cast("int")
    return _explode_period_labels(
        spark.range(1).select(first.alias("first"), last.alias("last")), freq
    )


def gaussian_noise(
    *key_cols: ColumnOrName,
    mean: Column | float = 0.0,
    std: Column | float = 1.0,
    seed: int = 0
) -> Column:
    """Return a normally distributed value that depends only on ``key_cols`` and the seed.

    Unlike ``randn``, the value for a row is deterministic regardless of partitioning and task retries.
    """

    def sample_uniform(stream_id: int) -> Column:
        bits = shiftrightunsigned(xxhash64(lit(seed), lit(stream_id), *key_cols), 12)
        return (bits + 0.5) / 2.0**52

    return mean + std * sqrt(-2 * log(sample_uniform(0))) * cos(
        2 * math.pi * sample_uniform(1)
    )
