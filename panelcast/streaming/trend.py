"""Trend scores updated incrementally from a stream of new and revised values."""

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, zip_with
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from panelcast.functions.columns import alias_columns, named_struct
from panelcast.functions.frequencies import Frequency, frequency
from panelcast.functions.numbers import finite_or_null
from panelcast.operators.packed import last_period, pack_latest
from panelcast.operators.trend import MIN_PERIODS, score_recent
from panelcast.streaming.sinks import upsert_available

_STATE_SCHEMA = "periods array<long>, totals array<double>, counts array<long>"


def trend_score_stream(
    stream: DataFrame,
    folder: str,
    keys: Sequence[str],
    time: str,
    value: str,
    freq: Frequency | str,
    periods: int,
    invert: bool = False,
) -> DataFrame:
    """Rescore the series with new rows, upsert them into ``<folder>/scores``, and return all scores.

    The state of a series holds the totals of its latest ``periods`` non-empty periods. Older periods can never
    re-enter the scoring window, so this is sufficient even for arbitrarily late rows. It is kept in Spark's state
    store, and each micro-batch reads and writes only the series it contains.
    """
    measure_cols = alias_columns(
        period=frequency(freq).period(time).cast("long"),
        total=finite_or_null(value),
        count=lit(1).cast("long"),
    )
    valid_df = stream.select(*keys or [lit(0).alias("_series")], *measure_cols).dropna(
        subset=["period", "total"]
    )
    recent_df = _track_latest_means(valid_df, keys or ["_series"], periods)
    points = zip_with(
        "periods", "means", lambda period, mean: named_struct(period=period, value=mean)
    )
    scored_df = score_recent(pack_latest(recent_df, points, periods), periods, invert)
    updates_df = scored_df.select(
        *keys, "n", last_period().alias("last_period"), "score"
    )
    return upsert_available(updates_df, f"{folder}/scores", keys).where(
        col("n") >= MIN_PERIODS
    )


def _track_latest_means(
    df: DataFrame, keys: Sequence[str], num_periods: int
) -> DataFrame:
    """Return the latest non-empty ``periods`` and their ``means`` for each series with new rows.

    Spark converts every column to and from pandas once per series, which costs far more than the state update.
    To reduce that overhead, the input totals and the output are each packed into a single struct column.
    """
    aggregations = [("total", "sum"), ("count", "sum")]
    output_columns = pd.Index(["latest"])
    latest_type = StructType(
        [
            *df.select(*keys).schema,
            *StructType.fromDDL("periods array<long>, means array<double>"),
        ]
    )

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Aggregate before the shuffle so that a hot key sends only a few partial sums to its task."""
        for batch in batches:
            partial_sums = (
                pa.table(batch)
                .group_by([*keys, "period"], use_threads=False)
                .aggregate(aggregations)
            )
            yield from partial_sums.rename_columns(batch.schema.names).to_batches()

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        period_totals = {
            period: (total, n) for period, total, n in zip(*state.getOption or ())
        }
        for pdf in pdfs:
            for period, total, n in map(dict.values, pdf["_totals"].tolist()):
                previous = period_totals.get(period, (0.0, 0))
                period_totals[period] = previous[0] + total, previous[1] + n
            period_totals = dict(sorted(period_totals.items())[-num_periods:])
        state.update((list(period_totals), *map(list, zip(*period_totals.values()))))
        means = [total / n for total, n in period_totals.values()]
        yield pd.DataFrame(
            [[(*key, list(period_totals), means)]], columns=output_columns, dtype=object
        )

    totals_df = df.mapInArrow(pre_aggregate, df.schema).select(
        *keys, struct("period", "total", "count").alias("_totals")
    )
    grouped = totals_df.groupBy(*keys)
    schema = StructType().add("latest", latest_type)
    updated_df = grouped.applyInPandasWithState(
        update_state, schema, _STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )
    return updated_df.select("latest.*")
