"""Aggregate raw rows into calendar periods and fill in missing periods.

Rows are first reduced to one per series and period, which Spark partially aggregates before the shuffle.
Only then is the data partitioned by series, so even for a heavily skewed key, the number of its rows in a
task is bounded by the number of calendar periods.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    isnotnull,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from panelcast.functions.columns import alias_columns, unpivot
from panelcast.functions.frequencies import (
    MONTH,
    MONTH_END,
    Frequency,
    AnchoredInterval,
    frequency,
    is_sub_hourly,
    needs_origin,
)
from panelcast.functions.numbers import finite_or_null, floor_div, is_finite
from panelcast.operators.skew import with_group_totals
from panelcast.workspace import checkpoint, repartition_across_cores

# Sub-hourly series stay long even after aggregation, so gaps are filled in chunks of this many periods.
PERIODS_PER_CHUNK = 8192


def _gaps_by_series(
    periods: DataFrame, keys: Sequence[str], carry: Sequence[str], *tiebreakers: str
) -> DataFrame:
    """Add ``_skipped``, the number of missing periods after each row, and forward-fill the ``carry`` columns."""
    window = Window.partitionBy(*keys).orderBy("period", *tiebreakers)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap_size = coalesce(lead("period").over(window) - col("period") - 1, lit(0))
    forward_filled = {
        name: last(name, ignorenulls=True).over(running_window) for name in carry
    }
    return periods.withColumns({"_skipped": gap_size, **forward_filled})


def _gaps_by_chunk(
    periods: DataFrame, keys: Sequence[str], carry: Sequence[str], chunk_size: int
) -> DataFrame:
    """Like :func:`_gaps_by_series`, but distributed across tasks in chunks of ``chunk_size`` periods.

    A one-row summary per chunk is used to insert placeholder rows on both sides of each chunk boundary within
    a series. These propagate forward-filled values between chunks and ensure that no gap crosses a boundary.
    """
    # Checkpoint because this is read twice and is far smaller than the raw rows it would be recomputed from.
    periods = checkpoint(periods).withColumn(
        "_stretch", floor_div(col("period"), chunk_size)
    )
    last_values = {
        name: max_by(name, when(isnotnull(name), col("period"))) for name in carry
    }
    chunks = periods.groupBy(*keys, col("_stretch").alias("_number")).agg(
        count("*"), *alias_columns(**last_values)
    )
    chunks = densify(
        chunks.select(*keys, col("_number").alias("period"), *carry), keys, carry=carry
    )
    is_last = col("period") == F.max("period").over(Window.partitionBy(*keys))
    boundary = (col("period") + 1) * chunk_size
    placeholders = chunks.withColumn("_last", is_last).filter(~col("_last"))
    placeholders = placeholders.select(
        *keys, *carry, explode(array(boundary - 1, boundary)).alias("period")
    )
    placeholders = placeholders.withColumns(
        {"_stretch": floor_div(col("period"), chunk_size), "_real": lit(False)}
    )
    combined = periods.withColumn("_real", lit(True)).unionByName(
        placeholders, allowMissingColumns=True
    )
    combined = repartition_across_cores(combined, *keys, "_stretch")
    # A placeholder sorts before a real row of the same period, so it gets a negative gap and is filtered out.
    return _gaps_by_series(combined, [*keys, "_stretch"], carry, "_real").filter(
        col("_skipped") >= 0
    )


def densify(
    periods: DataFrame,
    keys: Sequence[str],
    fill: Mapping[str, object] | None = None,
    carry: Sequence[str] = (),
    stretch: int | None = None,
    together: bool = False,
) -> DataFrame:
    """Add a row for every missing ``period`` between a series' first and last periods.

    Columns in ``carry`` are forward-filled. Other value columns are NULL in the added rows; ``fill`` then
    replaces NULLs in the columns it names. ``stretch`` is the chunk size, which limits how many periods of one
    series a task handles. Set ``together`` if the input is already partitioned by series.
    """
    fill = fill or {}
    if stretch:
        gaps = _gaps_by_chunk(periods, keys, carry, stretch)
    else:
        gaps = _gaps_by_series(
            periods if together else repartition_across_cores(periods, *keys),
            keys,
            carry,
        )
    dense = gaps.withColumn("_step", explode(sequence(lit(0), "_skipped")))

    def fill_column(name: str) -> Column:
        value = col(name)
        if name == "period":
            return value + col("_step")
        if name not in keys and name not in carry:
            value = when(col("_step") == 0, value)
        return coalesce(value, lit(fill[name])) if name in fill else value

    return dense.select(*(fill_column(name).alias(name) for name in periods.columns))


def stretch_for(freq: Frequency) -> int | None:
    """Return the chunk size (``stretch``) for :func:`densify` at ``freq``, or None if chunking is not needed."""
    return (
        PERIODS_PER_CHUNK
        if is_sub_hourly(freq.length if isinstance(freq, AnchoredInterval) else freq)
        else None
    )


def anchor_frequencies(
    df: DataFrame, keys: Sequence[str], time_col: str, freqs: Sequence[Frequency | str]
) -> tuple[DataFrame, list[str], list[Frequency]]:
    """Anchor aliases such as ``7T`` or ``3D`` to midnight of each series' first day.

    Returns the DataFrame and keys, both including ``_origin`` if needed, and the resolved frequencies.
    """
    anchor_flags = [
        isinstance(alias, str) and needs_origin(frequency(alias)) for alias in freqs
    ]
    resolved = [
        AnchoredInterval(freq, "_origin") if needs_anchor else freq
        for freq, needs_anchor in zip(map(frequency, freqs), anchor_flags)
    ]
    if not any(anchor_flags):
        return df, list(keys), resolved
    keyed = df.filter(col(time_col).isNotNull()).withColumn(
        "_series", struct(lit(0), *keys)
    )
    with_origin = with_group_totals(
        keyed, ["_series"], time_col, _origin=F.min(col(time_col).cast("date"))
    )
    return with_origin.drop("_series"), [*keys, "_origin"], resolved


def aggregate_periods(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    freq: Frequency | str,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Aggregate to one row per series and non-empty ``period``. Rows with a NULL time are dropped."""
    valid_df = df.filter(col(time_col).isNotNull())
    return valid_df.groupBy(
        *keys, frequency(freq).period(time_col).alias("period")
    ).agg(*alias_columns(**aggregates))


def resample(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    freq: Frequency | str,
    aggregates: Mapping[str, Column],
    fill: Mapping[str, object] | None = None,
    carry: Sequence[str] = (),
    label: str = "label",
) -> DataFrame:
    """Aggregate each series per period, from its first period to its last, including empty periods.

    ``aggregates`` maps output names to Spark aggregate expressions. See :func:`densify` for ``fill`` and
    ``carry``. ``label`` names the period label column. Fixed-length aliases are anchored to midnight of each
    series' first day; pass ``frequency(alias, origin=...)`` to align periods across all series.
    """
    df, series_keys, [freq] = anchor_frequencies(df, keys, time_col, [freq])
    dense = densify(
        aggregate_periods(df, series_keys, time_col, freq, aggregates),
        series_keys,
        fill,
        carry,
        stretch_for(freq),
    )
    return dense.select(*keys, freq.label("period").alias(label), *aggregates)


def resample_many(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    freqs: Mapping[str, Frequency] | Sequence[str],
    aggregates: Mapping[str, Column],
    fill: Mapping[str, object] | None = None,
    label: str = "label",
    partials: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Like :func:`resample`, for several frequencies in one pass. The ``freq`` column identifies each frequency.

    With ``partials``, such as counts and sums, rows are pre-aggregated once into intervals that cross no period
    boundary of any frequency. ``aggregates`` then merge those partial aggregates.
    """
    freqs = freqs if isinstance(freqs, Mapping) else {alias: alias for alias in freqs}
    df, series_keys, resolved = anchor_frequencies(
        df.filter(col(time_col).isNotNull()), keys, time_col, list(freqs.values())
    )
    freqs = dict(zip(freqs, resolved))
    periods = {name: freq.period(time_col) for name, freq in freqs.items()}
    chunk_size = min(filter(None, map(stretch_for, resolved)), default=None)
    if partials:
        period_cols = {
            f"_period_{index}": period for index, period in enumerate(periods.values())
        }
        df, periods = df.groupBy(*series_keys, *alias_columns(**period_cols)).agg(
            *alias_columns(**partials)
        ), dict(zip(periods, period_cols))
        df = df if chunk_size else repartition_across_cores(df, *series_keys)
    aggregated = (
        unpivot(df, "freq", "period", periods)
        .groupBy(*series_keys, "freq", "period")
        .agg(*alias_columns(**aggregates))
    )
    dense = densify(
        aggregated,
        [*series_keys, "freq"],
        fill,
        stretch=chunk_size,
        together=bool(partials),
    )
    labels = (
        when(col("freq") == name, freq.label("period")) for name, freq in freqs.items()
    )
    return dense.select(*keys, "freq", coalesce(*labels).alias(label), *aggregates)


def to_panel(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    freq: Frequency | str,
) -> DataFrame:
    """Build a panel of period means, forward-filling periods that have no finite value."""
    means = aggregate_periods(
        df.filter(is_finite(value_col)), keys, time_col, freq, {"value": avg(value_col)}
    )
    return densify(means, keys, carry=["value"], stretch=stretch_for(frequency(freq)))


def daily_mean_of_totals(
    df: DataFrame, keys: Sequence[str], date: str, value_col: str
) -> DataFrame:
    """Compute the mean daily total per series and month as ``value``, treating days without rows as zero.

    Days before a series' first finite value and after its last are excluded. Daily rows are never generated:
    each monthly total is divided by the number of days.
    """
    day = when(is_finite(value_col), col(date).cast("date"))
    aggregates = {
        "total": F.sum(finite_or_null(value_col)),
        "first": F.min(day),
        "last": F.max(day),
    }
    series_window = Window.partitionBy(*keys)
    first_day = greatest(MONTH.label("period"), F.min("first").over(series_window))
    last_day = least(MONTH_END.label("period"), F.max("last").over(series_window))
    mean = try_divide("total", datediff(last_day, first_day) + 1).alias("value")
    return aggregate_periods(df, keys, date, MONTH, aggregates).select(
        *keys, "period", mean
    )
