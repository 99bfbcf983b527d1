"""Correlation matrices for multivariate series, and lagged value pairs for lag plots."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from panelcast.functions.columns import (
    with_columns_once,
    null_safe_join,
    alias_columns,
    named_struct,
)
from panelcast.functions.numbers import RELATIVE_TOLERANCE, finite_or_null, is_finite
from panelcast.operators import windows
from panelcast.operators.packed import map_series
from panelcast.workspace import repartition_across_cores

# Average number of columns along each side of a correlation matrix tile.
COLUMNS_PER_BLOCK = 32

_PAIR_FIELDS = (
    "a int, b int, n_levels long, corr_levels double, n_diffs long, corr_diffs double"
)


def _pearson(x: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> tuple[list, list]:
    """Return the pairwise-complete count and Pearson correlation of ``x`` with each row of ``others``.

    ``sizes`` holds the magnitude of each input, ``x`` first, and scales the tolerance for treating it as constant.
    """
    valid = ~np.isnan(x) & ~np.isnan(others)
    count = valid.sum(axis=1)

    def demean(values: np.ndarray) -> np.ndarray:
        mean = np.where(valid, values, 0.0).sum(axis=1) / np.maximum(count, 1)
        return np.where(valid, values - mean[:, None], 0.0)

    dx, dy = demean(x), demean(others)
    norm_x = np.linalg.norm(dx, axis=1)
    norm_y = np.linalg.norm(dy, axis=1)
    tolerance = RELATIVE_TOLERANCE * np.sqrt(count)
    is_defined = (norm_x > tolerance * sizes[0]) & (norm_y > tolerance * sizes[1:])
    correlation = np.clip(
        (dx * dy).sum(axis=1) / np.where(is_defined, norm_x * norm_y, 1.0), -1, 1
    )
    return count.tolist(), np.where(is_defined, correlation, None).tolist()


def _correlate_blocks(
    axis: np.ndarray,
    on_diagonal: bool,
    blocks: np.ndarray,
    lengths: np.ndarray,
    times: np.ndarray,
    values: np.ndarray,
) -> tuple[list]:
    """Compute the correlations within one column block or between two. ``axis`` is the series' sorted time index."""
    columns = np.arange(len(lengths))
    levels = np.full((len(columns), len(axis)), np.nan)
    levels[np.repeat(columns, lengths), np.searchsorted(axis, times)] = values
    diffs = np.diff(levels, axis=1)
    magnitudes = np.abs(np.nan_to_num(levels)).max(axis=1)
    entries = []
    for a in columns:
        others = columns[(columns > a) & (on_diagonal | (blocks != blocks[a]))]
        level_stats, diff_stats = (
            _pearson(x[a], x[others], magnitudes[[a, *others]]) for x in (levels, diffs)
        )
        entries += [
            (a, b, *stats) for b, *stats in zip(others, *level_stats, *diff_stats)
        ]
    return (entries,)


def _correlate_tiles(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Correlate each tile's ``columns``, an array of structs of ``name``, ``block``, ``times`` and ``values``."""
    lengths = transform("columns.times", lambda times: size(times))
    inputs = (
        "axis",
        "on_diagonal",
        "columns.block",
        lengths,
        flatten("columns.times"),
        flatten("columns.values"),
    )
    matrices = map_series(
        tiles, _correlate_blocks, f"entries array<struct<{_PAIR_FIELDS}>>", *inputs
    )
    entries = with_columns_once(matrices, names=col("columns.name")).select(
        *keys, "names", inline("entries")
    )
    return entries.withColumns({side: get("names", col(side)) for side in "ab"}).drop(
        "names"
    )


def correlate_columns(
    wide_df: DataFrame, keys: Sequence[str], time: str, columns: Sequence[str]
) -> DataFrame:
    """Compute Pearson correlations between the ``columns`` of each series, in levels and first differences.

    ``wide_df`` has one row per series and period, so series length is bounded by the calendar. Differences are
    between consecutive rows. The result has one row per matrix entry, with ``a`` listed before ``b``. Each entry
    uses the rows where both columns are finite, and is NULL if either is constant over those rows. Only the
    final matrix is exploded into rows, never the observation pairs.
    """
    row = struct(time, *(finite_or_null(name).alias(name) for name in columns))
    packed_df = (
        repartition_across_cores(wide_df, *keys)
        .groupBy(*keys)
        .agg(collect_list(row).alias("rows"))
    )
    rows = col("rows")
    column_structs = array(
        *(
            named_struct(name=name, block=0, times=rows[time], values=rows[name])
            for name in columns
        )
    )
    return _correlate_tiles(
        with_columns_once(
            packed_df,
            axis=sort_array(rows[time]),
            on_diagonal=lit(True),
            columns=column_structs,
        ),
        keys,
    )


def correlate_cells(
    cells: DataFrame,
    keys: Sequence[str],
    time: str,
    column_keys: Sequence[str],
    value: str,
) -> DataFrame:
    """Compute correlations like :func:`correlate_columns` for long-format data, where columns vary by series.

    ``column_keys`` lists the fields that identify a column; ``a`` and ``b`` are structs of them. Duplicate cells are
    averaged. The matrix of a series with many columns is split into tiles that are computed in parallel.
    """
    means = (
        cells.filter(is_finite(value))
        .groupBy(*keys, *column_keys, time)
        .agg(avg(value).alias(value))
    )
    columns_df = means.groupBy(*keys, *column_keys).agg(
        collect_list(struct(time, value)).alias("rows")
    )
    rows = col("rows")

    times_df = columns_df.select(*keys, posexplode(rows[time]).alias("index", "time"))
    num_blocks = ceil(count_if(col("index") == 0) / COLUMNS_PER_BLOCK)
    layouts = times_df.groupBy(*keys).agg(
        *alias_columns(axis=sort_array(collect_set("time")), blocks=num_blocks)
    )
    columns_df = null_safe_join(columns_df, layouts, keys).withColumn(
        "block", pmod(xxhash64(*column_keys), "blocks")
    )
    replicated_df = columns_df.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    replicated_df = replicated_df.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    tile_keys = [*keys, "low", "high"]
    column_struct = named_struct(
        name=struct(*column_keys),
        block=col("block"),
        times=rows[time],
        values=rows[value],
    )
    tile_aggs = alias_columns(
        axis=first("axis"), columns=sort_array(collect_list(column_struct))
    )
    tiles = (
        repartition_across_cores(replicated_df, *tile_keys)
        .groupBy(*tile_keys)
        .agg(*tile_aggs)
    )
    return _correlate_tiles(
        tiles.withColumn("on_diagonal", col("low") == col("high")), keys
    )


def lag_pairs(
    rows: DataFrame, keys: Sequence[str], time: str, value: str, lag: int = 1
) -> DataFrame:
    """Return lag plot points, with ``basis`` set to ``level`` for values and ``diff`` for first differences."""
    window = windows.series_window(keys, time)
    with_diffs = rows.select(
        *keys,
        time,
        col(value).alias("level"),
        windows.difference(value, window).alias("diff"),
    )
    pairs = (
        named_struct(
            basis=basis,
            previous_value=windows.shift(basis, window, lag),
            this_value=col(basis),
        )
        for basis in ("level", "diff")
    )
    points = with_diffs.withColumn("_pairs", array(*pairs)).select(
        *keys, time, inline("_pairs")
    )
    return points.dropna(subset=["previous_value", "this_value"])
