"""Score forecasts against held-out values and rank candidate models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    avg,
    col,
    explode,
    get,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.columns import with_columns_once, named_struct
from panelcast.functions.numbers import finite_or_null
from panelcast.operators import windows
from panelcast.operators.panel import row_index


def forecast_errors(forecasted: DataFrame) -> DataFrame:
    """Add ``mae``, ``mse`` and ``rmse`` of ``forecasts`` against ``held_out``; NULL if a forecast failed."""
    forecasted = with_columns_once(forecasted, forecasts=col("forecasts"))
    errors_df = with_columns_once(
        forecasted,
        _errors=arrays.subtract("held_out", arrays.head("forecasts", size("held_out"))),
    )
    mae = finite_or_null(arrays.mean(transform("_errors", lambda error: F.abs(error))))
    mse = finite_or_null(try_divide(arrays.sum_of_squares("_errors"), size("_errors")))
    return (
        with_columns_once(errors_df, mae=mae, mse=mse)
        .withColumn("rmse", sqrt("mse"))
        .drop("_errors")
    )


def rank_candidates(
    scored: DataFrame, keys: Sequence[str], metric: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Rank each series' candidates by ascending ``metric``, adding ``status`` and the rank as ``place``.

    Candidates with a NULL metric are unranked and marked ``failed``. A model that has not ``converged`` keeps its
    rank, but its status is ``not_converged`` rather than ``ok``.
    """
    rank_window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last(metric), *tie_breakers
    )
    succeeded = col(metric).isNotNull()
    converged = col("converged") if "converged" in scored.columns else lit(True)
    status = when(~succeeded, "failed").when(converged, "ok").otherwise("not_converged")
    return scored.withColumns(
        {"status": status, "place": when(succeeded, row_number().over(rank_window))}
    )


def forecast_origins(series: DataFrame, n_test: Column | int) -> DataFrame:
    """Create a walk-forward split for each of a packed series' last ``n_test`` periods.

    Each row has that period's value in ``held_out`` and all earlier ones in ``values``.
    """
    origins = series.withColumn(
        "n", explode(sequence(greatest(col("n") - n_test, lit(0)), col("n") - 1))
    )
    return with_columns_once(
        origins,
        values=arrays.head("values", col("n")),
        held_out=F.slice("values", col("n") + 1, 1),
    )


def backtest_rmse(keys: Sequence[str]) -> Column:
    """Return the RMSE of ``predicted`` against ``actual`` as a window aggregate partitioned by ``keys``."""
    return sqrt(
        avg(F.pow(col("actual") - col("predicted"), 2)).over(Window.partitionBy(*keys))
    )


def mean_walk_forward(panel: DataFrame, keys: Sequence[str], n_train: int) -> DataFrame:
    """Backtest ARIMA(0,0,0) on a panel. Each refit is the expanding mean, so one window function replaces all fits."""
    history_window = windows.series_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    predictions = panel.withColumns(
        {"predicted": avg("value").over(history_window), "_index": row_index(keys)}
    )
    predictions = (
        predictions.filter(col("_index") >= n_train)
        .drop("_index")
        .withColumnRenamed("value", "actual")
    )
    return predictions.withColumn("rmse", backtest_rmse(keys))


def baseline_forecasts(series: DataFrame, horizon: int, season: int) -> DataFrame:
    """Return four rows per packed series, each with the ``forecasts`` of one baseline ``model``.

    ``mean`` and ``last`` repeat the mean and the last value, ``drift`` extrapolates the line from the first value
    to the last, and ``seasonal`` repeats the last season.
    """
    n, steps = col("n"), arrays.int_range(horizon)
    last = get("values", n - 1)
    slope = try_divide(last - get("values", 0), n - 1)
    baselines = {
        "mean": array_repeat(arrays.mean("values"), horizon),
        "last": array_repeat(last, horizon),
        "drift": transform(steps, lambda step: last + step * slope),
        "seasonal": transform(
            steps, lambda step: get("values", n - season + (step - 1) % season)
        ),
    }
    return series.select(
        "*",
        inline(
            array(
                *(
                    named_struct(model=name, forecasts=path)
                    for name, path in baselines.items()
                )
            )
        ),
    )
