"""Starting values and restarts for ARMA estimation.

A likelihood may have several local optima. Each starting point is a row, and ``min_by`` selects the best per fit, so
Spark distributes the search like the fits themselves. Tasks only evaluate the likelihood or optimise from one point.
"""

import itertools
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    array_prepend,
    col,
    concat,
    flatten,
    from_json,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.columns import with_columns_once
from panelcast.kernels import estimation
from panelcast.kernels.estimation import FACTORS, OptimizerConfig
from panelcast.operators.packed import map_batches
from panelcast.workspace import checkpoint, repartition_across_cores

_ARMA_ORDER_COLUMNS = ("p", "q", "sp", "sq")
_FIT_INPUT_COLUMNS = ("_w", "_orders", "with_mean")
_MODEL_FIELDS = (
    "ar array<double>, ma array<double>, sar array<double>, sma array<double>, mu double, "
    "std_errors array<double>, sigma2 double, loglik double, nobs int, converged boolean, "
    "lag_weights array<double>, shock_weights array<double>, last_shocks array<double>"
)


@dataclass(frozen=True)
class Estimator(OptimizerConfig):
    """Estimation settings: an :class:`OptimizerConfig` plus a strategy for choosing starting values.

    Optimisation starts from zero, or from the best combination of ``start_grid`` values for each factor's first
    ``grid_depth`` coefficients. With ``nested``, the model's first coefficient is fitted alone beforehand, so that the
    result is never worse than that single-coefficient model.

    An ``unconstrained`` fit that has not converged is retried from each of ``restarts``, which are pairs of first AR
    and first MA coefficients. The best converged retry is used if it is no worse than the original starting point.
    """

    start_grid: tuple[float, ...] = ()
    grid_depth: int = 1
    nested: bool = False
    restarts: tuple[tuple[float, float], ...] = tuple(
        itertools.product((-0.8, 0.0, 0.8), repeat=2)
    )


def estimate(rows: DataFrame, values: Column, season: int, how: Estimator) -> DataFrame:
    """Fit the ARMA model specified by each row's order columns to ``values``, and add the model columns."""
    search = _CoefficientSearch(season, how)
    fits = with_columns_once(
        rows,
        _w=values,
        _orders=array(*_ARMA_ORDER_COLUMNS),
        _start=_map_coefficients(lambda *_: lit(0.0)),
    )
    use_restarts = how.method == "unconstrained" and how.restarts
    if how.start_grid or use_restarts:
        # Checkpoint so that the generated IDs stay stable if later stages are recomputed.
        fits = checkpoint(fits.withColumn("_fit", monotonically_increasing_id()))
    if how.start_grid:
        fits = search.from_best_of_grid(fits)
    if how.nested:
        fits = search.from_simplest_model(fits)
    models = (
        search.restart(checkpoint(search.descend(fits)))
        if use_restarts
        else search.descend(fits)
    )
    return models.drop("_w", "_orders", "_start", "_fit")


def _map_coefficients(value: Callable[[int, Column], Column]) -> Column:
    """Build an array by calling ``value`` with each coefficient's 0-based factor index and 1-based position in it."""

    def map_factor(factor: int) -> Column:
        return transform(
            arrays.int_range(col(_ARMA_ORDER_COLUMNS[factor])),
            lambda position: value(factor, position),
        )

    return concat(*map(map_factor, range(len(_ARMA_ORDER_COLUMNS))))


@dataclass(frozen=True)
class _CoefficientSearch:
    """Search steps for rows with a ``_start`` column: one starting value per coefficient, in ``FACTORS`` order."""

    season: int
    how: Estimator

    def descend(self, fits: DataFrame) -> DataFrame:
        kernel = partial(estimation.fit, season=self.season, how=self.how)
        return map_batches(fits, kernel, _MODEL_FIELDS, *_FIT_INPUT_COLUMNS, "_start")

    def with_cost(self, fits: DataFrame, coefficients: Column) -> DataFrame:
        kernel = partial(estimation.cost, season=self.season, how=self.how)
        return map_batches(
            fits, kernel, "_cost double", *_FIT_INPUT_COLUMNS, coefficients
        )

    def from_best_of_grid(self, fits: DataFrame) -> DataFrame:
        """Choose ``_start`` by grid search, trying zero first. Ties go to the earliest point; only the best are shuffled."""
        estimator = self.how
        grid_mask = _map_coefficients(
            lambda _, position: position <= estimator.grid_depth
        )
        grid_mask = (
            transform(grid_mask, lambda _, index: index == 0)
            if estimator.nested
            else grid_mask
        )

        def extend_grid(points: Column, is_searched: Column) -> Column:
            values = when(is_searched, lit(list(estimator.start_grid))).otherwise(
                lit([0.0])
            )
            return flatten(
                transform(
                    points,
                    lambda point: transform(values, lambda x: array_append(point, x)),
                )
            )

        grid = array_prepend(
            aggregate(grid_mask, array(arrays.empty()), extend_grid), col("_start")
        )
        starts = fits.select(
            "_fit", *_FIT_INPUT_COLUMNS, posexplode(grid).alias("_number", "_start")
        )
        best = min_by("_start", struct("_cost", "_number")).alias("_start")
        best_starts = self.with_cost(starts, col("_start")).groupBy("_fit").agg(best)
        return repartition_across_cores(fits.drop("_start"), "_fit").join(
            best_starts.hint("shuffle_hash"), "_fit"
        )

    def from_simplest_model(self, fits: DataFrame) -> DataFrame:
        """Refine the first starting value by fitting a model with only that coefficient."""
        first_factor = (
            array_position(transform("_orders", lambda order: order > 0), True) - 1
        )
        orders = transform(
            "_orders", lambda _, factor: (factor == first_factor).cast("int")
        )
        submodels = fits.withColumn("_full", struct(*fits.columns))
        submodels = self.descend(
            with_columns_once(
                submodels, _orders=orders, _start=arrays.head("_start", 1)
            )
        )
        start = concat(*FACTORS, F.slice("_full._start", 2, size("_full._start")))
        return submodels.select(
            col("_full").withField("_start", start).alias("_full")
        ).select("_full.*")

    def restart(self, models: DataFrame) -> DataFrame:
        failed = col("converged").eqNullSafe(False)
        unconverged = self.with_cost(
            models.filter(failed), col("_start")
        ).withColumnRenamed("_cost", "_to_beat")
        pairs = from_json(lit(json.dumps(self.how.restarts)), "array<array<double>>")

        def build_start(pair: Column) -> Column:
            return _map_coefficients(
                lambda factor, position: when(
                    position == 1, pair[factor % 2]
                ).otherwise(0.0)
            )

        starts = posexplode(array_distinct(transform(pairs, build_start))).alias(
            "_number", "_start"
        )
        retries = self.descend(
            repartition_across_cores(
                unconverged.drop("_start").select("*", starts), "_fit", "_number"
            )
        )
        minima = self.with_cost(retries.filter("converged"), concat(*FACTORS)).filter(
            "_cost <= _to_beat"
        )
        candidates = minima.unionByName(models.filter(failed), allowMissingColumns=True)
        best = min_by(
            struct(*models.columns), struct(~col("converged"), "_cost", "_number")
        )
        return models.filter(~failed).unionByName(
            candidates.groupBy("_fit").agg(best.alias("best")).select("best.*")
        )
