"""Choose an ARIMA model for every series by the stepwise search of Hyndman and Khandakar (2008).

All series advance together. Each pass is one Spark job, which fits the untried neighbours of every
series' best model so far. A series leaves the search once its best model has no untried neighbour.
"""

import functools
import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    first,
    from_json,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.columns import with_columns_once, named_struct
from panelcast.models import arima
from panelcast.models.arima import Estimator
from panelcast.operators.stationarity import kpss_differences, seasonal_differences
from panelcast.workspace import checkpoint

_ARMA_ORDER_COLUMNS = ("p", "q", "sp", "sq")
_CANDIDATE_COLUMNS = (*_ARMA_ORDER_COLUMNS, "with_mean")
# Just under one Arrow batch, so that a task rarely has to rerun the optimiser for a small remainder.
FITS_PER_TASK = 8000

# Deltas for (p, q, sp, sq), then a flag that toggles the mean. Initial moves are applied to the null model.
_INITIAL_MOVES = [
    (0, 0, 0, 0, 0),
    (1, 0, 1, 0, 0),
    (0, 1, 0, 1, 0),
    (1, 1, 0, 0, 0),
    (0, 0, 0, 0, 1),
]
_PAIR_MOVES = [(-1, 0), (1, 0), (0, -1), (0, 1), (-1, -1), (1, 1), (-1, 1), (1, -1)]
_MOVES = (
    [(*pair, 0, 0, 0) for pair in _PAIR_MOVES]
    + [(0, 0, *pair, 0) for pair in _PAIR_MOVES]
    + [(0, 0, 0, 0, 1)]
)


def _may_have_mean() -> Column:
    return col("d") + col("sd") < 2


def _effective_aic(get_field: Callable[[str], Column]) -> Column:
    """Return a model's AIC, replacing NULL with -inf for a perfect fit and +inf for a failed one."""
    return coalesce(
        get_field("aic"), when(get_field("sigma2") == 0, -math.inf).otherwise(math.inf)
    )


def _neighbour_candidates(
    origin: Column, moves: list[tuple], max_orders: Sequence[int]
) -> Column:
    """Return the distinct candidates from applying ``moves`` to ``origin``, clamping each order between 0 and its maximum."""

    def apply_move(move: Column) -> Column:
        orders = {
            name: greatest(least(origin[name] + move[index], lit(max_order)), lit(0))
            for index, (name, max_order) in enumerate(
                zip(_ARMA_ORDER_COLUMNS, max_orders)
            )
        }
        return named_struct(
            **orders,
            with_mean=(origin["with_mean"] != (move[4] == 1)) & _may_have_mean()
        )

    return array_distinct(
        transform(from_json(lit(json.dumps(moves)), "array<array<int>>"), apply_move)
    )


def _count_pending(state: DataFrame) -> int:
    return state.agg(F.sum(size("pending"))).first()[0] or 0


def _fit_pending(
    state: DataFrame, num_pending: int, keys: Sequence[str], season: int, how: Estimator
) -> DataFrame:
    """Fit all ``pending`` candidates, and add each series' results as ``_new`` and the best of them as ``_leader``.

    The state is carried on the row of each series' first candidate. Joining it back instead would make Spark
    square its size estimate in every pass, until the estimate becomes too large to compute with.
    """
    series_columns = [*keys, "start", "n", "values", "d", "sd"]
    candidates = state.select("*", posexplode("pending").alias("_number", "_choice"))
    state_col = when(col("_number") == 0, struct(*state.columns)).alias("_state")
    num_partitions = max(
        state.sparkSession.sparkContext.defaultParallelism,
        -(-num_pending // FITS_PER_TASK),
    )
    models = arima.fit(
        arima.repartition_by_order(
            candidates.select(*series_columns, "_choice.*", state_col),
            keys,
            num_partitions,
        ),
        season,
        how,
    )
    model = struct(
        *(name for name in models.columns if name not in (*series_columns, "_state"))
    )
    results = models.groupBy(*keys).agg(
        first("_state", ignorenulls=True).alias("_state"),
        sort_array(collect_list(struct(*_CANDIDATE_COLUMNS, "aic"))).alias("_new"),
        min_by(model, struct(_effective_aic(col), *_CANDIDATE_COLUMNS)).alias(
            "_leader"
        ),
    )
    return results.select("_state.*", "_new", "_leader")


def _update_search_state(state: DataFrame, max_orders: Sequence[int]) -> DataFrame:
    """Append the new results to ``tried``, update the ``best`` model, and list its untried neighbours as ``pending``."""
    tried, best = col("_new"), col("_leader")
    if "best" in state.columns:
        tried = concat("tried", tried)
        best = when(
            _effective_aic(best.getField) < _effective_aic(col("best").getField), best
        ).otherwise(col("best"))
    state = with_columns_once(state, tried=tried, best=best).drop("_new", "_leader")
    visited = transform("tried", lambda candidate: candidate.dropFields("aic"))
    state = state.withColumn(
        "pending",
        array_except(_neighbour_candidates(col("best"), _MOVES, max_orders), visited),
    )
    # A NULL AIC ends the search: either the fit is perfect and cannot be improved, or every fit failed.
    return state.withColumn("finished", isnull("best.aic") | (size("pending") == 0))


def auto_arima(
    series: DataFrame,
    keys: Sequence[str],
    max_p: int = 5,
    max_q: int = 5,
    season: int | None = None,
    max_sp: int = 2,
    max_sq: int = 2,
    how: Estimator = Estimator(),
    start_p: int = 0,
    start_q: int = 0,
) -> DataFrame:
    """Return a model table with the lowest-AIC model found for each packed series, and all candidates ``tried``.

    Differencing orders are chosen first, as AIC is not comparable across them: ``sd`` by the OCSB test if there
    is a ``season``, then ``d`` by the KPSS test. The initial candidates are the model with ``start_p`` and
    ``start_q``, the null model, and three first-order models.
    """
    if not (0 <= start_p <= max_p and 0 <= start_q <= max_q):
        raise ValueError("start_p and start_q must lie between 0 and max_p and max_q")
    max_orders = (max_p, max_q, max_sp, max_sq) if season else (max_p, max_q, 0, 0)
    series = (
        seasonal_differences(series, season)
        if season
        else series.withColumn("sd", lit(0))
    )
    season = season or 1
    series = with_columns_once(
        series,
        _adjusted=arrays.differences("values", array_repeat(lit(season), col("sd"))),
    )
    series = with_columns_once(series, d=kpss_differences("_adjusted")).drop(
        "_adjusted"
    )
    null_model = named_struct(
        **dict.fromkeys(_ARMA_ORDER_COLUMNS, 0), with_mean=_may_have_mean()
    )
    initial_candidates = _neighbour_candidates(
        null_model, [(start_p, start_q, 0, 0, 0), *_INITIAL_MOVES], max_orders
    )
    active = checkpoint(series.withColumn("pending", initial_candidates))
    finished, num_pending = [], _count_pending(active)
    while not finished or num_pending:
        state = checkpoint(
            _update_search_state(
                _fit_pending(active, num_pending, keys, season, how), max_orders
            )
        )
        finished.append(state.filter("finished"))
        active = state.filter(~col("finished"))
        num_pending = _count_pending(active)
    return functools.reduce(DataFrame.unionByName, finished).select(
        *series.columns, "best.*", "tried"
    )
