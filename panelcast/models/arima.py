"""ARIMA and seasonal ARIMA models for packed series.

Each row stores its model order in the columns defined by :class:`Order`. Trying many orders, forecast origins or
starting points therefore only adds rows, which Spark distributes across the cluster. Differencing, forecasting and
scoring are Spark expressions; NumPy evaluates the likelihood and runs the optimiser from each starting point.
"""

import itertools
import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    col,
    concat,
    desc,
    format_string,
    from_json,
    get,
    lit,
    posexplode,
    reverse,
    size,
    transform,
    when,
)

from panelcast.functions import arrays
from panelcast.functions.columns import with_columns_once, let
from panelcast.kernels import arma, estimation, ragged
from panelcast.kernels.estimation import FACTORS
from panelcast.kernels.ragged import Ragged
from panelcast.models.starts import Estimator, estimate
from panelcast.models.summary import coefficient_rows, information_criteria
from panelcast.operators.packed import last_period, map_batches, replace_values
from panelcast.workspace import repartition_across_cores

ORDER_COLUMNS = ("p", "d", "q", "sp", "sd", "sq", "with_mean")

_ORDER_FIELDS = "p int, d int, q int, sp int, sd int, sq int, with_mean boolean"


@dataclass(frozen=True)
class Order:
    """An ARIMA(p, d, q) order with seasonal order (sp, sd, sq).

    ``with_mean`` includes a mean term for the differenced series, which acts as a drift after one difference.
    By default it is enabled only for models without differencing.
    """

    p: int
    d: int
    q: int
    sp: int = 0
    sd: int = 0
    sq: int = 0
    with_mean: bool | None = None

    def __post_init__(self) -> None:
        if min(self.p, self.d, self.q, self.sp, self.sd, self.sq) < 0:
            raise ValueError("orders cannot be negative")
        if self.with_mean is None:
            object.__setattr__(self, "with_mean", self.d + self.sd == 0)


def order_grid(
    p: Iterable[int],
    d: Iterable[int],
    q: Iterable[int],
    sp: Iterable[int] = (0,),
    sd: Iterable[int] = (0,),
    sq: Iterable[int] = (0,),
) -> list[Order]:
    """Return the Cartesian product of the given orders."""
    return [
        Order(*combination) for combination in itertools.product(p, d, q, sp, sd, sq)
    ]


def with_orders(
    series: DataFrame, keys: Sequence[str], orders: Sequence[Order]
) -> DataFrame:
    """Explode to one row per series and order, with a zero-based ``order_no``, and repartition evenly for fitting."""
    order_array = from_json(
        lit(json.dumps([asdict(order) for order in orders])),
        f"array<struct<{_ORDER_FIELDS}>>",
    )
    exploded = series.select("*", posexplode(order_array).alias("order_no", "_order"))
    return repartition_across_cores(
        exploded.select(*series.columns, "order_no", "_order.*"), *keys, "order_no"
    )


def repartition_by_order(
    df: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Range-partition rows evenly by model order, most expensive first, with as few orders per partition as possible.

    Fits of the same order in a batch are optimised together, and an iteration costs nearly as much for two as for a
    hundred. Hash partitioning would make every task run the iterations of every order. The more the orders differ in
    cost, the more partitions per core are needed to avoid stragglers. ``df`` is read twice.
    """
    sort_columns = [desc(name) for name in ("sq", "sp", "q", "p", "with_mean", "n")]
    return df.repartitionByRange(
        num_partitions, *sort_columns, *keys
    ).sortWithinPartitions(*sort_columns)


def _differencing_lags(season: int) -> Column:
    return concat(array_repeat(lit(1), col("d")), array_repeat(lit(season), col("sd")))


def differenced(season: int) -> Column:
    """Return ``values`` differenced according to the row's ``d`` and ``sd``."""
    return arrays.differences("values", _differencing_lags(season))


def is_constant_after_differencing(season: int) -> Column:
    """Check whether the differenced series is constant, within the floating-point error of the original values."""
    return let(
        differenced(season), lambda w: arrays.is_constant(w, arrays.max_abs("values"))
    )


def _integrate_lag_weights(lag_weights: Column, season: int) -> Column:
    """Convert lag weights for the differenced series into weights for the original series."""

    def undo_difference(polynomial: Column, lag: Column) -> Column:
        padding = array_repeat(lit(0.0), lag)
        return arrays.subtract(concat(polynomial, padding), concat(padding, polynomial))

    product = aggregate(
        _differencing_lags(season), concat(lit([-1.0]), lag_weights), undo_difference
    )
    return let(
        product, lambda polynomial: F.slice(polynomial, 2, array_size(polynomial))
    )


def fit(series: DataFrame, season: int = 12, how: Estimator = Estimator()) -> DataFrame:
    """Fit the model specified by each row's order columns; see :func:`with_orders`.

    Returns a model table in the linear form of :mod:`panelcast.models.forecast`. It also includes the
    coefficients ``ar``, ``ma``, ``sar`` and ``sma``, the mean ``mu``, information criteria, and whether the
    optimiser ``converged``. These are NULL for a series that is too short for its order.
    """
    models = estimate(series, differenced(season), season, how)
    models = with_columns_once(
        models,
        constant=col("mu") * (1 - arrays.total("lag_weights")),
        lag_weights=_integrate_lag_weights(col("lag_weights"), season),
    )
    num_params = (
        col("p") + col("q") + col("sp") + col("sq") + col("with_mean").cast("int") + 1
    )
    return models.withColumns(
        {
            "last_values": reverse(arrays.tail("values", array_size("lag_weights"))),
            "last_period": last_period(),
            **information_criteria(num_params),
        }
    )


def coefficient(factor: str, number: int = 1) -> Column:
    """Return one coefficient as a column such as ``ma2``, defaulting to 0 for models without that term."""
    return (
        when(size(factor) < number, 0.0)
        .otherwise(get(factor, number - 1))
        .alias(f"{factor}{number}")
    )


def first_coefficients(*factors: str) -> list[Column]:
    """Return the first coefficient of each factor, as columns such as ``ar1`` and ``sma1``."""
    return [coefficient(name) for name in factors]


def coefficients(models: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per model and ``term``, including ``mu`` and ``sigma2``, with its significance.

    Requires models fitted with ``Estimator(std_errors=True)``.
    """

    def term_names(name: str) -> Column:
        return transform(name, lambda _, index: format_string(f"{name}%d", index + 1))

    num_mean_terms = col("with_mean").cast("int")
    terms = concat(
        *map(term_names, FACTORS),
        array_repeat(lit("mu"), num_mean_terms),
        lit(["sigma2"]),
    )
    estimates = concat(*FACTORS, array_repeat("mu", num_mean_terms), array("sigma2"))
    return coefficient_rows(
        with_columns_once(models, term=terms, estimate=estimates), keep_columns
    )


def residuals(
    models: DataFrame, season: int = 12, standardised: bool = False
) -> DataFrame:
    """Replace each model's ``values`` with its one-step-ahead errors, keeping the matching values as ``observed``.

    Each prediction is the optimal one given all earlier periods, which requires a stationary model. Periods
    lost to differencing and series without a model are dropped. With ``standardised``, each error is
    divided by its own standard deviation, which is larger early in a series.
    """

    def compute_residuals(
        w: Ragged, sigma2: np.ndarray, *factors: Ragged
    ) -> pa.StructArray:
        errors = w.blank()
        for rows, values, _ in w.tiles():
            ar, ma = estimation.build_lag_polynomials(
                [factor.padded(rows) for factor in factors], season
            )
            innovations, variances = arma.innovations(ar, ma, values)
            errors.put(
                rows,
                (
                    innovations / np.sqrt(variances * sigma2[rows])
                    if standardised
                    else innovations
                ),
            )
        return ragged.to_struct_array(_errors=errors.to_arrow())

    centred = transform(differenced(season), lambda w: w - col("mu"))
    result = map_batches(
        models.dropna(subset="mu"),
        compute_residuals,
        "_errors array<double>",
        centred,
        "sigma2",
        *FACTORS,
    )
    result = result.withColumn("observed", arrays.tail("values", size("_errors")))
    return replace_values(result, col("_errors")).drop("_errors")
