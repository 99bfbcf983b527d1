"""End-to-end sales forecasting pipeline, from raw order lines to published models and forecasts."""

import functools
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from panelcast.functions.frequencies import MONTH
from panelcast.functions.numbers import finite_or_null
from panelcast.models import arima
from panelcast.models.arima import Estimator, Order
from panelcast.operators import packed
from panelcast.operators.resample import aggregate_periods, daily_mean_of_totals
from panelcast.plans import inputs
from panelcast.plans.arima import WIDE_GRID, build_forecast_with_actuals
from panelcast.plans.outputs import Outputs

_KEYS = ("store_id", "category")
_MEASURES = ("sum", "daily_mean", "line_mean")


class SalesModelConfig(NamedTuple):
    """Forecast configuration for one category.

    ``measure`` sets how amounts are aggregated per month: ``sum``, ``daily_mean`` or ``line_mean``. ``order`` is p, d
    and q, optionally followed by their seasonal counterparts. The fit is initialised by a grid search with five values
    per coefficient. If the model has more than ``grid_coefficients`` coefficients, the search covers only the
    lowest-lag coefficients of each AR and MA polynomial.
    """

    measure: str
    order: Sequence[int]
    holdout: int
    horizon: int = 50
    grid_coefficients: int = 5


DEFAULT_MODELS = {
    "Furniture": SalesModelConfig("daily_mean", (1, 0, 1, 1, 0, 1), holdout=12),
    "Office Supplies": SalesModelConfig("sum", (1, 1, 2, 1, 0, 1), holdout=18),
}


def sales_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    categories: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Fit the configured seasonal ARIMA per store and category, backtest it, and publish the models and forecasts.

    ``categories`` maps each category to a :class:`SalesModelConfig`, or a plain tuple of its fields. The output tables
    are ``models``, ``coefficients``, ``forecasts``, ``skipped`` and ``not_converged``. A rerun overwrites them all.
    """
    configs = {
        name: SalesModelConfig(*fields)
        for name, fields in (categories or DEFAULT_MODELS).items()
    }
    if any(
        config.measure not in _MEASURES or not 0 <= config.holdout <= config.horizon
        for config in configs.values()
    ):
        raise ValueError(
            f"a measure must be one of {_MEASURES}, and a holdout no longer than its horizon"
        )
    outputs = Outputs(spark, "sales_forecast_run", output_dir)

    def apply_per_category(transform, df: DataFrame) -> DataFrame:
        results = (
            transform(df.filter(col("category") == name), config)
            for name, config in configs.items()
        )
        return functools.reduce(DataFrame.unionByName, results)

    series = apply_per_category(
        _prepare_training_series, inputs.load_order_lines(spark, data_dir, *configs)
    )
    models = outputs.publish(
        "models",
        apply_per_category(_fit, outputs.report_skipped(series, _KEYS)).drop("values"),
    )
    outputs.publish("coefficients", arima.coefficients(models, _KEYS))
    outputs.report_unconverged(models, _KEYS)
    forecasts = outputs.publish(
        "forecasts", apply_per_category(_build_forecast, models)
    )
    return forecasts.select(
        *forecasts.drop("converged", "rmse").columns, "converged", "rmse"
    )


def _prepare_training_series(lines: DataFrame, plan: SalesModelConfig) -> DataFrame:
    if plan.measure == "daily_mean":
        monthly = daily_mean_of_totals(lines, _KEYS, "order_date", "amount")
    else:
        aggregate = F.sum if plan.measure == "sum" else avg
        monthly = aggregate_periods(
            lines,
            _KEYS,
            "order_date",
            MONTH,
            {"value": aggregate(finite_or_null("amount"))},
        )
    series = packed.pack(
        monthly, _KEYS, fill=None if plan.measure == "line_mean" else 0.0
    )
    return packed.hold_out(inputs.at_least(series, 36 + plan.holdout), plan.holdout)


def _fit(series: DataFrame, plan: SalesModelConfig) -> DataFrame:
    order = Order(*plan.order, with_mean=False)
    degrees = order.p, order.q, order.sp, order.sq
    depths = range(plan.grid_coefficients + 1)
    depth = max(
        depth
        for depth in depths
        if sum(min(degree, depth) for degree in degrees) <= plan.grid_coefficients
    )
    estimator = Estimator(
        "unconstrained",
        start_grid=WIDE_GRID,
        grid_depth=depth,
        tolerance=1e-11,
        std_errors=True,
    )
    return arima.fit(arima.with_orders(series, _KEYS, [order]), how=estimator)


def _build_forecast(models: DataFrame, plan: SalesModelConfig) -> DataFrame:
    coefs = [
        *arima.first_coefficients("ar", "ma"),
        arima.coefficient("ma", 2),
        *arima.first_coefficients("sar", "sma"),
    ]
    return build_forecast_with_actuals(models, _KEYS, plan.horizon, *coefs, "converged")
