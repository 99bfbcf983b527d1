"""Jobs that summarise fitted models: coefficient significance and residual diagnostics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, isnull, lit

from panelcast.functions import arrays
from panelcast.models import arima, autoregression
from panelcast.models.arima import ORDER_COLUMNS, Estimator, Order
from panelcast.models.stepwise import auto_arima
from panelcast.operators import packed
from panelcast.operators.diagnostics import residual_charts, residual_tests
from panelcast.plans import inputs
from panelcast.plans.arima import SEASONAL_SEARCH_ESTIMATOR, THOROUGH_SEASONAL_ESTIMATOR
from panelcast.plans.inputs import SERIES_KEYS, at_least
from panelcast.plans.outputs import Outputs
from panelcast.workspace import checkpoint, repartition_across_cores, task_count

_SIGNIFICANCE_COLUMNS = (
    "term",
    "estimate",
    "std_error",
    "z",
    "p_value",
    "lower_bound",
    "upper_bound",
)
_CRITERIA_COLUMNS = ("loglik", "aic", "bic", "hqic")


def sarima_model_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    order: Sequence[int] = (1, 1, 1, 1, 1, 1),
    season: int = 12,
) -> DataFrame:
    """Fit a SARIMA model per series and return its coefficients, significance, information criteria and residual tests.

    ``order`` is p, d and q, optionally followed by their seasonal counterparts. Skipped series and unconverged fits
    are written to the ``skipped`` and ``not_converged`` tables.
    """
    outputs = Outputs(spark, "sarima_model_summary", output_dir)
    series = arima.with_orders(
        at_least(inputs.monthly_series(spark, data_dir), 48),
        SERIES_KEYS,
        [Order(*order)],
    )
    series = outputs.report_skipped(
        packed.screen(series, no_noise=arima.is_constant_after_differencing(season)),
        SERIES_KEYS,
    )
    models = arima.fit(
        series, season, replace(THOROUGH_SEASONAL_ESTIMATOR, std_errors=True)
    )
    models_with_tests = residual_tests(
        arima.residuals(
            outputs.report_unconverged(models, SERIES_KEYS), season, standardised=True
        )
    )
    fit_columns = ("nobs", *_CRITERIA_COLUMNS, "ljung_box", "jarque_bera")
    return arima.coefficients(models_with_tests, [*SERIES_KEYS, *fit_columns]).select(
        "series_id", *_SIGNIFICANCE_COLUMNS, *fit_columns
    )


def auto_arima_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_p: int = 0,
    start_q: int = 0,
    max_daily_p: int = 6,
    max_monthly_p: int = 4,
    max_q: int = 3,
    monthly_season: int | None = 12,
) -> DataFrame:
    """Select an ARIMA model for each daily and monthly series, and report the significance of its coefficients.

    The selected orders are refitted by exact maximum likelihood with stricter optimiser settings. Every candidate
    evaluated is written to the ``trace`` table, alongside the ``skipped`` and ``not_converged`` tables.
    """
    outputs = Outputs(spark, "auto_arima_summary", output_dir)
    keys = ["source", "series_id"]
    births = inputs.load_birth_series(spark, data_dir).withColumnRenamed(
        "district_id", "series_id"
    )
    monthly = inputs.monthly_series(spark, data_dir)
    series = births.withColumn("source", lit("births")).unionByName(
        monthly.withColumn("source", lit("monthly"))
    )
    series = checkpoint(
        packed.screen(at_least(series, 48), no_noise=arrays.is_linear("values"))
    )

    def search_orders(source: str, max_p: int, season: int | None) -> DataFrame:
        source_series = packed.filter_usable(series).filter(col("source") == source)
        estimator = SEASONAL_SEARCH_ESTIMATOR if season else Estimator()
        return auto_arima(
            source_series,
            keys,
            max_p,
            max_q,
            season,
            how=estimator,
            start_p=start_p,
            start_q=start_q,
        )

    selected = search_orders("births", max_daily_p, None).unionByName(
        search_orders("monthly", max_monthly_p, monthly_season)
    )
    outputs.publish("trace", selected.select(*keys, "d", "sd", inline("tried")))

    season = monthly_season or 1
    selected = selected.select(*keys, "start", "n", "values", *ORDER_COLUMNS)
    selected = checkpoint(
        packed.screen(
            repartition_across_cores(selected, *keys),
            no_noise=arima.is_constant_after_differencing(season),
        )
    )
    outputs.publish(
        "skipped", packed.skipped(series, keys).union(packed.skipped(selected, keys))
    )
    refit_estimator = Estimator(
        probes=(0.01,), tolerance=1e-10, descents=12, std_errors=True
    )
    refit_series = arima.repartition_by_order(
        packed.filter_usable(selected), keys, task_count(spark, per_core=16)
    )
    models = outputs.report_unconverged(
        arima.fit(refit_series, season, refit_estimator), keys
    )
    fit_columns = ("p", "d", "q", "sp", "sd", "sq", "nobs", "loglik", "aic", "bic")
    return (
        arima.coefficients(models, [*keys, *fit_columns])
        .select(*keys, *_SIGNIFICANCE_COLUMNS, *fit_columns)
        .drop("z")
    )


def _select_ar_models(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs,
    holdout: int,
    max_lag: int,
    lags: Sequence[int] | None,
) -> DataFrame:
    training = packed.hold_out(
        at_least(inputs.monthly_series(spark, data_dir), 36 + holdout), holdout
    )
    if lags is None:
        training = packed.screen(
            autoregression.select_lags(training, max_lag), degenerate=isnull("lags")
        )
    models = autoregression.fit(training, col("lags") if lags is None else lags)
    return outputs.report_skipped(
        packed.screen(models, degenerate=~col("perfect").eqNullSafe(False)), SERIES_KEYS
    )


def ar_selected_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: int = 12,
    max_lag: int = 15,
    lags: Sequence[int] | None = None,
) -> DataFrame:
    """Return the coefficients, significance and information criteria of the best subset AR model per monthly series.

    Uses ``lags`` if given, otherwise the subset of lags up to ``max_lag`` with the lowest BIC.
    """
    outputs = Outputs(spark, "ar_selected_summary", output_dir)
    models = _select_ar_models(spark, data_dir, outputs, holdout, max_lag, lags)
    fit_columns = ("nobs", "sigma2", *_CRITERIA_COLUMNS)
    return autoregression.coefficients(models, [*SERIES_KEYS, *fit_columns]).select(
        "series_id", *_SIGNIFICANCE_COLUMNS, *fit_columns
    )


def ar_selected_diagnostics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: int = 12,
    max_lag: int = 15,
    lags: Sequence[int] | None = None,
) -> DataFrame:
    """Return data for each selected AR model's residual plot, Q-Q plot, density curve, histogram and correlogram."""
    outputs = Outputs(spark, "ar_selected_diagnostics", output_dir)
    models = _select_ar_models(spark, data_dir, outputs, holdout, max_lag, lags)
    return residual_charts(autoregression.residuals(models), SERIES_KEYS)
