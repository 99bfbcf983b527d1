"""Jobs for fitting, backtesting, order selection and forecasting with ARIMA and seasonal ARIMA models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    equal_null,
    get,
    isnull,
    lit,
    posexplode,
    transform,
    when,
    xxhash64,
)

from panelcast.functions import arrays
from panelcast.functions.columns import alias_columns
from panelcast.functions.frequencies import MONTH
from panelcast.functions.numbers import finite_or_null
from panelcast.models import arima, evaluation, search
from panelcast.models.arima import FACTORS, ORDER_COLUMNS, Estimator, Order
from panelcast.models.identification import identify_orders
from panelcast.models.stepwise import auto_arima
from panelcast.operators import packed
from panelcast.operators.autocorrelation import explode_lags
from panelcast.operators.diagnostics import diagnose
from panelcast.operators.resample import aggregate_periods, daily_mean_of_totals
from panelcast.operators.stationarity import differencing_order
from panelcast.plans import inputs
from panelcast.plans.inputs import (
    DISTRICT_KEYS,
    EXPORT_COLUMN_KEYS,
    SERIES_KEYS,
    STORE_KEYS,
    at_least,
    month_date,
)
from panelcast.plans.outputs import Outputs, build_forecast_with_actuals
from panelcast.workspace import checkpoint

# Candidate starting values for the first coefficients of a fit.
_COARSE_GRID = (-0.5, 0.0, 0.5)
WIDE_GRID = (-0.9, -0.5, 0.0, 0.5, 0.9)
_FINE_GRID = tuple(tenths / 10 for tenths in range(-9, 10))

# Jobs whose main output is the coefficients use a more thorough optimisation than a backtest needs.
_THOROUGH_ESTIMATOR = Estimator(
    start_grid=(-0.99, *_FINE_GRID, 0.99),
    nested=True,
    probes=(0.05, 0.02, 0.01, 0.005, 0.001),
    tolerance=1e-12,
    descents=12,
    std_errors=True,
)
THOROUGH_SEASONAL_ESTIMATOR = Estimator(
    start_grid=_COARSE_GRID, probes=(0.05, 0.01), tolerance=1e-11, descents=12
)
# Seasonal order searches fit by conditional likelihood and compare models by exact likelihood.
SEASONAL_SEARCH_ESTIMATOR = Estimator("conditional", tolerance=1e-7)


def _publish_ranking(outputs: Outputs, leaderboard: DataFrame) -> DataFrame:
    leaderboard = outputs.publish("leaderboard", leaderboard)
    outputs.publish("best_orders", leaderboard.filter(col("place") == 1))
    return leaderboard


def arima_model_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit three ARIMA models to each monthly series and write them to ``models``.

    Also writes coefficient significance to ``coefficients``, unconverged fits to ``not_converged``, and
    excluded series to ``skipped``.
    """
    outputs = Outputs(spark, "arima_model_table", output_dir)
    series = packed.screen(
        at_least(inputs.monthly_series(spark, data_dir), 24),
        linear=arrays.is_linear("values"),
    )
    orders = [Order(1, 1, 0), Order(3, 1, 3), Order(0, 0, 4)]
    candidates = arima.with_orders(
        outputs.report_skipped(series, SERIES_KEYS), SERIES_KEYS, orders
    )
    models = outputs.publish(
        "models", arima.fit(candidates, how=_THOROUGH_ESTIMATOR).drop("values")
    )
    model_keys = [*SERIES_KEYS, "p", "d", "q"]
    outputs.publish("coefficients", arima.coefficients(models, model_keys))
    outputs.report_unconverged(models, model_keys)
    return models.select(
        *model_keys, "nobs", "mu", "ar", "ma", "sigma2", "loglik", "aic", "bic"
    )


def arima_walk_forward(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest three ARIMA models on each monthly series, refitting before every one-month-ahead forecast."""
    model_names = ["arima_110", "arima_210_drift", "arima_120"]
    orders = [Order(1, 1, 0), Order(2, 1, 0, with_mean=True), Order(1, 2, 0)]
    tested_months = [12, 15, 15]
    training_values = arrays.head("values", col("n") - max(tested_months))
    series = at_least(inputs.monthly_series(spark, data_dir), 36)
    series = packed.screen(
        series, no_noise=arrays.is_constant_after_differencing(training_values, 1, 1)
    )
    series = Outputs(spark, "arima_walk_forward", output_dir).report_skipped(
        series, SERIES_KEYS
    )

    order_index = col("order_no")
    candidates = arima.with_orders(series, SERIES_KEYS, orders).withColumn(
        "model", get(lit(model_names), order_index)
    )
    predictions = search.walk_forward(
        candidates, [*SERIES_KEYS, "model"], get(lit(tested_months), order_index)
    )
    rmse = evaluation.backtest_rmse([*SERIES_KEYS, "model"]).alias("rmse")
    return predictions.select(
        "series_id", "model", month_date(), "actual", "predicted", rmse
    )


def arima_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    p: Sequence[int] = range(5),
    d: Sequence[int] = range(3),
    q: Sequence[int] = range(5),
    tested_months: int = 18,
) -> DataFrame:
    """Rank ARIMA orders for each store's mean office-supply sale per month, by walk-forward error."""
    outputs = Outputs(spark, "arima_grid_search", output_dir)
    order_lines = inputs.load_order_lines(spark, data_dir, "Office Supplies")
    series = at_least(
        packed.to_series(order_lines, STORE_KEYS, "order_date", "amount", MONTH),
        18 + tested_months,
    )
    series = outputs.report_skipped(series, STORE_KEYS)
    ranked = search.walk_forward_search(
        series, STORE_KEYS, arima.order_grid(p, d, q), tested_months
    )
    predictions = col("forecasts").alias("predictions")
    return _publish_ranking(
        outputs,
        ranked.select(
            "store_id", "p", "d", "q", "status", predictions, "rmse", "place"
        ),
    )


def sarima_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    p: Sequence[int] = (0, 1),
    q: Sequence[int] = (0, 1),
    sp: Sequence[int] = (0, 1),
    sq: Sequence[int] = (0, 1),
    holdout: int = 18,
) -> DataFrame:
    """Rank seasonal ARIMA orders for each store's monthly office-supply sales, by holdout error.

    All orders are fitted to the same months, so their AIC values are also comparable. Fits that do not reach
    a true minimum are written to ``not_converged``.
    """
    outputs = Outputs(spark, "sarima_grid_search", output_dir)
    order_lines = inputs.load_order_lines(spark, data_dir, "Office Supplies")
    monthly_sales = aggregate_periods(
        order_lines,
        STORE_KEYS,
        "order_date",
        MONTH,
        {"value": F.sum(finite_or_null("amount"))},
    )
    series = outputs.report_skipped(
        at_least(packed.pack(monthly_sales, STORE_KEYS, fill=0.0), 36 + holdout),
        STORE_KEYS,
    )
    estimator = Estimator(
        "unconstrained", burn_in=max(p) + 12 * max(sp), start_grid=_COARSE_GRID
    )
    ranked = search.holdout_search(
        series,
        STORE_KEYS,
        arima.order_grid(p, [1], q, sp, [1], sq),
        holdout,
        how=estimator,
    )
    ranked = outputs.report_unconverged(ranked, [*STORE_KEYS, "p", "q", "sp", "sq"])
    columns = [
        "p",
        "q",
        "sp",
        "sq",
        "nobs",
        *arima.first_coefficients(*FACTORS),
        "sigma2",
        "aic",
        "rmse",
        "place",
    ]
    return _publish_ranking(outputs, ranked.select("store_id", *columns))


def furniture_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: int = 12,
    horizon: int = 50,
) -> DataFrame:
    """Forecast each store's mean daily furniture sales from raw order lines with a seasonal ARIMA model.

    Writes the input's date range and null counts to ``input_profile``, and the stores whose fit does not reach a true
    minimum to ``not_converged``.
    """
    outputs = Outputs(spark, "furniture_sales_forecast", output_dir)
    order_lines = inputs.load_order_lines(spark, data_dir, "Furniture")
    null_counts = {
        f"null_{name}": count_if(isnull(name))
        for name in ("store_id", "order_date", "amount")
    }
    profile = alias_columns(
        n_lines=count("*"),
        first_date=F.min("order_date"),
        last_date=F.max("order_date"),
        **null_counts,
    )
    outputs.publish("input_profile", order_lines.agg(*profile))

    series = packed.pack(
        daily_mean_of_totals(order_lines, STORE_KEYS, "order_date", "amount"),
        STORE_KEYS,
        fill=0.0,
    )
    series = packed.hold_out(
        outputs.report_skipped(at_least(series, 24 + holdout), STORE_KEYS), holdout
    )
    estimator = Estimator("unconstrained", start_grid=_FINE_GRID)
    models = arima.fit(
        arima.with_orders(series, STORE_KEYS, [Order(1, 1, 1, 0, 1, 0)]), how=estimator
    )
    models = outputs.report_unconverged(models, STORE_KEYS)
    return build_forecast_with_actuals(
        models, STORE_KEYS, horizon, *arima.first_coefficients("ar", "ma")
    )


def sarima_fitted_residuals(
    spark: SparkSession, data_dir: str, min_months: int = 48
) -> DataFrame:
    """Return one-step-ahead predictions and residuals of a (1,1,1)(1,1,1) seasonal ARIMA for each monthly series."""
    has_variance = ~arrays.is_constant_after_differencing("values", 1, 12)
    series = inputs.monthly_series(spark, data_dir).filter(
        (col("n") >= min_months) & has_variance
    )
    models = arima.fit(
        arima.with_orders(series, SERIES_KEYS, [Order(1, 1, 1, 1, 1, 1)]),
        how=THOROUGH_SEASONAL_ESTIMATOR,
    )
    residuals = packed.unpack(
        arima.residuals(models),
        [*SERIES_KEYS, *FACTORS],
        observed="observed",
        residual="values",
    )
    fitted = (col("observed") - col("residual")).alias("fitted")
    coefficients = arima.first_coefficients(*FACTORS)
    return residuals.select(
        "series_id", month_date(), "observed", fitted, "residual", *coefficients
    )


def sarima_saved_model_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, holdout: int = 48
) -> DataFrame:
    """Save a seasonal ARIMA model per monthly series, then forecast the holdout using only the saved models.

    Models are keyed by series, last training period and a hash of the training data. A rerun fits only the series with
    no model for their current training data, so new months, revisions or a different holdout never reuse a stale model.
    """
    outputs = Outputs(spark, "sarima_saved_model_forecast", output_dir)
    table = outputs.table("models")
    model_keys = [*SERIES_KEYS, "last_period", "training_digest"]
    # Hash in single precision, since the last digit of a monthly mean depends on row order.
    digest = xxhash64(col("values").cast("array<float>"))
    series = packed.hold_out(inputs.monthly_series(spark, data_dir), holdout).filter(
        col("n") >= 36
    )
    series = checkpoint(
        series.withColumns(
            {"last_period": packed.last_period(), "training_digest": digest}
        )
    )
    unfitted = arima.with_orders(
        table.unseen(series.drop("held_out"), model_keys),
        SERIES_KEYS,
        [Order(1, 1, 1, 1, 0, 0)],
    )
    table.append(
        arima.fit(unfitted, how=Estimator("unconstrained", start_grid=WIDE_GRID)).drop(
            "values"
        )
    )
    models = outputs.report_unconverged(
        table.read().join(series.select(*model_keys, "held_out"), model_keys),
        SERIES_KEYS,
    )
    return build_forecast_with_actuals(
        models, SERIES_KEYS, holdout, *arima.first_coefficients("ar", "ma", "sar")
    )


def search_interest_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: int = 24,
    horizon: int = 50,
) -> DataFrame:
    """Search 96 seasonal ARIMA orders for each keyword in the monthly downloads, and forecast with the best model.

    Also writes the ``residual_diagnostics`` of each best model and the full ``leaderboard``, in which every AIC is
    computed from the exact likelihood of the same months.
    """
    outputs = Outputs(spark, "search_interest_forecast", output_dir)
    keys = EXPORT_COLUMN_KEYS
    cells = inputs.load_download_cells(spark, data_dir, grains=("Month",))
    series = at_least(
        packed.to_series(cells, keys, "period_date", "interest", MONTH), 48 + holdout
    )
    series = outputs.report_skipped(
        packed.screen(series, constant=arrays.is_constant("values")), keys
    )

    orders = arima.order_grid(
        p=range(1, 5), d=[1], q=range(1, 5), sp=range(3), sd=[1], sq=range(2)
    )
    ranked = checkpoint(
        search.holdout_search(
            series, keys, orders, holdout, how=SEASONAL_SEARCH_ESTIMATOR
        )
    )
    outputs.publish(
        "leaderboard",
        ranked.select(*keys, *ORDER_COLUMNS, "nobs", "aic", "rmse", "status", "place"),
    )

    best_models = ranked.filter(col("place") == 1)
    outputs.publish(
        "residual_diagnostics", diagnose(arima.residuals(best_models), keys)
    )
    return build_forecast_with_actuals(
        best_models,
        keys,
        horizon,
        "p",
        "q",
        "sp",
        "sq",
        concat(*FACTORS).alias("coefs"),
    )


def identified_arima_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: int = 12,
    max_order: int = 4,
) -> DataFrame:
    """Identify each monthly series' ARIMA order from unit-root tests and correlograms, fit it and forecast the holdout.

    Writes the supporting statistics to ``unit_root_tests`` and ``correlograms``, excluded series to ``skipped``, and
    unconverged fits to ``not_converged``. The holdout is not used for order selection or fitting.
    """
    outputs = Outputs(spark, "identified_arima_forecast", output_dir)
    training = packed.hold_out(
        at_least(inputs.monthly_series(spark, data_dir), 36 + holdout), holdout
    )
    test_results = checkpoint(differencing_order(training))
    p_values = packed.filter_usable(test_results).select(
        *SERIES_KEYS, "d", posexplode("p_values").alias("differences", "p_value")
    )
    outputs.publish(
        "unit_root_tests",
        p_values.withColumn("chosen", equal_null("d", "differences")).drop("d"),
    )

    stationary = outputs.report_skipped(
        packed.screen(test_results, never_stationary=isnull("d")), SERIES_KEYS
    )
    estimator = Estimator(probes=(0.05, 0.01, 0.001), tolerance=1e-12, descents=12)
    models = arima.fit(identify_orders(stationary, max_order), how=estimator)
    models = outputs.report_unconverged(models, [*SERIES_KEYS, "p", "d", "q"])
    outputs.publish(
        "correlograms",
        explode_lags(models.withColumn("n", col("n_differenced")), [*SERIES_KEYS, "d"]),
    )

    forecasts = build_forecast_with_actuals(
        models, SERIES_KEYS, holdout, "p", "d", "q", "mu", "ar", "ma", "loglik"
    )
    forecast_cols = ["forecast", "lower_bound", "upper_bound"]
    fit_cols = ["mu", "ar", "ma", "sigma2", "loglik", "rmse"]
    return forecasts.select(
        "series_id",
        "step",
        "month_date",
        "actual",
        "p",
        "d",
        "q",
        *forecast_cols,
        *fit_cols,
    )


def auto_arima_daily(
    spark: SparkSession,
    data_dir: str,
    max_p: int = 6,
    max_q: int = 3,
    start_p: int = 0,
    start_q: int = 0,
) -> DataFrame:
    """Select an ARIMA model for each district's daily births by stepwise search, listing every model tried."""
    series = inputs.load_birth_series(spark, data_dir).filter(
        (col("n") >= 30) & ~arrays.is_linear("values")
    )
    mu = when(col("with_mean"), col("mu")).alias("mu")
    tried_models = transform("tried", lambda model: model.dropFields("sp", "sq")).alias(
        "tried"
    )
    best_models = auto_arima(
        series, DISTRICT_KEYS, max_p, max_q, start_p=start_p, start_q=start_q
    )
    return best_models.select(
        "district_id",
        "n",
        "d",
        "p",
        "q",
        "ar",
        "ma",
        mu,
        "sigma2",
        "loglik",
        "aic",
        tried_models,
    )


def auto_arima_seasonal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_p: int = 4,
    max_q: int = 3,
    start_p: int = 0,
    start_q: int = 0,
) -> DataFrame:
    """Select a seasonal ARIMA model for each monthly series by stepwise search, listing every model tried.

    Every AIC is computed from the exact likelihood of the full differenced series.
    """
    series = packed.screen(
        at_least(inputs.monthly_series(spark, data_dir), 36),
        linear=arrays.is_linear("values"),
    )
    series = Outputs(spark, "auto_arima_seasonal", output_dir).report_skipped(
        series, SERIES_KEYS
    )
    best_models = auto_arima(
        series,
        SERIES_KEYS,
        max_p,
        max_q,
        season=12,
        how=SEASONAL_SEARCH_ESTIMATOR,
        start_p=start_p,
        start_q=start_q,
    )
    model_cols = [
        *ORDER_COLUMNS,
        *FACTORS,
        "mu",
        "sigma2",
        "loglik",
        "aic",
        "converged",
    ]
    return best_models.select("series_id", "n", *model_cols, "tried")
