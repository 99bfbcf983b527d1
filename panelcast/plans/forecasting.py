"""Jobs for forecasting with baseline, exponential smoothing and autoregressive models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode, get, isnull, lit, when

from panelcast.functions import arrays
from panelcast.functions.columns import alias_columns, unpivot
from panelcast.functions.frequencies import DAY, MONTH
from panelcast.functions.numbers import finite_or_null
from panelcast.models import (
    autoregression,
    evaluation,
    holt_winters,
    lag_search,
    selection,
)
from panelcast.models.archive import ForecastArchive, accuracy_by_step
from panelcast.models.arima import Estimator, Order
from panelcast.models.forecast import forecast_linear, forecast_rows
from panelcast.models.holt_winters import Smoother
from panelcast.models.refresh import ModelStore
from panelcast.operators.packed import SKIP_REASON, hold_out, pack, screen, to_series
from panelcast.operators.resample import aggregate_periods, to_panel
from panelcast.plans import inputs
from panelcast.plans.inputs import DISTRICT_KEYS, SERIES_KEYS, at_least, month_date
from panelcast.plans.outputs import Outputs
from panelcast.sources.tables import read_table
from panelcast.workspace import repartition_across_cores

ADDITIVE_HOLT_WINTERS = Smoother(trend="add", seasonal="add", season=12)
# The last three months, and the same months a year before.
SEASONAL_LAGS = (1, 2, 3, 12, 13, 14)

_SMOOTHING_FIT_COLUMNS = ("alpha", "beta", "gamma", "start_state", "sse")
_INTERVAL_COLUMNS = ("forecast", "std_error", "lower_bound", "upper_bound")
# Errors within this tolerance of the minimum count as a tie.
_TIE_TOLERANCE = 1e-6


def baseline_forecast_errors(
    spark: SparkSession, data_dir: str, holdout: int = 12
) -> DataFrame:
    """Evaluate four naive forecasts on each monthly series' holdout period and flag the best by RMSE."""
    training = hold_out(inputs.monthly_series(spark, data_dir), holdout).filter(
        col("n") >= 12
    )
    errors = evaluation.forecast_errors(
        evaluation.baseline_forecasts(training, holdout, season=12)
    )
    is_best = (
        col("rmse")
        <= F.min("rmse").over(Window.partitionBy(*SERIES_KEYS)) + _TIE_TOLERANCE
    )
    return errors.select(
        "series_id", "model", "mae", "mse", "rmse", is_best.alias("best")
    )


def births_walk_forward(
    spark: SparkSession, data_dir: str, training_days: int = 90
) -> DataFrame:
    """Run a walk-forward backtest of the constant-mean model on each district's daily births."""
    daily_panel = to_panel(
        read_table(spark, data_dir, "daily_births"),
        DISTRICT_KEYS,
        "birth_date",
        "births",
        DAY,
    )
    results = evaluation.mean_walk_forward(daily_panel, DISTRICT_KEYS, training_days)
    return results.select(
        "district_id",
        DAY.label("period").alias("birth_date"),
        "actual",
        "predicted",
        "rmse",
    )


def holt_winters_holdout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, holdout: int = 36
) -> DataFrame:
    """Fit additive Holt-Winters to each monthly series' training period and evaluate it on the holdout."""
    outputs = Outputs(spark, "holt_winters_holdout", output_dir)
    series = outputs.report_skipped(
        at_least(inputs.monthly_series(spark, data_dir), 24 + holdout), SERIES_KEYS
    )
    models = outputs.report_unconverged(
        holt_winters.fit(hold_out(series, holdout), ADDITIVE_HOLT_WINTERS), SERIES_KEYS
    )
    errors = evaluation.forecast_errors(
        holt_winters.forecast(models, ADDITIVE_HOLT_WINTERS, holdout)
    )
    holdout_stats = alias_columns(
        test_mean=arrays.mean("held_out"), test_std=arrays.sample_std("held_out")
    )
    return errors.select(
        "series_id",
        col("n").alias("n_train"),
        *_SMOOTHING_FIT_COLUMNS,
        "mae",
        "mse",
        "rmse",
        *holdout_stats,
    )


def holt_winters_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = 36
) -> DataFrame:
    """Fit additive Holt-Winters to the full history of each monthly series and forecast ``horizon`` months."""
    outputs = Outputs(spark, "holt_winters_forecast", output_dir)
    series = outputs.report_skipped(
        at_least(inputs.monthly_series(spark, data_dir), 24), SERIES_KEYS
    )
    models = outputs.report_unconverged(
        holt_winters.fit(series, ADDITIVE_HOLT_WINTERS).drop("values"), SERIES_KEYS
    )
    forecasts = forecast_rows(
        holt_winters.forecast(models, ADDITIVE_HOLT_WINTERS, horizon),
        [*SERIES_KEYS, *_SMOOTHING_FIT_COLUMNS],
    )
    return forecasts.select(
        "series_id", "step", month_date(), "forecast", *_SMOOTHING_FIT_COLUMNS
    )


def ar_model_summary(
    spark: SparkSession, data_dir: str, min_months: int = 8
) -> DataFrame:
    """Report AR(1) and AR(2) coefficients, significance tests and information criteria for each monthly series."""
    series = inputs.monthly_series(spark, data_dir).filter(col("n") >= min_months)
    series_by_order = series.withColumn("ar_order", explode(lit([1, 2])))
    models = autoregression.fit(
        series_by_order, arrays.int_range(col("ar_order"))
    ).filter(~col("perfect"))
    fit_cols = ("nobs", "sigma2", "loglik", "aic", "bic", "hqic")
    return autoregression.coefficients(
        models, ["series_id", "ar_order", *fit_cols]
    ).select(
        "series_id",
        "ar_order",
        "term",
        "estimate",
        "std_error",
        "z",
        "p_value",
        "lower_bound",
        "upper_bound",
        *fit_cols,
    )


def ar_model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout: int = 12,
    max_lag: int = 15,
) -> DataFrame:
    """Compare the holdout MSE of AR(1), AR(2) and the best lag subset by BIC for each monthly series."""
    training = hold_out(
        at_least(inputs.monthly_series(spark, data_dir), 36 + holdout), holdout
    )
    search_results = screen(
        autoregression.select_lags(
            repartition_across_cores(training, *SERIES_KEYS), max_lag
        ),
        degenerate=isnull("lags"),
    )
    search_results = Outputs(spark, "ar_model_comparison", output_dir).report_skipped(
        search_results, SERIES_KEYS
    )
    candidates = unpivot(
        search_results,
        "model",
        "lags",
        {"ar1": lit([1]), "ar2": lit([1, 2]), "selected": "lags"},
    )
    errors = evaluation.forecast_errors(
        forecast_linear(autoregression.fit(candidates, col("lags")), holdout)
    )
    return errors.select("series_id", "model", "lags", "mse")


def ar_lag_search_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    indicator_freq: str = "MS",
    traffic_freq: str = "H",
    max_lag: int = 24,
    holdout: int = 12,
) -> DataFrame:
    """Find the best of all lag subsets up to ``max_lag`` for each monthly and hourly series, and forecast its holdout.

    Selected models are written to the ``models`` table. Series with fewer than ``3 * max_lag`` training periods, or
    whose regression on all lags is singular or a perfect fit, are written to ``skipped``.
    """
    outputs = Outputs(spark, "ar_lag_search_forecast", output_dir)
    keys = ["source", "series_key"]

    def add_series_keys(df: DataFrame, source: str, key: str) -> DataFrame:
        return df.withColumns({"source": lit(source), "series_key": col(key)})

    indicators = add_series_keys(
        read_table(spark, data_dir, "monthly_series"), "monthly", "series_id"
    )
    traffic = add_series_keys(
        inputs.load_valid_traffic_readings(spark, data_dir), "traffic", "site_id"
    )
    series = to_series(indicators, keys, "month_date", "amount", indicator_freq)
    series = series.unionByName(
        to_series(traffic, keys, "counted_at", "vehicles", traffic_freq)
    )
    training = hold_out(at_least(series, 3 * max_lag + holdout), holdout)
    training = training.withColumn("values", when(isnull(SKIP_REASON), col("values")))
    search_results = screen(
        lag_search.search_lags(training, keys, max_lag), degenerate=isnull("lags")
    )

    models = autoregression.fit(
        outputs.report_skipped(search_results, keys), col("lags")
    )
    scored = evaluation.forecast_errors(
        forecast_linear(outputs.publish("models", models.drop("values")), holdout)
    )
    forecasts = forecast_rows(scored, [*keys, "lags", "criterion", "mse"])
    return forecasts.select(
        *keys, "step", "lags", "criterion", "actual", "forecast", "mse"
    )


def ar_subset_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = 13
) -> DataFrame:
    """Forecast each monthly series with an AR model on ``SEASONAL_LAGS``, including prediction intervals."""
    models = autoregression.fit(
        at_least(inputs.monthly_series(spark, data_dir), 24), SEASONAL_LAGS
    )
    models = screen(models.drop("values"), singular=isnull("constant"))
    models = Outputs(spark, "ar_subset_forecast", output_dir).report_skipped(
        models, SERIES_KEYS
    )
    forecasts = forecast_rows(forecast_linear(models, horizon), SERIES_KEYS)
    return forecasts.select("series_id", "step", month_date(), *_INTERVAL_COLUMNS)


def ar_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_delivery_from: str = "2023-01-01",
) -> DataFrame:
    """Refresh stored AR(2) models over two batches and report whether the second inserted, updated or kept each."""
    store_dir = Outputs(spark, "ar_model_refresh", output_dir).folder
    store = ModelStore(spark, store_dir, SERIES_KEYS, MONTH, lags=2, min_periods=8)
    observations = read_table(spark, data_dir, "monthly_series")
    is_new = col("month_date") >= second_delivery_from
    store.deliver(0, observations.filter(~is_new), "month_date", "amount")
    store.deliver(1, observations.filter(is_new), "month_date", "amount")
    outcome = when(col("last_delivery") == 0, "kept").when(
        col("first_delivery") == 1, "inserted"
    )
    return forecast_linear(store.models(), horizon=1).select(
        "series_id",
        "n",
        *alias_columns(
            last_month=MONTH.label("last_period"),
            intercept=col("constant"),
            ar1=get("lag_weights", 0),
            ar2=get("lag_weights", 1),
            next_forecast=get("forecasts", 0),
            outcome=outcome.otherwise("updated"),
        ),
    )


def forecast_accuracy_tracking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = 13
) -> DataFrame:
    """Archive monthly rolling-origin forecasts and track their errors and interval coverage by forecast step.

    Rerunning with the same output directory appends only forecasts from new origins to the ``forecasts`` table.
    Imputed months are not scored.
    """
    table = Outputs(spark, "forecast_accuracy_tracking", output_dir).table("forecasts")
    archive = ForecastArchive(
        table, SERIES_KEYS, SEASONAL_LAGS, horizon, min_periods=36
    )
    observations = read_table(spark, data_dir, "monthly_series")
    actuals = aggregate_periods(
        observations,
        SERIES_KEYS,
        "month_date",
        MONTH,
        {"value": avg(finite_or_null("amount"))},
    )
    return accuracy_by_step(
        archive.update(pack(actuals, SERIES_KEYS)), actuals, SERIES_KEYS, archive.level
    )


def best_model_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = 12
) -> DataFrame:
    """Backtest four model families on each monthly series, refit the best model and publish its forecast.

    A random walk baseline is included so that the selected model never scores worse than repeating the last value.
    The backtest holds out ``horizon`` months and is written to ``leaderboard``. The job also writes ``forecasts``,
    ``skipped`` (excluded series) and ``not_converged`` (selected models whose refit did not converge).
    """
    forecasters = {
        "random_walk": selection.arima_forecaster(Order(0, 1, 0), min_periods=2),
        "holt_winters": selection.smoothing_forecaster(ADDITIVE_HOLT_WINTERS),
        "autoregression": selection.autoregressive_forecaster(
            SEASONAL_LAGS, min_periods=36
        ),
        "arima": selection.arima_forecaster(
            Order(1, 1, 1, with_mean=True), min_periods=12
        ),
        "seasonal_arima": selection.arima_forecaster(
            Order(1, 1, 1, 0, 1, 1), 36, how=Estimator("conditional")
        ),
    }
    outputs = Outputs(spark, "best_model_forecast", output_dir)
    series = outputs.report_skipped(
        at_least(inputs.monthly_series(spark, data_dir), 12 + horizon), SERIES_KEYS
    )
    leaderboard = outputs.publish(
        "leaderboard", selection.backtest(series, SERIES_KEYS, forecasters, horizon)
    )
    best_models = selection.forecast_best_models(
        leaderboard, SERIES_KEYS, forecasters, horizon
    )
    best_models = outputs.report_unconverged(best_models, [*SERIES_KEYS, "model"])
    model_cols = [*SERIES_KEYS, "model", "backtest_rmse"]
    forecasts = forecast_rows(
        best_models.withColumnRenamed("rmse", "backtest_rmse"), model_cols
    )
    forecasts = forecasts.select(*model_cols, "step", month_date(), *_INTERVAL_COLUMNS)
    return outputs.publish("forecasts", forecasts)
