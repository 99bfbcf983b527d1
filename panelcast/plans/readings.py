"""Jobs that process each site's full series of readings, at any length, treating each reading as one time step."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, isnotnull, isnull, lit, when, year

from panelcast.functions.columns import alias_columns
from panelcast.functions.frequencies import frequency
from panelcast.models.autoregression import normalise_lags
from panelcast.models.forecast import forecast_linear
from panelcast.operators import packed
from panelcast.operators.autocorrelation import flat_band
from panelcast.operators.resample import aggregate_periods
from panelcast.operators.trend import smoothing_for
from panelcast.plans import inputs
from panelcast.plans.inputs import READING_ORDER, SITE_KEYS
from panelcast.plans.outputs import Outputs
from panelcast.segmented import backtest, custom, decompose, holt_fit, smoothing, trend
from panelcast.segmented.autocorrelation import correlogram
from panelcast.segmented.regression import LagFactors
from panelcast.segmented.series import LongSeries
from panelcast.segmented.stationarity import kpss_tests
from panelcast.workspace import checkpoint


def _build_reading_series(deliveries: DataFrame, *columns: str) -> LongSeries:
    return LongSeries.of(
        deliveries, SITE_KEYS, READING_ORDER, columns, drop_copies=True
    )


def long_series_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lags: Sequence[int] = (1, 2),
    n_train: int = 90,
    horizon: int = 12,
    min_readings: int = 8,
    max_test_lag: int | None = None,
) -> DataFrame:
    """Run an ADF unit root test on each site's readings, then fit, backtest and forecast an autoregression.

    ``coefs`` holds the intercept and the coefficients of ``lags``. The walk-forward backtest predicts every reading
    after the first ``n_train`` from a fit to all earlier ones. Fitted models are written to ``models``, and ``skipped``
    records why a site has no test result or no model. The ADF test tries more lags for longer series, at a per-reading
    cost quadratic in the lag count; set ``max_test_lag`` to use a fixed maximum instead.
    """
    outputs, lags = Outputs(
        spark, "long_series_forecast_run", output_dir
    ), normalise_lags(lags)
    series = _build_reading_series(
        inputs.load_valid_traffic_deliveries(spark, data_dir).drop("received_at"),
        "vehicles",
    )
    factors = LagFactors.of(
        series,
        ["vehicles"],
        max([*lags, (max_test_lag or 0) + 1]),
        for_adf=max_test_lag is None,
    )
    models = (
        factors.fit("vehicles", lags)
        .where(col("n") >= min_readings)
        .dropna(subset="sigma2")
    )
    coefs = array("constant", *(get("lag_weights", lag - 1) for lag in lags)).alias(
        "coefs"
    )
    forecasts = forecast_linear(outputs.publish("models", models), horizon).select(
        *SITE_KEYS, coefs, "sigma2", "forecasts"
    )
    errors = backtest.backtest_errors(
        backtest.walk_forward(series, "vehicles", lags, n_train), SITE_KEYS, "vehicles"
    )

    adf_results = factors.adf_test("vehicles", max_lag=max_test_lag)
    adf_results = adf_results.select(
        *SITE_KEYS, "n", "statistic", "p_value", "lags_used", "stationary"
    )
    report = outputs.publish(
        "report",
        adf_results.join(forecasts, "site_id", "left").join(
            errors.drop("mae"), "site_id"
        ),
    )

    def get_skipped_sites(component: str, column: str, min_length: int) -> DataFrame:
        screened = packed.screen(
            report, too_short=col("n") < min_length, degenerate=isnull(column)
        )
        return packed.skipped(screened, SITE_KEYS).withColumn("lacks", lit(component))

    outputs.table("skipped").replace(
        get_skipped_sites("test", "statistic", 4).union(
            get_skipped_sites("model", "coefs", min_readings)
        )
    )
    return report


def long_series_lag_selection(
    spark: SparkSession, data_dir: str, max_lag: int = 24
) -> DataFrame:
    """Run best-subset selection over lags up to ``max_lag`` on each site's full series.

    Sites with fewer than ``3 * max_lag`` readings are excluded. ``lags`` is NULL if the lagged values are collinear.
    """
    series = _build_reading_series(
        inputs.load_valid_traffic_deliveries(spark, data_dir).drop("received_at"),
        "vehicles",
    )
    return LagFactors.of(
        series.at_least(3 * max_lag), ["vehicles"], max_lag
    ).select_lags("vehicles", max_lag)


def long_series_pacf(
    spark: SparkSession, data_dir: str, max_lag: int = 24
) -> DataFrame:
    """Compute the partial autocorrelation of each site's full series up to ``max_lag``.

    ``significant`` lags lie outside the 95% ``band``. Sites with fewer than ``3 * max_lag`` readings are excluded.
    """
    series = _build_reading_series(
        inputs.load_valid_traffic_deliveries(spark, data_dir).drop("received_at"),
        "vehicles",
    )
    pacf = LagFactors.of(series.at_least(3 * max_lag), ["vehicles"], max_lag).pacf(
        "vehicles", max_lag
    )
    return pacf.withColumn("band", flat_band(0.95)).withColumn(
        "significant", F.abs("pacf") > col("band")
    )


def long_series_differencing(
    spark: SparkSession, data_dir: str, max_d: int = 2
) -> DataFrame:
    """Run the KPSS test per site at each differencing order up to ``max_d``, and flag the lowest order that passes."""
    series = _build_reading_series(
        inputs.load_valid_traffic_deliveries(spark, data_dir).drop("received_at"),
        "vehicles",
    )
    return kpss_tests(series, "vehicles", max_d)


def long_series_causality(
    spark: SparkSession, data_dir: str, max_lag: int = 3
) -> DataFrame:
    """Test whether each site's traffic Granger-causes the delivery delay of its readings."""
    microseconds = frequency("U")
    delay = (
        microseconds.period("received_at") - microseconds.period("counted_at")
    ) / 1e6
    deliveries = (
        inputs.load_valid_traffic_deliveries(spark, data_dir)
        .withColumn("delay", delay)
        .drop("received_at")
    )
    factors = LagFactors.of(
        _build_reading_series(deliveries, "delay", "vehicles"),
        ["delay", "vehicles"],
        max_lag,
    )
    results = factors.granger("delay", "vehicles", max_lag)
    return results.select(
        "site_id",
        "lag_no",
        "nobs",
        "f_stat",
        "f_p",
        "chi2_stat",
        "chi2_p",
        "lr_stat",
        "lr_p",
    )


def long_series_trend(
    spark: SparkSession, data_dir: str, alpha: float = 0.7, beta: float = 0.1
) -> DataFrame:
    """Estimate each site's trend at every reading with the two-sided Hodrick-Prescott and one-sided Holt filters.

    Sites with fewer than three readings get NULLs.
    """
    series = _build_reading_series(
        inputs.load_valid_traffic_deliveries(spark, data_dir).drop("received_at"),
        *READING_ORDER,
        "vehicles",
    )
    filtered = trend.hp_filter(
        series.segments(trend.LOOKBACK), "vehicles", smoothing_for
    )
    readings = smoothing.holt(filtered, "vehicles", alpha, beta).to_rows()
    holt_columns = (
        when(isnotnull("trend"), col(name)).alias(f"holt_{name}")
        for name in ("fitted", "level", "slope")
    )
    return readings.select(
        "reading_id", "site_id", "counted_at", "trend", "cycle", *holt_columns
    )


def long_series_holt_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    horizon: int = 12,
    passes: int = 4,
) -> DataFrame:
    """Fit Holt's smoothing parameters and initial state to each site's full series, and forecast with intervals.

    Fitted models are written to ``models``. Sites with fewer than five readings are excluded.
    """
    outputs = Outputs(spark, "long_series_holt_forecast", output_dir)
    series = _build_reading_series(
        inputs.load_valid_traffic_deliveries(spark, data_dir).drop("received_at"),
        "vehicles",
    )
    models = outputs.publish("models", holt_fit.fit(series, "vehicles", passes=passes))
    return holt_fit.forecast(models, SITE_KEYS, horizon).drop("period")


def _load_network_totals(spark: SparkSession, data_dir: str, freq: str) -> LongSeries:
    readings = inputs.load_valid_traffic_readings(spark, data_dir)
    totals = aggregate_periods(
        readings, [], "counted_at", freq, {"value": F.sum("vehicles")}
    )
    return LongSeries.of_periods(totals, [], fill=0.0)


def network_expected_traffic(
    spark: SparkSession,
    data_dir: str,
    freq: str = "15T",
    season: int = 96,
    stiffness: float = 1e9,
) -> DataFrame:
    """Compare network-wide traffic per 15-minute period with its trend and expected value.

    ``expected`` is the one-step forecast of additive Holt-Winters smoothing with daily seasonality, so a large
    ``surprise`` (forecast error) indicates an outage or a surge. ``stiffness`` is the Hodrick-Prescott smoothing
    parameter; the default is large enough to keep daily and weekly cycles out of ``trend``.
    """
    segments = _load_network_totals(spark, data_dir, freq).segments(
        trend.LOOKBACK, min_size=2 * season
    )
    smoothed = smoothing.holt(
        trend.hp_filter(segments, "value", stiffness), "value", 0.02, 0.001, 0.1, season
    )
    actual, expected = col("value"), col("fitted")
    columns = alias_columns(
        vehicles=actual,
        trend=col("trend"),
        expected=expected,
        surprise=actual - expected,
    )
    return smoothed.to_rows().select(
        frequency(freq).label("period").alias("period_start"), *columns
    )


def network_daily_pattern(
    spark: SparkSession, data_dir: str, freq: str = "5T", season: int = 288
) -> DataFrame:
    """Decompose network-wide traffic per five-minute period into trend, daily seasonal and residual components."""
    components = decompose.classical(
        _load_network_totals(spark, data_dir, freq), "value", season
    )
    columns = alias_columns(
        period_start=frequency(freq).label("period"), vehicles=col("value")
    )
    return components.select(*columns, "trend", "seasonal", "residual")


def network_minute_correlogram(
    spark: SparkSession, data_dir: str, max_lag: int = 7 * 24 * 60
) -> DataFrame:
    """Compute the autocorrelation of network-wide traffic per minute over a week of lags to reveal periodicity."""
    return correlogram(_load_network_totals(spark, data_dir, "T"), "value", max_lag)


def _apply_deadband_filter(
    last_kept: float | None, readings: pd.DataFrame, band: float = 10
) -> tuple[float, pd.DataFrame]:
    """Keep the first reading and every reading that differs from the last kept value by more than ``band``."""
    keep_mask = np.zeros(len(readings), bool)
    for i, count in enumerate(readings["vehicles"].tolist()):
        if last_kept is None or abs(count - last_kept) > band:
            keep_mask[i], last_kept = True, count
    return last_kept, readings[keep_mask]


def _merge_drawdowns(earlier: tuple, later: tuple) -> tuple:
    """Merge the (max, min, max drawdown) summaries of two consecutive segments."""
    return (
        max(earlier[0], later[0]),
        min(earlier[1], later[1]),
        max(earlier[2], later[2], earlier[0] - later[1]),
    )


DEADBAND_FILTER = custom.StatefulTransform(_apply_deadband_filter)
MAX_DRAWDOWN = custom.MergeableAggregate(
    summarise=lambda values: (
        values.max(),
        values.min(),
        (values.cummax() - values).max(),
    ),
    merge=_merge_drawdowns,
    finish=lambda summary: summary[2],
)


def long_series_user_functions(
    spark: SparkSession,
    data_dir: str,
    transform: custom.StatefulTransform | custom.StreamedTransform | None = None,
    schema: str = "counted_at timestamp_ntz, reading_id long, vehicles double",
    aggregate: custom.MergeableAggregate | custom.StreamedAggregate | None = None,
    freq: str = "AS",
    result_type: str = "double",
) -> DataFrame:
    """Apply a user-defined transform to each site's readings, then a user-defined aggregate to each period.

    Defaults to a deadband filter and the yearly maximum drawdown; see :mod:`panelcast.segmented.custom` to replace
    either. The transform's ``schema`` must include the three default columns. For frequencies other than ``AS``, the
    output also has the period's ``label`` after the year column.
    """
    transform = transform or DEADBAND_FILTER
    aggregate = aggregate or MAX_DRAWDOWN
    readings = inputs.load_valid_traffic_readings(spark, data_dir)
    if isinstance(transform, custom.StatefulTransform):
        # Checkpoint: the readings are counted and then sorted, and each step would repeat the deduplication shuffle.
        readings = checkpoint(readings)
    transformed = custom.transform_series(
        readings, SITE_KEYS, READING_ORDER, transform, schema
    )
    # Checkpoint so that sampling for range partitioning does not run the transform a second time.
    aggregated = custom.aggregate_periods(
        checkpoint(transformed),
        SITE_KEYS,
        READING_ORDER,
        "vehicles",
        freq,
        aggregate,
        result_type,
    )
    period_columns = [
        year("label").alias("year_no"),
        *([] if freq == "AS" else ["label"]),
    ]
    return aggregated.select(
        "site_id",
        *period_columns,
        *alias_columns(n_kept=col("n"), largest_fall=col("result")),
    )
