"""Jobs that shift, difference and smooth series."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from panelcast.functions.columns import alias_columns
from panelcast.functions.numbers import finite_or_null
from panelcast.models import holt_winters
from panelcast.models.holt_winters import COMPONENTS, Smoother
from panelcast.operators import long_series, windows
from panelcast.operators.packed import unpack
from panelcast.operators.windows import Ewm
from panelcast.plans import inputs
from panelcast.plans.inputs import (
    READING_ORDER,
    SERIES_KEYS,
    SITE_KEYS,
    TICKER_KEYS,
    month_date,
)


def quote_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-row lag and three-row lead of price and volume for each ticker and trading day."""
    window = windows.series_window(TICKER_KEYS, "trade_date")
    shifted = alias_columns(
        close_prev=windows.shift("close_price", window, 1),
        volume_prev=windows.shift("volume", window, 1),
        close_ahead_3=windows.shift("close_price", window, -3),
        volume_ahead_3=windows.shift("volume", window, -3),
    )
    return inputs.load_quotes(spark, data_dir).select("ticker", "trade_date", *shifted)


def quote_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each closing price with its rolling means over 5 and 30 trading days and its expanding mean."""
    window = windows.series_window(TICKER_KEYS, "trade_date")
    means = alias_columns(
        mean_5=windows.rolling_mean("close_price", window, 5),
        mean_30=windows.rolling_mean("close_price", window, 30),
        mean_so_far=windows.expanding_mean("close_price", window),
    )
    return inputs.load_quotes(spark, data_dir).select(
        "ticker", "trade_date", "close_price", *means
    )


def series_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first, second and seasonal differences of each monthly series."""
    window = windows.series_window(SERIES_KEYS)
    lags_by_column = {
        "diff_1": [1],
        "diff_2": [1, 1],
        "diff_12": [12],
        "diff_12_1": [12, 1],
    }
    differences = {
        name: windows.difference("value", window, lags)
        for name, lags in lags_by_column.items()
    }
    columns = alias_columns(observed=col("value"), **differences)
    return inputs.load_monthly_panel(spark, data_dir).select(
        "series_id", month_date(), *columns
    )


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling means and a rolling standard deviation per site, for series of any length."""
    window_sizes = (5, 12, 30)

    def build_rolling_stats(window: WindowSpec) -> dict[str, Column]:
        means = {
            f"mean_{size}": windows.rolling_mean("vehicles", window, size)
            for size in window_sizes
        }
        return {**means, "std_12": windows.rolling_std("vehicles", window, 12)}

    deliveries = inputs.load_traffic_deliveries(spark, data_dir).filter(
        isnotnull("counted_at")
    )
    stats = long_series.rolling(
        deliveries,
        SITE_KEYS,
        READING_ORDER,
        max(window_sizes) - 1,
        build_rolling_stats,
        drop_copies=True,
    )
    return stats.drop("vehicles")


def expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expanding mean of each site's readings, for series of any length."""
    readings = inputs.load_deduplicated_traffic(spark, data_dir).filter(
        isnotnull("counted_at")
    )
    means = long_series.expanding_means(
        readings, SITE_KEYS, READING_ORDER, "vehicles", mean_min_1=1, mean_min_3=3
    )
    return means.drop("vehicles")


def ewma_long_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive and adjusted exponentially weighted means per site, for series of any length."""
    ewm_specs = {
        "ewma_recursive": Ewm.of(span=12, adjust=False),
        "ewma_adjusted": Ewm.of(halflife=6),
    }
    readings = inputs.load_valid_traffic_readings(spark, data_dir)
    return long_series.ewmas(
        readings, SITE_KEYS, READING_ORDER, "vehicles", **ewm_specs
    ).drop("vehicles")


def smoothing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare moving averages, exponentially weighted means and simple exponential smoothing."""
    window = windows.series_window(SERIES_KEYS)
    smoothers = {
        "observed": col("value"),
        "sma_6": windows.rolling_mean("value", window, 6),
        "sma_12": windows.rolling_mean("value", window, 12),
        "ewma_span_12": windows.ewma(
            "value", SERIES_KEYS, Ewm.of(span=12, adjust=False)
        ),
        "ewma_halflife_6": windows.ewma("value", SERIES_KEYS, Ewm.of(halflife=6)),
        "ses_level": windows.ewma("value", SERIES_KEYS, Ewm(0.7, adjust=False)),
    }
    fitted = coalesce(windows.shift("ses_level", window), "value").alias("ses_fitted")
    smoothed = inputs.load_monthly_panel(spark, data_dir).withColumns(smoothers)
    return smoothed.select("series_id", month_date(), *smoothers, fitted)


def _smooth_monthly_series(
    series: DataFrame, model: Smoother, estimate_start: bool = False
) -> DataFrame:
    smoothed = unpack(
        holt_winters.smooth(series, model, estimate_start),
        SERIES_KEYS,
        **{name: name for name in COMPONENTS},
    )
    return smoothed.select("series_id", month_date(), *COMPONENTS)


def _run_holt_trend_variants(
    series: DataFrame, alpha: float, beta: float, estimate_start: bool
) -> DataFrame:
    def smooth_with_trend(trend_form: str) -> DataFrame:
        next_fitted = holt_winters.project_level(
            col("level_value"), col("trend_value"), trend_form
        )
        return _smooth_monthly_series(
            series, Smoother(trend_form, alpha=alpha, beta=beta), estimate_start
        ).select(
            "series_id",
            lit(trend_form).alias("trend_form"),
            "month_date",
            "fitted",
            "level_value",
            "trend_value",
            finite_or_null(next_fitted).alias("next_fitted"),
        )

    return smooth_with_trend("add").union(smooth_with_trend("mul"))


def holt_trend_smoothing(
    spark: SparkSession, data_dir: str, alpha: float = 0.7, beta: float = 0.1
) -> DataFrame:
    """Apply Holt's method to each monthly series with an additive and, for positive series, a multiplicative trend."""
    return _run_holt_trend_variants(
        inputs.monthly_series(spark, data_dir), alpha, beta, estimate_start=False
    )


def holt_fitted_start(
    spark: SparkSession, data_dir: str, alpha: float = 0.7, beta: float = 0.1
) -> DataFrame:
    """Apply Holt's method with the initial level and trend fitted to the full series, not just its first two months."""
    return _run_holt_trend_variants(
        inputs.monthly_series(spark, data_dir), alpha, beta, estimate_start=True
    )


def holt_winters_smoothing(
    spark: SparkSession,
    data_dir: str,
    alpha: float = 0.7,
    beta: float = 0.1,
    gamma: float = 0.7,
) -> DataFrame:
    """Apply Holt-Winters smoothing with multiplicative trend and seasonality to each positive monthly series."""
    return _smooth_monthly_series(
        inputs.monthly_series(spark, data_dir),
        Smoother("mul", "mul", 12, alpha, beta, gamma),
    )
