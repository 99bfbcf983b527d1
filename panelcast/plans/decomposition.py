"""Jobs for seasonal decomposition and detrending."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log

from panelcast.functions.columns import alias_columns
from panelcast.functions.frequencies import HOUR, QUARTER_END, frequency
from panelcast.functions.numbers import is_zero_range, stabilize_variance
from panelcast.operators import decompose, packed, windows
from panelcast.operators.panel import series_length
from panelcast.operators.resample import to_panel
from panelcast.operators.stationarity import adf_test
from panelcast.plans import inputs
from panelcast.plans.inputs import SERIES_KEYS, SITE_KEYS, month_date
from panelcast.sources.tables import read_table

_COMPONENTS = ("trend", "seasonal", "residual")


def _decompose_monthly(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    components = decompose.classical(
        inputs.load_monthly_panel(spark, data_dir),
        SERIES_KEYS,
        decompose.DEFAULT_SEASON_LENGTHS["MS"],
        model,
    )
    return components.select(
        "series_id", month_date(), col("value").alias("observed"), *_COMPONENTS
    )


def decompose_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each monthly series into additive trend, seasonal and residual components."""
    return _decompose_monthly(spark, data_dir, "additive")


def decompose_multiplicative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each positive monthly series into multiplicative trend, seasonal and residual components."""
    return _decompose_monthly(spark, data_dir, "multiplicative")


def decompose_daily_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose daily births and weekly search interest, using seasonal periods of 7 days and 52 weeks."""

    def decompose_source(
        source: str, table: str, key: str, date_col: str, value: str, freq: str
    ) -> DataFrame:
        panel = to_panel(
            read_table(spark, data_dir, table), [key], date_col, value, freq
        )
        key_cols = alias_columns(source=lit(source), series_key=col(key).cast("string"))
        observation_cols = alias_columns(
            period_date=frequency(freq).label("period"), observed=col("value")
        )
        return decompose.classical(
            panel, [key], decompose.DEFAULT_SEASON_LENGTHS[freq]
        ).select(*key_cols, *observation_cols, *_COMPONENTS)

    births = decompose_source(
        "births", "daily_births", "district_id", "birth_date", "births", "D"
    )
    return births.union(
        decompose_source(
            "interest", "search_interest", "keyword", "week_date", "interest", "W"
        )
    )


def traffic_hourly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each site's hourly mean traffic into additive trend, daily seasonal and residual components."""
    hourly_panel = to_panel(
        inputs.load_valid_traffic_readings(spark, data_dir),
        SITE_KEYS,
        "counted_at",
        "vehicles",
        HOUR,
    )
    components = decompose.classical(
        hourly_panel, SITE_KEYS, decompose.DEFAULT_SEASON_LENGTHS["H"]
    )
    return components.select(
        "site_id",
        *alias_columns(hour_start=HOUR.label("period"), observed=col("value")),
        *_COMPONENTS,
    )


def macro_trend_cycle(
    spark: SparkSession, data_dir: str, smoothing: float = 1600.0
) -> DataFrame:
    """Decompose each economy's real GDP into trend and business cycle with the Hodrick-Prescott filter."""
    macro_quarters = read_table(spark, data_dir, "macro_quarters")
    gdp_series = packed.to_series(
        macro_quarters, ["economy_id"], "quarter_end", "realgdp", QUARTER_END
    )
    array_cols = {"realgdp": "values", "trend": "trend", "cycle": "cycle"}
    components = packed.unpack(
        decompose.hp_filter(gdp_series, smoothing), ["economy_id"], **array_cols
    )
    return components.select(
        "economy_id", QUARTER_END.label("period").alias("quarter_end"), *array_cols
    )


def detrend_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear and quadratic trends to each monthly series and return them with the detrended values."""
    trends = decompose.polynomial_trends(
        inputs.load_monthly_panel(spark, data_dir), SERIES_KEYS, degrees=[1, 2]
    )
    return trends.select("series_id", "degree", month_date(), "trend", "detrended")


def _detrended_columns(value: str) -> dict[str, Column]:
    return {
        "rolling": decompose.detrend_rolling_mean(value, SERIES_KEYS, 12),
        "ewma": decompose.minus_ewma(value, SERIES_KEYS, windows.Ewm.of(halflife=12)),
    }


def stabilize_and_detrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply log and root transforms to each monthly series, and detrend the log values with moving averages."""
    transforms = {
        f"{method}_value": stabilize_variance("value", method)
        for method in ("log", "sqrt", "cbrt")
    }
    detrended_cols = (
        column.alias(f"minus_{name}")
        for name, column in _detrended_columns("log_value").items()
    )
    transformed = inputs.load_monthly_panel(spark, data_dir).withColumns(transforms)
    return transformed.select("series_id", month_date(), *transforms, *detrended_cols)


def trend_removal_report(
    spark: SparkSession, data_dir: str, min_months: int = 36
) -> DataFrame:
    """Test log-transformed series for stationarity under five detrending methods; ``none`` is the raw series."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    ordered_window = windows.series_window(SERIES_KEYS)
    min_value = F.min("value").over(series_window)
    max_value = F.max("value").over(series_window)
    is_eligible = (
        (series_length(SERIES_KEYS) >= min_months)
        & (min_value > 0)
        & ~is_zero_range(min_value, max_value)
    )
    eligible_panel = (
        inputs.load_monthly_panel(spark, data_dir)
        .withColumn("suitable", is_eligible)
        .filter("suitable")
    )
    log_panel = eligible_panel.withColumns({"raw": col("value"), "value": log("value")})
    methods = {
        "none": col("raw"),
        **_detrended_columns("value"),
        "diff1": windows.difference("value", ordered_window, [1]),
        "diff2": windows.difference("value", ordered_window, [1, 1]),
        "decompose": col("residual"),
    }
    detrended = decompose.classical(
        log_panel, SERIES_KEYS, decompose.DEFAULT_SEASON_LENGTHS["MS"]
    ).withColumns(methods)
    results = adf_test(
        packed.pack_columns(detrended, SERIES_KEYS, "method", list(methods))
    ).withColumnRenamed("n", "m")
    return results.select(
        "series_id", "method", "m", "statistic", "p_value", "lags_used", "stationary"
    )
