"""Jobs for statistical tests and autocorrelation diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, hour, isnotnull, lit

from panelcast.functions import arrays
from panelcast.functions.frequencies import HOUR, MONTH, WEEK
from panelcast.models import autoregression
from panelcast.operators import autocorrelation as correlograms
from panelcast.operators import packed, stationarity
from panelcast.operators.causality import granger
from panelcast.operators.decompose import hp_filter
from panelcast.operators.diagnostics import diagnose, normality_plot
from panelcast.operators.resample import aggregate_periods, to_panel
from panelcast.operators.seasonality import WEEKLY_SMOOTHING
from panelcast.operators.uplift import uplift_test
from panelcast.plans import inputs
from panelcast.plans.inputs import DISTRICT_KEYS, KEYWORD_KEYS, SERIES_KEYS, SITE_KEYS
from panelcast.sources.tables import read_table


def _load_non_empty_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.monthly_series(spark, data_dir).filter(col("n") > 0)


def stationarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each monthly series and flag the stationary ones."""
    return stationarity.adf_test(_load_non_empty_series(spark, data_dir)).select(
        "series_id",
        "n",
        "statistic",
        "p_value",
        "lags_used",
        "nobs",
        "crit_1",
        "crit_5",
        "crit_10",
        "stationary",
    )


def kpss_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPSS test for level stationarity on each monthly series."""
    results = stationarity.kpss_test(_load_non_empty_series(spark, data_dir))
    return results.select("series_id", "n", "lags_used", "statistic", "stationary")


def differencing_order(spark: SparkSession, data_dir: str, max_d: int = 2) -> DataFrame:
    """Find the differencing order that makes each monthly series stationary under the Dickey-Fuller test."""
    p_values = (col("p_values")[d].alias(f"p_value_{d}") for d in range(max_d + 1))
    results = stationarity.differencing_order(
        _load_non_empty_series(spark, data_dir), max_d
    )
    return results.select("series_id", "n", *p_values, "d")


def granger_causality(
    spark: SparkSession,
    data_dir: str,
    effect: str = "sig_a",
    cause: str = "sig_d",
    max_lag: int = 3,
) -> DataFrame:
    """Test whether ``cause`` Granger-causes ``effect`` in each panel."""
    complete_rows = read_table(spark, data_dir, "signal_panels").filter(
        isnotnull(effect) & isnotnull(cause)
    )
    aggregations = {"value": avg(effect), "cause": avg(cause)}
    monthly_means = aggregate_periods(
        complete_rows, ["panel_id"], "month_date", MONTH, aggregations
    )
    results = granger(
        packed.pack(monthly_means, ["panel_id"], causes="cause"),
        "values",
        "causes",
        max_lag,
    )
    return results.select(
        "panel_id",
        "lag_no",
        "nobs",
        "df",
        "f_stat",
        "f_p",
        "chi2_stat",
        "chi2_p",
        "lr_stat",
        "lr_p",
    )


def peak_hour_uplift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which hours of the day have a traffic uplift of more than 20% at each site."""
    readings = inputs.load_valid_traffic_readings(spark, data_dir).withColumn(
        "hour_no", hour("counted_at")
    )
    return uplift_test(readings, SITE_KEYS, "hour_no", "vehicles")


def autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 40) -> DataFrame:
    """Compute the autocovariance and ACF of each site's hourly mean traffic, with 95% confidence bands."""
    hourly_panel = to_panel(
        inputs.load_valid_traffic_readings(spark, data_dir),
        SITE_KEYS,
        "counted_at",
        "vehicles",
        HOUR,
    )
    lags = correlograms.explode_lags(
        correlograms.panel_autocorrelation(hourly_panel, SITE_KEYS, max_lag),
        SITE_KEYS,
        first_lag=0,
    )
    return lags.select(
        "site_id", "lag_no", "autocovariance", "acf", "flat_band", "bartlett_band"
    )


def keyword_cycle_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cycle length, in weeks, of each keyword's detrended search interest, if it is periodic."""
    weekly_series = packed.to_series(
        read_table(spark, data_dir, "search_interest"),
        KEYWORD_KEYS,
        "week_date",
        "interest",
        WEEK,
    )
    components = hp_filter(
        weekly_series.filter(~arrays.is_linear("values")), WEEKLY_SMOOTHING
    )
    cycles = packed.replace_values(components, col("cycle"))
    return correlograms.cycle_length(cycles).select(
        "keyword", "n", "cycle_length", "strength"
    )


def _flag_significant_lags(
    lags: DataFrame, key: str, measure: str, band: str
) -> DataFrame:
    is_significant = (F.abs(measure) > col(band)).alias("significant")
    return lags.select(key, "lag_no", measure, col(band).alias("band"), is_significant)


def pacf_yule_walker(
    spark: SparkSession, data_dir: str, max_lag: int = 40
) -> DataFrame:
    """Compute the Yule-Walker PACF of each district's daily births and flag significant lags."""
    lags = correlograms.explode_lags(
        correlograms.correlogram(inputs.load_birth_series(spark, data_dir), max_lag),
        DISTRICT_KEYS,
    )
    return _flag_significant_lags(lags, "district_id", "pacf", "flat_band")


def pacf_regression(spark: SparkSession, data_dir: str, max_lag: int = 4) -> DataFrame:
    """Estimate the PACF of each district's daily births by regression on lagged values."""
    birth_series = inputs.load_birth_series(spark, data_dir).filter(col("n") > 0)
    return correlograms.regression_pacf(birth_series, max_lag).select(
        "district_id", "lag_no", "nobs", "pacf"
    )


def series_diagnostics(
    spark: SparkSession, data_dir: str, min_months: int = 12
) -> DataFrame:
    """Compute ADF, ACF and PACF for each monthly series with no, seasonal, and seasonal plus first differencing."""
    seasonal_diff = arrays.difference("values", 12)
    stages = {
        "level": col("values"),
        "seasonal": seasonal_diff,
        "both": arrays.differences("values", lit([12, 1])),
    }
    variants = packed.explode_variants(
        inputs.monthly_series(spark, data_dir), "stage", stages
    )
    lags = diagnose(
        variants.filter(col("n") >= min_months), ["series_id", "stage"]
    ).withColumnRenamed("n", "m")
    return lags.select(
        "series_id",
        "stage",
        "lag_no",
        "m",
        "acf",
        "pacf",
        "adf_statistic",
        "adf_p_value",
    )


def suggest_orders(
    spark: SparkSession, data_dir: str, min_months: int = 26
) -> DataFrame:
    """Suggest initial seasonal ARIMA orders for each monthly series from its ACF and PACF after differencing."""
    differenced = arrays.differences("values", lit([12, 1]))
    series = packed.replace_values(inputs.monthly_series(spark, data_dir), differenced)
    orders = correlograms.suggest_orders(
        series.filter(col("n") >= min_months), season=12
    )
    return orders.select("series_id", col("n").alias("m"), "p", "q", "sp", "sq")


def _ar2_residuals(
    spark: SparkSession, data_dir: str, min_months: int = 8
) -> DataFrame:
    models = autoregression.fit(
        inputs.monthly_series(spark, data_dir).filter(col("n") >= min_months), 2
    )
    return autoregression.residuals(models.filter(~col("perfect")))


def residual_correlogram(
    spark: SparkSession, data_dir: str, max_lag: int = 30
) -> DataFrame:
    """Compute the ACF of each monthly series' AR(2) residuals and flag significant lags."""
    lags = correlograms.explode_lags(
        correlograms.correlogram(_ar2_residuals(spark, data_dir), max_lag), SERIES_KEYS
    )
    return _flag_significant_lags(lags, "series_id", "acf", "bartlett_band")


def residual_normal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Q-Q points, histogram bins and density for checking the normality of each AR(2) model's residuals."""
    return normality_plot(_ar2_residuals(spark, data_dir), SERIES_KEYS)
