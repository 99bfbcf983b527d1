"""Cleaned views of the input tables, shared across jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnotnull

from panelcast.functions.frequencies import DAY, MONTH
from panelcast.functions.numbers import finite_or_null, is_finite
from panelcast.operators.packed import screen, to_series
from panelcast.operators.panel import slice_time
from panelcast.operators.resample import to_panel
from panelcast.sources.exports import DEFAULT_GRAINS, extract_export_cells
from panelcast.sources.tables import read_table

# The key columns of each kind of series.
SERIES_KEYS = ("series_id",)
SITE_KEYS = ("site_id",)
TICKER_KEYS = ("ticker",)
STORE_KEYS = ("store_id",)
DISTRICT_KEYS = ("district_id",)
KEYWORD_KEYS = ("keyword",)
EXPORT_COLUMN_KEYS = ("export_id", "column_no", "keyword")

READING_ORDER = ("counted_at", "reading_id")

# The first and last year of the search-interest study, and the countries whose holidays it lists.
STUDY_YEARS = (2020, 2023)
STUDY_COUNTRIES = ("US", "GB", "IN")


def load_traffic_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load traffic readings, including redelivered duplicates, with non-finite counts replaced by NULL."""
    df = read_table(spark, data_dir, "traffic_counts")
    return df.select(
        "reading_id",
        "site_id",
        "counted_at",
        finite_or_null("vehicles").alias("vehicles"),
    )


def load_deduplicated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load traffic readings with duplicates removed."""
    return load_traffic_deliveries(spark, data_dir).distinct()


def load_valid_traffic_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load traffic readings that have a timestamp and a finite count, including redelivered duplicates."""
    return read_table(spark, data_dir, "traffic_counts").filter(
        isnotnull("counted_at") & is_finite("vehicles")
    )


def load_valid_traffic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load deduplicated traffic readings that have a timestamp and a finite count."""
    return load_valid_traffic_deliveries(spark, data_dir).drop("received_at").distinct()


def load_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per ticker and trading day, with non-finite prices replaced by NULL."""
    return (
        read_table(spark, data_dir, "daily_quotes")
        .withColumn("close_price", finite_or_null("close_price"))
        .distinct()
    )


def load_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the monthly indicators as a panel, averaging each month's observations and forward-filling gaps."""
    return to_panel(
        read_table(spark, data_dir, "monthly_series"),
        SERIES_KEYS,
        "month_date",
        "amount",
        MONTH,
    )


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the values of :func:`load_monthly_panel` as packed series. Series with no values have ``n = 0``."""
    return to_series(
        read_table(spark, data_dir, "monthly_series"),
        SERIES_KEYS,
        "month_date",
        "amount",
        MONTH,
    )


def month_date() -> Column:
    """Return the first day of each row's monthly ``period``."""
    return MONTH.label("period").alias("month_date")


def at_least(series: DataFrame, min_periods: int) -> DataFrame:
    """Set ``skip_reason`` on packed series that are empty or shorter than ``min_periods``."""
    return screen(series, no_values=col("n") == 0, too_short=col("n") < min_periods)


def load_birth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each district's daily births as a packed series, forward-filling missing days."""
    return to_series(
        read_table(spark, data_dir, "daily_births"),
        DISTRICT_KEYS,
        "birth_date",
        "births",
        DAY,
    )


def load_order_lines(spark: SparkSession, data_dir: str, *categories: str) -> DataFrame:
    """Load the order lines whose category exactly matches one of ``categories``."""
    return read_table(spark, data_dir, "store_orders").filter(
        col("category").isin(*categories)
    )


def load_download_cells(
    spark: SparkSession, data_dir: str, grains: tuple[str, ...] = DEFAULT_GRAINS
) -> DataFrame:
    """Load the valid cells of the archived exports whose date column is one of ``grains``."""
    return extract_export_cells(
        read_table(spark, data_dir, "interest_exports").select("export_id", "csv_text"),
        grains,
    )


def filter_years(
    df: DataFrame, date: str, years: tuple[int, int] = STUDY_YEARS
) -> DataFrame:
    """Filter to rows whose ``date`` falls within the inclusive range ``years``."""
    return slice_time(df, date, *map(str, years))


def load_study_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load search interest for the study years."""
    return filter_years(read_table(spark, data_dir, "search_interest"), "week_date")


def average_interest(interest: DataFrame) -> DataFrame:
    """Average non-null interest per keyword and week, since a week may have been fetched more than once."""
    non_null = interest.dropna(subset="interest")
    return non_null.groupBy("keyword", "week_date").agg(
        avg("interest").alias("interest")
    )
