"""Jobs that slice, split, align, fill and rescale series."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, row_number, stddev_pop, when

from panelcast.functions.columns import alias_columns
from panelcast.functions.numbers import finite_or_null, is_finite, min_max_scale
from panelcast.operators import panel
from panelcast.operators.custom import series_apply
from panelcast.operators.long_series import head_and_tail
from panelcast.operators.resample import resample
from panelcast.operators.windows import series_window
from panelcast.plans import inputs
from panelcast.plans.inputs import (
    KEYWORD_KEYS,
    READING_ORDER,
    SERIES_KEYS,
    SITE_KEYS,
    TICKER_KEYS,
    month_date,
)
from panelcast.sources.generators import gaussian_noise
from panelcast.sources.tables import read_table


def quote_time_slice(
    spark: SparkSession,
    data_dir: str,
    start: str = "2017-01-01",
    end: str = "2017-12-31",
) -> DataFrame:
    """Return each ticker's quotes from ``start`` to ``end`` inclusive, numbered in date order."""
    sliced = panel.slice_time(
        inputs.load_quotes(spark, data_dir), "trade_date", start, end
    )
    row_no = (
        row_number()
        .over(series_window(TICKER_KEYS, "trade_date"))
        .cast("long")
        .alias("row_no")
    )
    return sliced.select("ticker", "trade_date", row_no, "close_price", "volume")


def series_head_tail(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first and last ``count`` readings of each site."""
    head_tail = head_and_tail(
        inputs.load_valid_traffic_readings(spark, data_dir),
        SITE_KEYS,
        READING_ORDER,
        count,
    )
    return head_tail.select(
        "site_id", "side", "row_index", "reading_id", "counted_at", "vehicles"
    )


def train_test_split(
    spark: SparkSession, data_dir: str, n_train: int = 84, n_test: int = 15
) -> DataFrame:
    """Label each month as train or test under two splits: the first ``n_train`` and the last ``n_test`` months."""
    return inputs.load_monthly_panel(spark, data_dir).select(
        "series_id",
        month_date(),
        *alias_columns(
            row_index=panel.row_index(SERIES_KEYS).cast("int"),
            observed=col("value"),
            by_leading=panel.split_label(SERIES_KEYS, n_train=n_train),
            by_trailing=panel.split_label(SERIES_KEYS, n_test=n_test),
        ),
    )


def category_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each store's daily furniture and office-supply sales by date, and compute their difference."""
    lines = read_table(spark, data_dir, "store_orders").where(is_finite("amount"))
    categories = {"furniture": "Furniture", "office_supplies": "Office Supplies"}
    aligned = panel.align(
        lines, ["store_id", "order_date"], "category", "amount", categories
    )
    return aligned.withColumn("difference", col("furniture") - col("office_supplies"))


def quote_daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample quotes to calendar days, forward-filling prices and setting volume to zero on non-trading days."""
    price = finite_or_null("close_price")
    # Rows for the same ticker and day are duplicates, so any aggregate that picks one value deduplicates them.
    aggs = {
        "traded": lit(True),
        "close_price": F.max(price),
        "price_date": F.max(when(price.isNotNull(), col("trade_date"))),
        "volume": F.max("volume"),
    }
    return resample(
        read_table(spark, data_dir, "daily_quotes"),
        TICKER_KEYS,
        "trade_date",
        "D",
        aggs,
        fill={"traded": False, "volume": 0},
        carry=["close_price", "price_date"],
        label="calendar_date",
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale prices to 0..1 within each ticker and to 0..100 across all tickers."""
    price = finite_or_null("close_price")
    window = Window.partitionBy(*TICKER_KEYS)
    # Duplicates do not affect the min or max, so a single-column scan of the raw table is enough.
    global_bounds = (
        read_table(spark, data_dir, "daily_quotes")
        .agg(array(F.min(price), F.max(price)))
        .scalar()
    )
    return inputs.load_quotes(spark, data_dir).select(
        "ticker",
        "trade_date",
        min_max_scale(
            price, F.min(price).over(window), F.max(price).over(window)
        ).alias("scaled_in_series"),
        (100 * min_max_scale(price, global_bounds[0], global_bounds[1])).alias(
            "scaled_overall"
        ),
    )


def random_panel(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each monthly series with Gaussian white noise of the same mean and standard deviation.

    Running a test or a score on the noise estimates its false positive rate.
    """
    window = Window.partitionBy(*SERIES_KEYS)
    mean = avg("value").over(window)
    std = stddev_pop("value").over(window)
    noise = gaussian_noise(*SERIES_KEYS, "period", mean=mean, std=std, seed=seed)
    columns = alias_columns(observed=col("value"), noise=noise)
    return inputs.load_monthly_panel(spark, data_dir).select(
        "series_id", month_date(), *columns
    )


def _add_week_numbers(weeks: pd.DataFrame) -> pd.DataFrame:
    years = pd.DatetimeIndex(weeks["week_date"]).year
    return weeks.assign(
        year_no=years, week_in_year=weeks.index - years.searchsorted(years) + 1
    )


def series_custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each keyword's weeks within their year with a custom pandas transform."""
    weekly_interest = inputs.average_interest(
        read_table(spark, data_dir, "search_interest")
    )
    schema = (
        "keyword string, week_date date, interest double, year_no int, week_in_year int"
    )
    return series_apply(
        weekly_interest, KEYWORD_KEYS, "week_date", _add_week_numbers, schema
    )
