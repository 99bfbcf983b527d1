"""Exploratory data profiling jobs that run before modelling."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    hour,
    inline,
    row_number,
    weekday,
    when,
    year,
)

from panelcast.functions import arrays
from panelcast.functions.columns import alias_columns, named_struct
from panelcast.functions.datetimes import date_part
from panelcast.functions.frequencies import MONTH, WEEK
from panelcast.operators import correlation, packed, profile
from panelcast.operators.neighbours import most_correlated
from panelcast.plans import inputs
from panelcast.plans.inputs import DISTRICT_KEYS, KEYWORD_KEYS, SERIES_KEYS, SITE_KEYS
from panelcast.sources.tables import (
    MACRO_INDICATORS,
    read_with_inferred_schema,
    read_table,
)
from panelcast.workspace import repartition_across_cores


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and the non-null and null counts of each ``store_orders`` column."""
    return profile.column_profile(
        read_with_inferred_schema(spark, data_dir, "store_orders")
    )


def order_value_counts(
    spark: SparkSession, data_dir: str, min_count: int = 1
) -> DataFrame:
    """Compute value counts for the series key columns of ``store_orders`` to reveal misspelt values."""
    columns = ["category", "sub_category", "segment", "sales_region", "ship_mode"]
    return profile.value_counts(
        read_table(spark, data_dir, "store_orders"), columns, min_count
    )


def series_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of traffic per site."""
    return profile.describe(
        inputs.load_deduplicated_traffic(spark, data_dir), SITE_KEYS, "vehicles"
    )


def traffic_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate traffic quartiles per site and hour of day, using fixed memory per group."""
    readings_df = inputs.load_valid_traffic_readings(spark, data_dir).withColumn(
        "hour_no", hour("counted_at")
    )
    return profile.approximate_quantiles(
        readings_df, ["site_id", "hour_no"], "vehicles"
    )


def traffic_calendar_profile(
    spark: SparkSession, data_dir: str, whole_year: int = 2013
) -> DataFrame:
    """Compute mean traffic per site by year, month, day of month, hour, weekday and weekend flag.

    Monthly means use only ``whole_year``, so that year-over-year growth does not bias the comparison.
    """
    date_parts = {
        unit: date_part("counted_at", unit)
        for unit in ("year", "month", "day", "hour", "weekday", "weekend")
    }
    date_parts["month"] = when(date_parts["year"] == whole_year, date_parts["month"])
    profile_df = profile.calendar_profile(
        inputs.load_valid_traffic_readings(spark, data_dir),
        SITE_KEYS,
        "vehicles",
        date_parts,
    )
    return profile_df.withColumnsRenamed({"n": "readings", "mean": "mean_vehicles"})


def time_extent_extrema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's date range, plus its min close, max close and max volume with their dates."""
    price = col("close_price")
    volume = col("volume")
    agg_exprs = alias_columns(
        first_date=F.min("trade_date"),
        last_date=F.max("trade_date"),
        n_days=F.count("*"),
        min_close=F.min(price),
        min_close_date=profile.time_of_lowest(price, "trade_date"),
        max_close=F.max(price),
        max_close_date=profile.time_of_highest(price, "trade_date"),
        max_volume=F.max(volume),
        max_volume_date=profile.time_of_highest(volume, "trade_date"),
    )
    return inputs.load_quotes(spark, data_dir).groupBy("ticker").agg(*agg_exprs)


def seasonal_subseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values for each calendar month and quarter by year, with that period's overall mean."""
    month = MONTH.label("period")
    season_exprs = {grain: date_part(month, grain) for grain in ("month", "quarter")}
    return profile.seasonal_subseries(
        inputs.load_monthly_panel(spark, data_dir),
        SERIES_KEYS,
        year(month),
        season_exprs,
    )


def seasonal_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of each keyword's interest by calendar month and by week index within the year."""
    week_index = row_number().over(
        Window.partitionBy("keyword", year("week_date")).orderBy("week_date")
    )
    weekly_df = repartition_across_cores(
        inputs.average_interest(inputs.load_study_interest(spark, data_dir)),
        *KEYWORD_KEYS,
    )
    weekly_df = weekly_df.withColumns(
        {"month": F.month("week_date"), "week": week_index}
    )
    unpivoted_df = weekly_df.unpivot(
        ["keyword", "interest"], ["month", "week"], "grain", "period_no"
    )
    return profile.box_stats(
        unpivoted_df, ["keyword", "grain", "period_no"], "interest"
    )


def lag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair daily births and their first differences with the previous row's values for a lag plot."""
    births_df = read_table(spark, data_dir, "daily_births").distinct()
    pairs_df = correlation.lag_pairs(births_df, DISTRICT_KEYS, "birth_date", "births")
    return pairs_df.select(
        "district_id", "basis", "birth_date", "previous_value", "this_value"
    )


def macro_corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between each economy's indicators, on levels and first differences."""
    quarterly_df = read_table(spark, data_dir, "macro_quarters")
    corr_df = correlation.correlate_columns(
        quarterly_df, ["economy_id"], "quarter_end", sorted(MACRO_INDICATORS)
    )
    indicator_cols = {"indicator_a": col("a"), "indicator_b": col("b")}
    basis_structs = array(
        named_struct(
            basis="level",
            **indicator_cols,
            n_pairs=col("n_levels"),
            correlation=col("corr_levels"),
        ),
        named_struct(
            basis="diff",
            **indicator_cols,
            n_pairs=col("n_diffs"),
            correlation=col("corr_diffs"),
        ),
    )
    return corr_df.select("economy_id", inline(basis_structs))


def keyword_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise keyword correlations within each export, before and after differencing to remove trend."""
    cells_df = inputs.load_download_cells(spark, data_dir)
    corr_df = correlation.correlate_cells(
        cells_df, ["export_id"], "period_date", ["column_no", "keyword"], "interest"
    )
    a, b = col("a"), col("b")
    return corr_df.where(col("n_levels") > 0).select(
        "export_id",
        *alias_columns(
            column_a=a["column_no"],
            column_b=b["column_no"],
            keyword_a=a["keyword"],
            keyword_b=b["keyword"],
        ),
        "n_levels",
        "corr_levels",
        "n_diffs",
        "corr_diffs",
    )


def similar_keywords_approx(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each keyword's approximate nearest neighbours by correlation of weekly differences.

    Only keywords with a value for every week of the study period are included.
    """
    start_year, end_year = inputs.STUDY_YEARS
    sundays_df = inputs.load_study_interest(spark, data_dir).where(
        weekday("week_date") == 6
    )
    series_df = packed.to_series(
        sundays_df, KEYWORD_KEYS, "week_date", "interest", WEEK
    )
    complete_df = series_df.where(
        col("n_valued")
        == len(pd.date_range(f"{start_year}-01-01", f"{end_year}-12-31", freq="W"))
    )
    return most_correlated(
        packed.replace_values(complete_df, arrays.difference("values")),
        "keyword",
        count,
    )
