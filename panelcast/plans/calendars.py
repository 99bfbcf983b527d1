"""Jobs for calendar dimensions, timestamp arithmetic and holidays."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from panelcast.functions.columns import alias_columns
from panelcast.functions.datetimes import (
    add_duration,
    date_part,
    format_time,
    period_label,
    shift_time,
)
from panelcast.operators import holidays
from panelcast.plans import inputs
from panelcast.sources.generators import build_date_spine
from panelcast.sources.tables import read_table


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly calendar dimension spanning the traffic data, with date parts and chart labels."""
    hour = col("label")
    return build_date_spine(
        read_table(spark, data_dir, "traffic_counts"), "counted_at", "H"
    ).select(
        *alias_columns(
            hour_start=hour,
            calendar_date=period_label(hour, "D"),
            year_start=period_label(hour, "AS"),
            **{
                f"{part}_no": date_part(hour, part)
                for part in ("year", "month", "day", "hour", "weekday")
            },
            iso_week=date_part(hour, "week"),
            weekend=date_part(hour, "weekend"),
            day_label=format_time(hour, "%a-%B-%d"),
            month_label=format_time(hour, "%Y-%-m"),
        )
    )


def timestamp_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift each reading's timestamp by one day, to the next two month ends and by fixed durations."""
    return inputs.load_deduplicated_traffic(spark, data_dir).select(
        "reading_id",
        "vehicles",
        *alias_columns(
            next_day=shift_time("counted_at", 1, "D"),
            month_end_1=shift_time("counted_at", 1, "M"),
            month_end_2=shift_time("counted_at", 2, "M"),
            plus_short=add_duration("counted_at", dt.timedelta(hours=4, minutes=15)),
            plus_long=add_duration("counted_at", "1 days 4 hours 15 min 2 s 8 ms"),
        ),
    )


def holiday_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the holidays in and just after each ISO week, for every study year that has search data."""
    years = (
        inputs.load_study_interest(spark, data_dir)
        .select(year("week_date").alias("year_no"))
        .distinct()
    )
    return holidays.holiday_weeks(
        read_table(spark, data_dir, "holiday_dates"), years, inputs.STUDY_COUNTRIES
    )
