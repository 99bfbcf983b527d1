"""Lookups in a holiday table with the columns ``country``, ``holiday_date`` and ``holiday_name``."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    date_sub,
    explode,
    extract,
    lit,
    sort_array,
    weekofyear,
    when,
)

from panelcast.functions import arrays

WEEKS_PER_YEAR = 53


def closed_days(
    holidays: DataFrame, countries: Sequence[str], max_days: int = 20_000
) -> frozenset[dt.date]:
    """Collect the distinct holiday dates of ``countries``, for the frequencies ``C``, ``CBM`` and ``CBMS``.

    The dates are embedded in the query plan, so this raises ``ValueError`` if there are more than ``max_days``.
    """
    dates_df = (
        holidays.filter(col("country").isin(*countries))
        .select("holiday_date")
        .dropna()
        .distinct()
    )
    date_rows = dates_df.take(max_days + 1)
    if len(date_rows) > max_days:
        raise ValueError(
            f"the business calendar has more than max_days={max_days} holidays"
        )
    return frozenset(row.holiday_date for row in date_rows)


def holiday_weeks(
    holidays: DataFrame,
    years: DataFrame,
    countries: Sequence[str],
    lookahead: int = 2,
    wrap: bool = False,
) -> DataFrame:
    """Return the sorted holiday names for each ISO ``week_no`` of each ``year_no`` in ``years``.

    ``upcoming`` also includes the next ``lookahead`` weeks, stopping at year end unless ``wrap`` is set.
    A holiday belongs to the calendar year of its date, even when its ISO week belongs to an adjacent year.
    """
    week_offset = explode(arrays.int_range(lookahead, first=0))
    lookahead_df = holidays.filter(col("country").isin(*countries)).withColumn(
        "ahead", week_offset
    )
    year = F.year("holiday_date")
    week = weekofyear("holiday_date") - col("ahead")
    if wrap:
        shifted_date = date_sub("holiday_date", 7 * col("ahead"))
        year = when(week < 1, extract(lit("YEAROFWEEK"), shifted_date)).otherwise(year)
        week = weekofyear(shifted_date)
    lookahead_df = lookahead_df.withColumns({"year_no": year, "week_no": week})
    weeks_df = years.select(
        "year_no", explode(arrays.int_range(WEEKS_PER_YEAR)).alias("week_no")
    )

    def collect_names(max_weeks_ahead: int) -> Column:
        return sort_array(
            collect_set(when(col("ahead") <= max_weeks_ahead, col("holiday_name")))
        )

    by_week = weeks_df.join(lookahead_df, ["year_no", "week_no"], "left").groupBy(
        "year_no", "week_no"
    )
    return by_week.agg(
        collect_names(0).alias("holidays"), collect_names(lookahead).alias("upcoming")
    )


def attach_holidays(
    df: DataFrame,
    week: Column,
    holidays: DataFrame,
    year: int,
    countries: Sequence[str],
    lookahead: int = 2,
    wrap: bool = False,
) -> DataFrame:
    """Add the ``holidays`` that fall in each row's ISO ``week`` of ``year`` or in the next ``lookahead`` weeks."""
    year_df = df.sparkSession.range(year, year + 1, numPartitions=1).toDF("year_no")
    calendar = holiday_weeks(holidays, year_df, countries, lookahead, wrap)
    calendar = calendar.select(
        col("week_no").alias("_week"), col("upcoming").alias("holidays")
    )
    # Safe to broadcast: the calendar has one row per week of a single year.
    return df.join(broadcast(calendar), week == col("_week"), "left").drop("_week")
