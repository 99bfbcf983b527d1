"""Jobs that resample raw rows to clock, calendar and business periods."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    isnotnull,
    min_by,
    stddev_samp,
    to_date,
    try_divide,
)

from panelcast.functions.columns import alias_columns
from panelcast.functions.frequencies import Frequency, frequency
from panelcast.functions.numbers import finite_or_null, is_finite
from panelcast.operators import windows
from panelcast.operators.custom import resample_apply
from panelcast.operators.holidays import closed_days
from panelcast.operators.resample import resample, resample_many
from panelcast.plans import inputs
from panelcast.plans.inputs import SITE_KEYS, STORE_KEYS, TICKER_KEYS
from panelcast.sources.tables import read_table


def _build_us_holiday_frequencies(
    spark: SparkSession, data_dir: str, aliases: Sequence[str]
) -> dict[str, Frequency]:
    holidays = closed_days(read_table(spark, data_dir, "holiday_dates"), ["US"])
    return {alias: frequency(alias, holidays) for alias in aliases}


def monthly_revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per order priority, with its 12-month rolling mean and year-over-year change."""
    orders = read_table(spark, data_dir, "orders").withColumnRenamed(
        "o_orderpriority", "priority"
    )
    orders = orders.where(isnotnull("priority") & is_finite("o_totalprice"))
    aggs = {"revenue": F.sum("o_totalprice")}
    monthly_revenue = resample(
        orders,
        ["priority"],
        "o_orderdate",
        "MS",
        aggs,
        fill={"revenue": 0},
        label="month_date",
    )
    window = windows.series_window(["priority"], "month_date")
    return monthly_revenue.withColumns(
        {
            "mean_12": windows.rolling_mean("revenue", window, 12),
            "yoy_change": windows.difference("revenue", window, [12]),
        }
    )


def event_two_minute_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular events to a regular two-minute series per event type."""
    events = read_table(spark, data_dir, "events").where(
        isnotnull("event_type") & is_finite("value")
    )
    aggs = {
        "n_events": count("*"),
        "value_sum": F.sum("value"),
        "value_mean": avg("value"),
        "value_min": F.min("value"),
        "value_max": F.max("value"),
        "value_std": stddev_samp("value"),
    }
    fill_values = {"n_events": 0, "value_sum": 0}
    return resample(
        events, ["event_type"], "ts", "2T", aggs, fill=fill_values, label="bin_start"
    )


def traffic_multi_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly, daily, weekly and monthly mean traffic per site, filling empty periods with zero."""
    partial_aggs = {"n": count("*"), "total": F.sum("vehicles")}
    aggs = {"readings": F.sum("n"), "mean_vehicles": F.sum("total") / F.sum("n")}
    readings = inputs.load_valid_traffic_readings(spark, data_dir)
    freqs = ["H", "D", "W", "M"]
    return resample_many(
        readings,
        SITE_KEYS,
        "counted_at",
        freqs,
        aggs,
        dict.fromkeys(aggs, 0),
        "bin_label",
        partial_aggs,
    )


def quote_calendar_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily quotes to weeks, months, quarters and years, labelled by period end or start."""
    partial_aggs = {
        "days": count("*"),
        "prices": count("close_price"),
        "price_sum": F.sum("close_price"),
        "price_max": F.max("close_price"),
        "volumes": count("volume"),
        "volume": F.sum("volume"),
    }
    aggs = {
        "trading_days": F.sum("days"),
        "close_mean": try_divide(F.sum("price_sum"), F.sum("prices")),
        "close_max": F.max("price_max"),
        "volume_mean": try_divide(F.sum("volume"), F.sum("volumes")),
        "volume_sum": F.sum("volume"),
    }
    freqs = ["W", "M", "Q", "A", "MS", "QS", "AS"]
    fill_values = {"trading_days": 0, "volume_sum": 0}
    quotes = inputs.load_quotes(spark, data_dir)
    return resample_many(
        quotes,
        TICKER_KEYS,
        "trade_date",
        freqs,
        aggs,
        fill_values,
        "bin_label",
        partial_aggs,
    )


def quote_first_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's first quote of every year."""
    quotes = read_table(spark, data_dir, "daily_quotes").withColumn(
        "close_price", finite_or_null("close_price")
    )
    aggs = {
        name: min_by(name, "trade_date")
        for name in ("trade_date", "close_price", "volume")
    }
    return resample(quotes, TICKER_KEYS, "trade_date", "A", aggs, label="year_end")


def resample_business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample traffic to business days, without (``B``) and with (``C``) the US holiday calendar."""
    daily = inputs.load_valid_traffic_readings(spark, data_dir).groupBy(
        "site_id", to_date("counted_at").alias("day")
    )
    daily = daily.agg(*alias_columns(readings=count("*"), vehicles=F.sum("vehicles")))
    aggs = {
        "readings": F.sum("readings"),
        "vehicles_sum": F.sum("vehicles"),
        "vehicles_mean": F.sum("vehicles") / F.sum("readings"),
    }
    freqs = _build_us_holiday_frequencies(spark, data_dir, ["B", "C"])
    fill_values = {"readings": 0, "vehicles_sum": 0}
    return resample_many(
        daily, SITE_KEYS, "day", freqs, aggs, fill_values, "business_day"
    )


def resample_business_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each store's sales to semi-monthly periods and to business months, quarters and years."""
    lines = read_table(spark, data_dir, "store_orders").where(is_finite("amount"))
    daily = lines.groupBy("store_id", "order_date").agg(
        *alias_columns(lines=count("*"), amount=F.sum("amount"))
    )
    aggs = {"n_lines": F.sum("lines"), "amount_sum": F.sum("amount")}
    aliases = ["BM", "BQ", "BA", "BMS", "BQS", "BAS", "CBM", "CBMS", "SM", "SMS"]
    freqs = _build_us_holiday_frequencies(spark, data_dir, aliases)
    return resample_many(
        daily,
        STORE_KEYS,
        "order_date",
        freqs,
        aggs,
        dict.fromkeys(aggs, 0),
        "anchor_date",
    )


def resample_business_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample traffic to business hours; nights and weekends count toward the preceding business hour."""
    aggs = {"readings": count("*"), "vehicles_mean": avg("vehicles")}
    readings = inputs.load_valid_traffic_readings(spark, data_dir)
    return resample(
        readings,
        SITE_KEYS,
        "counted_at",
        "BH",
        aggs,
        fill={"readings": 0},
        label="hour_start",
    )


def _max_drawdown(prices: pd.Series) -> float:
    prices = prices.to_numpy()
    return float(np.max(np.maximum.accumulate(prices) - prices))


def resample_custom_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's monthly maximum drawdown with a custom pandas aggregate."""
    quotes = inputs.load_quotes(spark, data_dir)
    drawdowns = resample_apply(
        quotes, TICKER_KEYS, "trade_date", "close_price", "M", _max_drawdown, "double"
    )
    return drawdowns.toDF("ticker", "month_end", "n_prices", "largest_fall")
