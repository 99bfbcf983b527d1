"""Schemas and readers for the Parquet tables used by the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

MACRO_INDICATORS = (
    "realgdp",
    "realcons",
    "realinv",
    "realgovt",
    "realdpi",
    "cpi",
    "m1",
    "tbilrate",
    "unemp",
    "pop",
    "infl",
    "realint",
)

SCHEMAS = {
    "daily_births": "district_id bigint, birth_date date, births bigint",
    "daily_quotes": "ticker string, trade_date date, close_price double, volume bigint",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
    "holiday_dates": "country string, holiday_date date, holiday_name string",
    "interest_exports": "export_id bigint, file_name string, exported_at timestamp_ntz, csv_text string",
    "macro_quarters": "economy_id bigint, quarter_end date, year_no int, quarter_no int, "
    + ", ".join(f"{name} double" for name in MACRO_INDICATORS),
    "monthly_series": "series_id bigint, measure_name string, month_date date, amount double",
    "orders": "o_orderkey bigint, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string",
    "search_interest": "keyword string, week_date date, interest int, fetched_at timestamp_ntz",
    "series_files": "file_id bigint, file_name string, csv_text string",
    "signal_panels": "panel_id bigint, month_date date, "
    "sig_a bigint, sig_b bigint, sig_c bigint, sig_d bigint",
    "store_orders": "row_id bigint, store_id bigint, order_ref string, order_date date, ship_date date, "
    "ship_mode string, customer_ref string, customer_name string, segment string, country string, "
    "city string, province string, postal_code string, sales_region string, product_ref string, "
    "category string, sub_category string, product_name string, "
    "amount double, quantity int, discount double, profit double",
    "traffic_counts": "reading_id bigint, site_id bigint, counted_at timestamp_ntz, vehicles double, "
    "received_at timestamp_ntz",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that inspect or validate that schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
