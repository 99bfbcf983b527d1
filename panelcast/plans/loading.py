"""Jobs for ingesting source files and tables into typed, validated tables."""

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from panelcast.operators.history import upsert_latest_records, get_latest_records
from panelcast.operators.panel import check_frequency, to_long
from panelcast.plans.outputs import Outputs, extract_file_number
from panelcast.sources import exports, series_files
from panelcast.sources.loading import load_exports, load_series_files
from panelcast.sources.store import KeyedTable
from panelcast.sources.tables import (
    MACRO_INDICATORS,
    read_with_inferred_schema,
    read_table,
)

# Table name -> (key column, time column, value columns).
PANEL_SOURCES = {
    "monthly_series": ("series_id", "month_date", ["amount"]),
    "daily_births": ("district_id", "birth_date", ["births"]),
    "daily_quotes": ("ticker", "trade_date", ["close_price", "volume"]),
    "macro_quarters": ("economy_id", "quarter_end", MACRO_INDICATORS),
}

# Table name -> (key column, date column, declared frequency).
DECLARED_FREQUENCIES = {
    "monthly_series": ("series_id", "month_date", "MS"),
    "search_interest": ("keyword", "week_date", "W"),
    "daily_births": ("district_id", "birth_date", "D"),
}


def _source_and_key_columns(table: str, key: str) -> list[Column]:
    return [
        lit(table).alias("source_table"),
        col(key).cast("string").alias("series_key"),
    ]


def interest_export_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the archived exports to a directory and load them into a long table, quarantining invalid records."""
    outputs = Outputs(spark, "interest_export_load", output_dir)
    exports_dir = outputs.unpack(
        read_table(spark, data_dir, "interest_exports"), "export_id"
    )
    cells, _ = load_exports(spark, exports_dir, outputs.folder, exports.DEFAULT_GRAINS)
    cells = cells.withColumn("line_no", col("line_no").cast("int"))
    return cells.select(extract_file_number("export_id"), *exports.CELL_COLUMNS)


def series_file_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the publishers' files to a directory, load them and return every cell with its status."""
    outputs = Outputs(spark, "series_file_load", output_dir)
    files_dir = outputs.unpack(read_table(spark, data_dir, "series_files"), "file_id")
    panel, quarantine = load_series_files(spark, files_dir, outputs.folder)
    cells = panel.withColumn("status", lit(series_files.OK)).unionByName(
        quarantine, allowMissingColumns=True
    )
    position_cols = [
        extract_file_number("file_id"),
        col("line_no").cast("int"),
        "column_no",
        "column_name",
    ]
    return cells.select(*position_cols, "observed_at", "reading", "status")


def interest_history_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the search-interest history, upsert the weekly exports into it and report each row's outcome.

    The latest record is kept for each keyword and week, with ties broken by the larger value.
    """
    keys = ["keyword", "week_date"]
    order_cols = ["as_of", "interest"]
    table = KeyedTable(
        spark,
        Outputs(spark, "interest_history_upsert", output_dir).path("history"),
        keys,
    )
    history = read_table(spark, data_dir, "search_interest").dropna(subset="interest")
    history = history.withColumnRenamed("fetched_at", "as_of")
    upsert_latest_records(table, history, order_cols)

    updates = exports.extract_export_cells(
        read_table(spark, data_dir, "interest_exports"), grains=("Week",)
    )
    upsert_latest_records(
        table,
        updates.withColumnsRenamed(
            {"period_date": "week_date", "exported_at": "as_of"}
        ),
        order_cols,
    )

    previous_values = get_latest_records(history, keys, order_cols).select(
        *keys, col("interest").alias("before")
    )
    outcome = when(isnull("before"), "inserted").when(
        col("before") != col("interest"), "updated"
    )
    merged = table.current().join(previous_values, keys, "left")
    return merged.select(
        *keys, "interest", "as_of", outcome.otherwise("kept").alias("outcome")
    )


def panel_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the monthly, daily and wide quarterly sources into one long table of finite readings and publish it."""

    def load_readings(
        table: str, key: str, time_col: str, value_cols: list[str]
    ) -> DataFrame:
        long_df = to_long(
            read_with_inferred_schema(spark, data_dir, table),
            [key],
            time_col,
            value_cols,
        )
        renames = {
            "measure": "measure_name",
            time_col: "observed_at",
            "value": "reading",
        }
        return long_df.select(
            *_source_and_key_columns(table, key), *renames
        ).withColumnsRenamed(renames)

    panel = functools.reduce(
        DataFrame.union,
        (load_readings(name, *spec) for name, spec in PANEL_SOURCES.items()),
    )
    return Outputs(spark, "panel_build", output_dir).publish("panel", panel)


def frequency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every monthly, weekly and daily series against its declared frequency."""

    def check_table(table: str, key: str, date_col: str, freq: str) -> DataFrame:
        results = check_frequency(
            read_table(spark, data_dir, table), [key], date_col, freq
        )
        return results.select(
            *_source_and_key_columns(table, key), *results.columns[1:]
        )

    return functools.reduce(
        DataFrame.union,
        (check_table(name, *spec) for name, spec in DECLARED_FREQUENCIES.items()),
    )
