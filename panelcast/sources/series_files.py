"""Parse time series CSV files from any publisher: a header, then rows with a timestamp and numeric values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode, regexp_replace, size, trim, when
from pyspark.sql.types import StringType, StructField, StructType

from panelcast.functions.columns import with_columns_once
from panelcast.functions.datetimes import parse_time
from panelcast.functions.numbers import finite_or_null
from panelcast.sources import csv_text

# Date and timestamp formats used by publishers.
TIME_FORMATS = ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%-m/%-d/%Y", "%Y--%-d-%-m", "%Y-%m")

# Some monthly files number their years from 0001. These are parsed as 1901 and so on.
_RELATIVE_YEAR_PATTERN = r"\A000([1-9]-[0-9]{2})\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"

OK = "ok"


def _with_full_year(time_text: Column) -> Column:
    return regexp_replace(time_text, _RELATIVE_YEAR_PATTERN, "190$1")


def parse_series_files(
    files: DataFrame, layouts: Sequence[str] = TIME_FORMATS, title_lines: int = 0
) -> DataFrame:
    """Parse files into one typed row per data line and value column, each with a ``status``.

    ``files`` holds whole files or their splits in ``csv_text``; other columns are passed through. The first
    column of a file is the timestamp, regardless of its name. ``status`` is the first of ``bad_width``,
    ``bad_time``, ``missing`` and ``bad_number`` that applies, otherwise ``ok``; ``line`` is the raw line.
    """
    metadata_cols = csv_text.get_file_metadata_columns(files)
    lines = csv_text.extract_data_lines(
        csv_text.with_header(files, title_lines), title_lines
    )
    time_text = _with_full_year(trim(csv_text.unquote(get("fields", 0))))
    lines = with_columns_once(lines.dropna(subset="line"), time_text=time_text)
    has_valid_width = size("fields") == size("header")
    lines = lines.withColumn(
        "observed_at", when(has_valid_width, parse_time("time_text", *layouts))
    )

    column_names = F.slice("header", 2, size("header"))
    cells = lines.select("*", posexplode(column_names).alias("offset", "column_name"))
    cells = cells.withColumn(
        "cell", trim(csv_text.unquote(get("fields", col("offset") + 1)))
    )
    status = (
        when(~has_valid_width, "bad_width")
        .when(col("observed_at").isNull(), "bad_time")
        .when(col("cell") == "", "missing")
        .when(~col("cell").rlike(_NUMBER_PATTERN), "bad_number")
        .otherwise(OK)
    )
    return cells.withColumn("status", status).select(
        *metadata_cols,
        "line_no",
        (col("offset") + 2).alias("column_no"),
        trim("column_name").alias("column_name"),
        "observed_at",
        when(col("status") == OK, col("cell").try_cast("double")).alias("reading"),
        "status",
        "line",
    )


def read_series_csv(
    spark: SparkSession,
    path: str,
    time_col: str,
    value_cols: Sequence[str],
    layouts: Sequence[str] = TIME_FORMATS,
) -> DataFrame:
    """Read files with a header and a shared schema: a time column and numeric columns, using the given names.

    Unlike :func:`parse_series_files`, this uses Spark's CSV reader and has no line numbers. Invalid cells are NULL.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (time_col, *value_cols)]
    )
    raw_df = spark.read.csv(path, schema, header=True, escape='"')
    numeric_cols = (
        finite_or_null(col(name).try_cast("double")).alias(name) for name in value_cols
    )
    return raw_df.select(
        parse_time(_with_full_year(trim(time_col)), *layouts).alias(time_col),
        *numeric_cols,
    )


def get_accepted_cells(parsed_df: DataFrame) -> DataFrame:
    """Return the typed panel of cells with a valid timestamp and numeric value."""
    return parsed_df.filter(col("status") == OK).drop("status", "line")


def get_rejected_cells(parsed_df: DataFrame) -> DataFrame:
    """Return the cells that failed validation, with their status and raw line."""
    return parsed_df.filter(col("status") != OK).drop("reading")
