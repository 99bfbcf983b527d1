"""Parse search-interest exports: wide CSV files with two title lines and one column per keyword."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnull,
    posexplode_outer,
    regexp_replace,
    size,
    transform,
    when,
)

from panelcast.functions.columns import with_columns_once
from panelcast.functions.datetimes import parse_time
from panelcast.sources import csv_text
from panelcast.sources.folders import TEXT

TITLE_LINES = 2

# Supported date column names, mapped to their date formats.
DATE_FORMATS = {"Day": "%Y-%m-%d", "Week": "%Y-%m-%d", "Month": "%Y-%m"}
DEFAULT_GRAINS = ("Week", "Month")

# A header cell may end with the search area, as in "kite: (All areas)".
_AREA_SUFFIX_PATTERN = r": \((?:[^()]++|\([^()]*+\))*+\)\z"
# Interest is an integer from 0 to 100. A value between 0 and 1 is exported as "<1".
_INTEREST_PATTERN = r"\A0*(?:100|[0-9]{1,2})\z"
_BELOW_ONE = "<1"

CELL_COLUMNS = ("line_no", "column_no", "keyword", "grain", "period_date", "interest")


def _file_rejection_reason(grains: tuple[str, ...]) -> Column:
    return (
        when(col("header").isNull(), "no_header")
        .when(~col("grain").isin(*DATE_FORMATS), "bad_header")
        .when(~col("grain").isin(*grains), "other_grain")
        .when(size("header") < 2, "no_keywords")
    )


def _validate_lines(files: DataFrame, grains: tuple[str, ...]) -> DataFrame:
    """Return each data line with its date or rejection reason. Rejected files are not parsed past the header."""
    files = csv_text.with_header(files, TITLE_LINES).withColumn(
        "grain", get("header", 0)
    )
    keywords = transform(
        "header", lambda cell: regexp_replace(cell, _AREA_SUFFIX_PATTERN, "")
    )
    files = with_columns_once(
        files, header=keywords, problem=_file_rejection_reason(grains)
    )
    files = files.filter(isnull("problem") | csv_text.is_first_split(files))
    lines = csv_text.extract_data_lines(
        files.withColumn(TEXT, when(isnull("problem"), col(TEXT))), TITLE_LINES
    )

    date_text = csv_text.unquote(get("fields", 0))
    date_candidates = (
        when(col("grain") == grain, parse_time(date_text, DATE_FORMATS[grain]))
        for grain in grains
    )
    line_rejection_reason = (
        when(isnull("line"), "no_data")
        .when(size("fields") != size("header"), "bad_width")
        .when(isnull("period_date"), "bad_date")
    )
    lines = with_columns_once(
        lines, period_date=coalesce(*date_candidates).cast("date")
    )
    return lines.withColumn("problem", coalesce("problem", line_rejection_reason))


def parse_exports(
    files: DataFrame, grains: tuple[str, ...] = DEFAULT_GRAINS
) -> DataFrame:
    """Parse exports into one row per cell, plus one row per rejected line or file.

    ``files`` holds whole files or their splits in ``csv_text``; other columns are passed through. ``grains``
    lists the accepted date column names. Rejected records have a ``problem`` and their ``raw`` text; separate the
    result with :func:`get_valid_cells` and :func:`get_rejected_records`. Also supports streaming DataFrames.
    """
    unknown_grains = set(grains) - set(DATE_FORMATS)
    if unknown_grains:
        raise ValueError(
            f"unknown date columns {sorted(unknown_grains)}; choose from {sorted(DATE_FORMATS)}"
        )
    metadata_cols = csv_text.get_file_metadata_columns(files)
    is_valid = col("problem").isNull()
    values = when(is_valid, F.slice("fields", 2, size("header")))
    cells = _validate_lines(files, grains).select(
        "*", posexplode_outer(values).alias("offset", "cell")
    )

    cell = csv_text.unquote(col("cell"))
    interest = when(cell.rlike(_INTEREST_PATTERN), cell.try_cast("int")).when(
        cell == _BELOW_ONE, 0
    )
    cells = cells.withColumn("interest", interest).withColumns(
        {
            "column_no": col("offset") + 2,
            "keyword": get("header", col("offset") + 1),
            "problem": coalesce("problem", when(col("interest").isNull(), "bad_cell")),
            "raw": when(isnull("interest"), coalesce("cell", "line")),
        }
    )
    return cells.select(*metadata_cols, *CELL_COLUMNS, "problem", "raw")


def get_valid_cells(parsed_df: DataFrame) -> DataFrame:
    """Return the typed, long-format table with one row per valid cell."""
    return parsed_df.filter(col("interest").isNotNull()).drop("problem", "raw")


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected cells, lines (NULL ``column_no``) and files (NULL ``column_no`` and ``line_no``)."""
    return parsed_df.filter(col("interest").isNull()).drop(
        "keyword", "grain", "period_date", "interest"
    )


def extract_export_cells(
    files: DataFrame, grains: tuple[str, ...] = DEFAULT_GRAINS
) -> DataFrame:
    """Parse exports and return only the valid cells, for jobs without a quarantine table."""
    return get_valid_cells(parse_exports(files, grains))
