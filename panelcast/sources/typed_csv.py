"""Parse CSV files with a known schema into typed rows, each with a line number and a validation status."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    get,
    lit,
    size,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    DatetimeType,
    FractionalType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from panelcast.functions.columns import with_columns_once
from panelcast.functions.datetimes import parse_time
from panelcast.functions.numbers import is_finite
from panelcast.sources import csv_text
from panelcast.sources.series_files import OK

_METADATA_COLUMNS = ("line_no", "status", "line")


def parse_typed(
    files: DataFrame,
    schema: StructType | str,
    title_lines: int = 0,
    time_formats: Sequence[str] = (),
    optional: Sequence[str] = (),
) -> DataFrame:
    """Return one row per non-empty data line: ``line_no``, the ``schema`` columns, ``status`` and the raw ``line``.

    ``files`` holds whole files or their splits; other columns are passed through. Columns are matched by header name.
    They may be strings, numbers, dates or timestamps; the last two use ISO format, or ``time_formats`` if given.

    ``status`` is the first match among ``bad_header`` (missing column), ``bad_width``, ``bad_time``, ``missing``
    (empty numeric field), ``bad_number`` (including NaN and infinity) and ``ok``. String and ``optional`` columns may
    be empty. Unparseable values are NULL, as are all values of a line with the wrong number of fields.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    file_metadata_cols = csv_text.get_file_metadata_columns(files)
    if not all(
        isinstance(field.dataType, (StringType, NumericType, DatetimeType))
        for field in schema
    ):
        raise ValueError("columns must be texts, numbers, dates or times")
    if conflicting_names := set(schema.names) & {
        *file_metadata_cols,
        *_METADATA_COLUMNS,
    }:
        raise ValueError(
            f"the result has columns of its own called {sorted(conflicting_names)}"
        )

    header_names = transform("header", lambda name: trim(name))
    column_indices = transform(
        lit(schema.names),
        lambda name: (array_position(header_names, name) - 1).cast("int"),
    )
    indexed_files = with_columns_once(
        csv_text.with_header(files, title_lines),
        width=size("header"),
        places=column_indices,
    ).drop("header")
    lines = csv_text.extract_data_lines(indexed_files, title_lines).dropna(
        subset="line"
    )
    has_valid_width = size("fields") == col("width")

    def get_cell_text(index: int) -> Column:
        return when(
            has_valid_width, trim(csv_text.unquote(get("fields", col("places")[index])))
        )

    def cast_cell(field: StructField, cell: Column) -> Column:
        value = (
            parse_time(cell, *time_formats)
            if time_formats and isinstance(field.dataType, DatetimeType)
            else cell
        )
        return when(cell != "", value.try_cast(field.dataType))

    lines = with_columns_once(
        lines,
        texts=struct(
            *(
                get_cell_text(index).alias(name)
                for index, name in enumerate(schema.names)
            )
        ),
    )
    lines = with_columns_once(
        lines,
        values=struct(
            *(
                cast_cell(field, col("texts")[field.name]).alias(field.name)
                for field in schema
            )
        ),
    )

    error_conditions = {
        "bad_header": array_min("places") < 0,
        "bad_width": ~has_valid_width,
    }
    error_conditions |= dict.fromkeys(["bad_time", "missing", "bad_number"], lit(False))
    columns = []
    for field in schema:
        is_empty, value = col("texts")[field.name] == "", col("values")[field.name]
        value = (
            when(is_finite(value), value)
            if isinstance(field.dataType, FractionalType)
            else value
        )
        is_invalid = value.isNull() & ~(is_empty & lit(field.name in optional))
        if isinstance(field.dataType, DatetimeType):
            error_conditions["bad_time"] |= is_invalid
        elif isinstance(field.dataType, NumericType):
            error_conditions["missing"] |= is_invalid & is_empty
            error_conditions["bad_number"] |= is_invalid
        columns.append(value.alias(field.name))
    status = coalesce(
        *(when(condition, name) for name, condition in error_conditions.items()),
        lit(OK),
    )
    return lines.select(
        *file_metadata_cols, "line_no", *columns, status.alias("status"), "line"
    )
