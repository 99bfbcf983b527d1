"""Split whole CSV files, or their input splits, into numbered lines and fields.

Spark's CSV reader requires one schema for all files, cannot skip title lines and does not track line numbers. Here
each file has its own header, and a rejected line must be traceable to its position in the file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    exists,
    get,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
)

from panelcast.functions.columns import ColumnOrName, as_column, with_columns_once
from panelcast.sources.folders import TEXT
from panelcast.sources.splits import SPLIT
from panelcast.workspace import repartition_across_cores

# Whole files read from a table are split into chunks of this many lines, which are parsed in parallel.
LINES_PER_PIECE = 2000

# Matches one field and its trailing comma. A comma inside leading double quotes is part of the field.
_FIELD_PATTERN = r'((?:"(?:[^"]++|"")*+")?[^,]*+),'
_QUOTED_FIELD_PATTERN = r'\A"((?:[^"]++|"")*+)"'


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into fields, preserving their quotes."""
    line = as_column(line)
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    unquoted = replace(
        regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def get_file_metadata_columns(files: DataFrame) -> list[str]:
    """Return the file-level columns, which are passed through to every row parsed from the file."""
    return [name for name in files.columns if name not in (TEXT, SPLIT)]


def is_first_split(files: DataFrame) -> Column:
    """Return whether a row is a whole file or its first split, and should therefore report file-level errors."""
    return ~col(SPLIT)["continued"] if SPLIT in files.columns else lit(True)


def with_header(files: DataFrame, title_lines: int = 0) -> DataFrame:
    """Add a ``header`` column with the fields of the line after the title lines, or NULL if there is none."""
    text = regexp_replace(TEXT, r"\A\uFEFF", "")
    header_line = get(split(text, r"\r?\n", title_lines + 2), title_lines)
    return with_columns_once(
        with_columns_once(files, header=header_line),
        header=transform(split_fields("header"), unquote),
    )


def extract_data_lines(files: DataFrame, title_lines: int = 0) -> DataFrame:
    """Return one row per non-empty line after the header, with its 1-based ``line_no``, ``line`` and ``fields``.

    A file with no data lines yields one row in which all three are NULL, so that callers can report it.
    """
    metadata_cols = get_file_metadata_columns(files)
    first_data_line_no = title_lines + 2
    files = with_columns_once(files, lines=split(TEXT, r"\r?\n"))
    data_lines = F.slice("lines", first_data_line_no, size("lines"))
    files = with_columns_once(
        files, lines=when(exists(data_lines, lambda line: line != ""), data_lines)
    )
    chunks = (
        files.select("*", f"{SPLIT}.lines_before")
        if SPLIT in files.columns
        else _split_into_chunks(files, metadata_cols)
    )
    lines = chunks.select(
        *metadata_cols,
        "lines_before",
        posexplode_outer("lines").alias("offset", "line"),
    )
    line_no = col("lines_before") + col("offset") + first_data_line_no
    lines = lines.filter(~col("line").eqNullSafe("")).select(
        *metadata_cols, line_no.alias("line_no"), "line"
    )
    return with_columns_once(lines, fields=split_fields("line"))


def _split_into_chunks(files: DataFrame, metadata_cols: list[str]) -> DataFrame:
    line_count = size("lines")

    def build_chunk(start: Column) -> Column:
        # Inside a lambda, ``slice`` would copy all lines for every chunk.
        indices = sequence(start, least(start + (LINES_PER_PIECE - 1), line_count))
        return transform(indices, lambda index: element_at("lines", index))

    chunks = when(
        isnotnull("lines"),
        transform(sequence(lit(1), line_count, lit(LINES_PER_PIECE)), build_chunk),
    )
    chunks = repartition_across_cores(
        files.select(*metadata_cols, posexplode_outer(chunks).alias("piece", "lines")),
        *metadata_cols,
        "piece",
    )
    return chunks.withColumn("lines_before", col("piece") * LINES_PER_PIECE)
