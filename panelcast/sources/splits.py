"""Read CSV files of any size as input splits: byte ranges that each parse as a small file with the same header.

Spark's built-in readers also split files, but do not support title lines, per-file headers or line numbers.
Here the splits are DataFrame rows, so neither they nor the file names are ever collected in one process. Each record
is a single line, and a line belongs to the split in which it starts.
"""

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, lit, sequence

from panelcast.functions.columns import alias_columns, named_struct
from panelcast.sources.filesystem import FileSystem, resolve_arrow_filesystem
from panelcast.sources.folders import FILE_BYTES, FILE_NAME, TEXT, list_files
from panelcast.workspace import repartition_across_cores, task_count

SPLIT_BYTES = 8 << 20

# Struct column: ``lines_before`` counts the lines between the header and the split, and ``continued`` is true if the
# file has an earlier split.
SPLIT = "split"
PLAN_FIELDS = (
    f"{FILE_NAME} string, start long, length long, lines_before long, continued boolean"
)

_MIN_SPLIT_BYTES = 256 << 10


@dataclass(frozen=True)
class CsvFolder:
    """Reader for the ``*.csv`` files anywhere under ``folder``, each with ``title_lines`` lines before its header."""

    spark: SparkSession
    folder: str
    title_lines: int = 0
    split_bytes: int = SPLIT_BYTES

    def read(self) -> DataFrame:
        """Read all splits of all files, in the format returned by :meth:`read_splits`."""
        return self.read_files(list_files(self.spark, self.folder))

    def read_files(self, files: DataFrame) -> DataFrame:
        """Read all splits of the given files, distributed across tasks."""
        return self.read_splits(repartition_across_cores(self.plan_splits(files)))

    def plan_splits(self, files: DataFrame) -> DataFrame:
        """Return one row per split of the given files, with the schema ``PLAN_FIELDS``.

        Large files are scanned in parallel to count the lines in each split. Small files are not opened.
        """
        size = col(FILE_BYTES)
        length = lit(self.split_bytes).cast("long")
        starts = explode(sequence(lit(0), size - 1, length))
        ranges = repartition_across_cores(
            files.filter(size > length).select(
                FILE_NAME, *alias_columns(start=starts, length=length)
            )
        )

        def count_lines(header: bytes, body: bytes) -> tuple[int, bool]:
            return body.count(b"\n"), bool(body.replace(b"\r\n", b"\n").strip(b"\n"))

        line_counts = self._map_ranges(
            ranges, count_lines, "lines long, filled boolean"
        )
        preceding_window = (
            Window.partitionBy(FILE_NAME)
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        split_metadata = {
            "lines_before": coalesce(F.sum("lines").over(preceding_window), lit(0)),
            "continued": count_if("filled").over(preceding_window) > 0,
            # Drop blank splits, but keep at least one per file so that the file can be reported.
            "needed": col("filled")
            | (col("start") == 0)
            & ~F.max("filled").over(Window.partitionBy(FILE_NAME)),
        }
        whole_file_cols = alias_columns(
            start=lit(0), length=size, lines_before=lit(0), continued=lit(False)
        )
        small_files = files.filter(size <= length).select(FILE_NAME, *whole_file_cols)
        return (
            line_counts.withColumns(split_metadata)
            .filter("needed")
            .select(*small_files.columns)
            .union(small_files)
        )

    def read_splits(self, plan_df: DataFrame) -> DataFrame:
        """Read the splits listed in a batch or streaming DataFrame as ``file_name``, ``split`` and ``csv_text``.

        The text contains the file's title lines and header, followed by the lines of the split.
        """

        def decode(header: bytes, body: bytes) -> tuple[str]:
            return ((header + body).decode(errors="replace"),)

        decoded_df = self._map_ranges(plan_df, decode, f"{TEXT} string")
        split = named_struct(
            lines_before=col("lines_before"), continued=col("continued")
        )
        return decoded_df.select(FILE_NAME, split.alias(SPLIT), TEXT)

    def _map_ranges(
        self,
        ranges: DataFrame,
        map_fn: Callable[[bytes, bytes], tuple],
        fields_ddl: str,
    ) -> DataFrame:
        """Apply ``map_fn`` to each range's file header and lines, adding the results as the ``fields_ddl`` columns."""
        uri = FileSystem(self.spark, self.folder).uri(self.folder)
        title_lines = self.title_lines
        column_names = [
            *ranges.columns,
            *(field.split()[0] for field in fields_ddl.split(",")),
        ]

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, path = resolve_arrow_filesystem(uri)
            for batch in batches:
                results, bytes_read = [], 0
                for end, row in enumerate(batch.to_pylist(), 1):
                    with filesystem.open_input_file(f"{path}/{row[FILE_NAME]}") as file:
                        header, body = _read_range(
                            io.BufferedReader(file),
                            title_lines,
                            row["start"],
                            row["length"],
                        )
                    results.append(map_fn(header, body))
                    bytes_read += len(header) + len(body)
                    if bytes_read >= SPLIT_BYTES or end == len(batch):
                        result_arrays = map(pa.array, zip(*results))
                        yield pa.record_batch(
                            [*batch[end - len(results) : end].columns, *result_arrays],
                            column_names,
                        )
                        results, bytes_read = [], 0

        return ranges.mapInArrow(
            read_ranges, ", ".join([*map(" ".join, ranges.dtypes), fields_ddl])
        )


def read_file(
    spark: SparkSession, path: str, title_lines: int = 0, split_bytes: int | None = None
) -> DataFrame:
    """Read one file as splits. By default, the splits are sized to use the available parallelism."""
    filesystem = FileSystem(spark, path)
    (folder, _, name), size = filesystem.uri(path).rpartition("/"), filesystem.size(
        path
    )
    split_bytes = split_bytes or min(
        max(-(-size // task_count(spark)), _MIN_SPLIT_BYTES), SPLIT_BYTES
    )
    listing_df = spark.range(1, numPartitions=1).select(
        lit(name).alias(FILE_NAME), lit(size).alias(FILE_BYTES)
    )
    return CsvFolder(spark, folder, title_lines, split_bytes).read_files(listing_df)


def _read_range(
    stream: io.BufferedReader, title_lines: int, start: int, length: int
) -> tuple[bytes, bytes]:
    """Return the title and header lines, and the lines that start in a byte range relative to the header's end."""
    header = b"".join(stream.readline() for _ in range(title_lines + 1))
    # Read the preceding byte to determine whether the range starts on a line boundary.
    stream.seek(max(min(len(header) + start - 1, stream.raw.size()), 0))
    data = stream.read(length + 1)
    first_line_offset = data.find(b"\n", 0, length) + 1
    body = data[first_line_offset:] if first_line_offset else b""
    return header, (
        body + stream.readline() if body and not body.endswith(b"\n") else body
    )
