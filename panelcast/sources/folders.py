"""List a folder of CSV files as a DataFrame, and write a DataFrame's CSV text out as individual files."""

import functools
import itertools
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    isnull,
    lit,
    pmod,
    substring_index,
    xxhash64,
)

from panelcast.sources.filesystem import FileSystem, resolve_arrow_filesystem
from panelcast.workspace import checkpoint, repartition_across_cores

FILE_NAME = "file_name"
FILE_BYTES = "file_bytes"
TEXT = "csv_text"

_NAMES_PER_BATCH = 10_000


def _list_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, int | None]]:
    """Yield each entry's name and size (None for subfolders). Local listings are streamed to limit memory use."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(folder) as entries:
            files_and_dirs = (
                entry
                for entry in entries
                if entry.is_file() or entry.is_dir(follow_symlinks=False)
            )
            yield from (
                (entry.name, entry.stat().st_size if entry.is_file() else None)
                for entry in files_and_dirs
            )
    else:
        yield from (
            (entry.base_name, entry.size)
            for entry in filesystem.get_file_info(fs.FileSelector(folder))
        )


def list_files(
    spark: SparkSession, folder: str, except_in: str | None = None
) -> DataFrame:
    """Recursively list a folder's ``*.csv`` files as ``file_name`` (the relative path) and ``file_bytes``.

    The subfolders at each depth are distributed across tasks, so each task lists only its own folders.
    Hidden files and folders are excluded, as is the folder ``except_in``. Spark's built-in sources keep all names in
    the query plan, and skip the empty files left by failed downloads.
    """
    uri = FileSystem(spark, folder).uri(folder)
    excluded_uri = except_in and FileSystem(spark, except_in).uri(except_in)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_arrow_filesystem(uri)
        rows = (
            (f"{prefix}{name}/" if size is None else prefix + name, size)
            for batch in batches
            for prefix in batch[FILE_NAME].to_pylist()
            for name, size in _list_entries(filesystem, f"{path}/{prefix}")
            if name[0] not in "._"
            and (
                f"{uri}/{prefix}{name}" != excluded_uri
                if size is None
                else name.endswith(".csv")
            )
        )
        while chunk := list(itertools.islice(rows, _NAMES_PER_BATCH)):
            names, sizes = zip(*chunk)
            yield pa.record_batch(
                {FILE_NAME: names, FILE_BYTES: pa.array(sizes, pa.int64())}
            )

    listings = []
    folders = spark.range(1, numPartitions=1).select(lit("").alias(FILE_NAME))
    while True:
        listings.append(
            checkpoint(
                folders.mapInArrow(
                    list_folders, f"{FILE_NAME} string, {FILE_BYTES} long"
                )
            )
        )
        subfolders = listings[-1].filter(isnull(FILE_BYTES))
        if subfolders.isEmpty():
            return functools.reduce(DataFrame.union, listings).dropna(subset=FILE_BYTES)
        folders = repartition_across_cores(subfolders, FILE_NAME)


def base_name() -> Column:
    """Return ``file_name`` without its parent folders."""
    return substring_index(FILE_NAME, "/", -1)


def _write_if_absent(
    filesystem: fs.FileSystem, folder: str, name: str, text: str
) -> None:
    if "/" in name:
        raise ValueError(f"{name!r} is not a plain file name")
    if filesystem.get_file_info(f"{folder}/{name}").type == fs.FileType.NotFound:
        filesystem.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(text.encode())
        filesystem.move(temp_path, f"{folder}/{name}")


def unpack_files(
    archive_df: DataFrame, file_name: Column, folder: str, subfolders: int = 0
) -> int:
    """Write each row's ``csv_text`` to its own file in ``folder``, skipping existing files, and return the row count.

    Spark's writers cannot name their output files, so the tasks write them directly. Each file is committed by a
    rename, which makes task retries idempotent. If ``subfolders`` is set, files are hash-partitioned by name into
    that many subfolders, so that they can be listed in parallel.
    """
    uri = FileSystem(archive_df.sparkSession, folder).uri(folder)
    filesystem, path = resolve_arrow_filesystem(uri)
    filesystem.create_dir(path)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_arrow_filesystem(uri)
        for batch in batches:
            for row in batch.to_pylist():
                _write_if_absent(
                    filesystem, path + row["subfolder"], row[FILE_NAME], row[TEXT] or ""
                )
            yield pa.record_batch({"files": [batch.num_rows]})

    subfolder = (
        format_string("/%d", pmod(xxhash64(FILE_NAME), lit(subfolders)))
        if subfolders
        else lit("")
    )
    partitioned_df = repartition_across_cores(
        archive_df.select(file_name.alias(FILE_NAME), TEXT), FILE_NAME
    ).withColumn("subfolder", subfolder)
    counts_df = partitioned_df.mapInArrow(write_files, "files long")
    return counts_df.agg(F.sum("files")).first()[0] or 0
