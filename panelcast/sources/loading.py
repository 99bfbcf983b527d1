"""Ingest CSV files into tables exactly once, even if the job is rerun or interrupted."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from panelcast.sources import exports, series_files
from panelcast.sources.folders import FILE_NAME, list_files
from panelcast.sources.splits import CsvFolder, read_file
from panelcast.sources.store import BATCH, BatchTable
from panelcast.sources.typed_csv import parse_typed
from panelcast.workspace import checkpoint

Appends = Iterable[tuple[BatchTable, DataFrame]]


def process_new_files(
    source: CsvFolder, output_dir: str, process: Callable[[DataFrame], Appends]
) -> list[DataFrame]:
    """Run ``process`` on the files that have not been fully ingested yet, and append its output.

    ``process`` receives the files' splits and yields (table, DataFrame) pairs; each DataFrame must include
    ``file_name``. Files are recorded in a manifest after all tables have been written. A run that fails before
    that point can be retried, and each table then appends only the files it is missing. Files in the manifest are
    not read again.

    Returns the full contents of the tables, in the order in which they were yielded.
    """
    manifest = BatchTable(source.spark, f"{output_dir}/finished_files")
    new_files = manifest.unseen(
        list_files(source.spark, source.folder, except_in=output_dir), [FILE_NAME]
    )
    tables = []
    for table, df in process(source.read_files(new_files)):
        table.append(table.unseen(df, [FILE_NAME]))
        tables.append(table)
    manifest.append(new_files.select(FILE_NAME))
    return [table.read().drop(BATCH) for table in tables]


def load_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    grains: tuple[str, ...] = tuple(exports.DATE_FORMATS),
) -> list[DataFrame]:
    """Load new search-interest exports from a folder. Returns the ``interest`` and ``quarantine`` tables."""

    def process(files: DataFrame) -> Appends:
        parsed_df = checkpoint(exports.parse_exports(files, grains))
        yield BatchTable(spark, f"{output_dir}/interest"), exports.get_valid_cells(
            parsed_df
        )
        yield BatchTable(
            spark, f"{output_dir}/quarantine"
        ), exports.get_rejected_records(parsed_df)

    return process_new_files(
        CsvFolder(spark, input_dir, exports.TITLE_LINES), output_dir, process
    )


def load_series_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> list[DataFrame]:
    """Load new time series files from a folder. Returns the ``panel`` and ``quarantine`` tables."""

    def process(files: DataFrame) -> Appends:
        parsed_df = checkpoint(series_files.parse_series_files(files))
        yield BatchTable(spark, f"{output_dir}/panel"), series_files.get_accepted_cells(
            parsed_df
        )
        yield BatchTable(
            spark, f"{output_dir}/quarantine"
        ), series_files.get_rejected_cells(parsed_df)

    return process_new_files(CsvFolder(spark, input_dir), output_dir, process)


def load_large_csv(
    spark: SparkSession,
    path: str,
    output_dir: str,
    schema: StructType | str,
    title_lines: int = 0,
    time_formats: Sequence[str] = (),
    optional: Sequence[str] = (),
    split_bytes: int | None = None,
) -> list[DataFrame]:
    """Load one CSV file of any size. Returns the ``rows`` and ``quarantine`` tables, which a rerun replaces.

    Both contain ``line_no`` and the typed columns. The quarantine table adds ``status`` and the raw ``line``; see
    :func:`panelcast.sources.typed_csv.parse_typed` for the validation rules.
    """
    lines = parse_typed(
        read_file(spark, path, title_lines, split_bytes),
        schema,
        title_lines,
        time_formats,
        optional,
    )
    is_valid = col("status") == series_files.OK
    lines = checkpoint(
        lines.drop(FILE_NAME).withColumn("line", when(~is_valid, col("line")))
    )

    def replace_table(name: str, df: DataFrame) -> DataFrame:
        table = BatchTable(spark, f"{output_dir}/{name}")
        return table.read([table.replace(df)]).drop(BATCH)

    return [
        replace_table("rows", lines.filter(is_valid).drop("status", "line")),
        replace_table("quarantine", lines.filter(~is_valid)),
    ]
