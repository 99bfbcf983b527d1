"""Incrementally ingest search-interest exports from a landing folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from panelcast.functions.columns import alias_columns
from panelcast.sources import exports
from panelcast.streaming.sinks import make_append_sink, upsert_available

KEYS = ("keyword", "week_date")
# Deduplication order: for each keyword and week, keep the cell that sorts highest by these columns.
PRECEDENCE = ("exported_at", "export_id", "interest")


def ingest_weekly_exports(files_df: DataFrame, folder: str) -> DataFrame:
    """Upsert the available exports into ``<folder>/weekly_interest`` and return that table.

    ``files_df`` is a stream of files or splits with ``export_id`` and ``exported_at`` columns. The table keeps the
    latest value per keyword and week regardless of arrival order, and counts the ingested cells in
    ``n_cells``. Rejected files, lines and cells are written to ``<folder>/quarantine``.

    The latest values are kept in Spark's state store, so each micro-batch reads and writes only the keys it contains.
    """
    parsed_df = exports.parse_exports(files_df, grains=("Week",))
    grouped = (
        exports.get_valid_cells(parsed_df)
        .withColumnRenamed("period_date", "week_date")
        .groupBy(*KEYS)
    )
    latest_df = grouped.agg(
        *alias_columns(winner=F.max(struct(*PRECEDENCE)), n_cells=count("*"))
    )
    quarantine = make_append_sink(
        exports.get_rejected_records(parsed_df), f"{folder}/quarantine"
    )
    return upsert_available(
        latest_df.select(*KEYS, "winner.*", "n_cells"),
        f"{folder}/weekly_interest",
        KEYS,
        quarantine,
    )
