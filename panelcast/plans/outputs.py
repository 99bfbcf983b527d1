"""Per-job output tables and reports, and output schemas shared across jobs."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, struct, substring_index

from panelcast.models.evaluation import forecast_errors
from panelcast.models.forecast import forecast_linear, forecast_rows
from panelcast.operators import packed
from panelcast.plans.inputs import month_date
from panelcast.sources.folders import base_name, unpack_files
from panelcast.sources.store import BATCH, BatchTable
from panelcast.workspace import checkpoint, make_run_path

logger = logging.getLogger(__name__)

# Extracted files are distributed across this many subdirectories so that tasks can list them in parallel.
NUM_SUBFOLDERS = 64


class Outputs:
    """A job's named output tables, stored under ``folder`` (a new run directory by default)."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or make_run_path(spark, job)
        logger.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> BatchTable:
        return BatchTable(self.spark, self.path(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows, so that they are not recomputed."""
        table = self.table(name)
        return table.read([table.replace(df)]).drop(BATCH)

    def report_skipped(self, series: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Write the series that have a ``skip_reason`` to the ``skipped`` table and return the rest."""
        series = checkpoint(series)
        self.table("skipped").replace(packed.skipped(series, keys))
        return packed.filter_usable(series)

    def report_unconverged(self, models: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Write the keys of models that did not converge to the ``not_converged`` table and return all models."""
        models = checkpoint(models)
        self.table("not_converged").replace(
            models.filter(~col("converged").eqNullSafe(True)).select(*keys)
        )
        return models

    def unpack(self, archive: DataFrame, id_col: str) -> str:
        """Extract archived files and return their directory. Original names repeat, so files are named by ``id_col``."""
        unpack_files(
            archive, format_string("%d.csv", id_col), self.path("files"), NUM_SUBFOLDERS
        )
        return self.path("files")


def extract_file_number(name: str) -> Column:
    """Extract the numeric ID from a file name written by :meth:`Outputs.unpack`."""
    return substring_index(base_name(), ".", 1).cast("long").alias(name)


def build_forecast_with_actuals(
    models: DataFrame, keys: Sequence[str], horizon: int, *detail_cols: Column | str
) -> DataFrame:
    """Build forecast rows with prediction intervals, holdout actuals, model details and error metrics."""
    scored = forecast_errors(forecast_linear(models, horizon))
    scored = scored.withColumn("details", struct(*detail_cols, "sigma2", "rmse"))
    return forecast_rows(scored, [*keys, "details"]).select(
        *keys,
        "step",
        month_date(),
        "actual",
        "forecast",
        "lower_bound",
        "upper_bound",
        "details.*",
    )
