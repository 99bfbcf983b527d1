"""Shared storage for intermediate results, and partitioning helpers for CPU-bound work."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession

from panelcast.session import session_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCRATCH_SETTING = "spark.panelcast.scratchDir"


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes when the
    process ends.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(_SCRATCH_SETTING, None) or spark.conf.get(
        CHECKPOINT_SETTING, None
    )
    if folder := configured_folder or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not _is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    temp_folder = tempfile.mkdtemp(prefix="panelcast-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    sc.setCheckpointDir(temp_folder)
    return sc.getCheckpointDir()


def make_run_path(spark: SparkSession, job_name: str) -> str:
    """Return a unique path for this run under the shared folder."""
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Store intermediate results in a new subfolder of the shared folder, and delete it on exit.

    DataFrames created in the block may depend on these files, so write out any results to keep before exiting.
    """
    parent_folder = get_shared_folder(spark)
    scratch_folder = make_run_path(spark, "scratch")
    try:
        with session_settings(spark, {_SCRATCH_SETTING: scratch_folder}):
            yield scratch_folder
    finally:
        spark.sparkContext.setCheckpointDir(parent_folder)
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if urlparse(folder).path not in (spark.sparkContext.getCheckpointDir() or ""):
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


def task_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return ``per_core`` times the core count; on a cluster, at least the initial shuffle partition count."""
    num_tasks = per_core * spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return num_tasks
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        num_tasks,
        int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cores(
    rows: DataFrame, *partition_cols: Column | str
) -> DataFrame:
    """Hash-partition ``rows`` across all cores.

    Adaptive query execution sizes partitions by bytes, and would coalesce a small table of expensive rows, such
    as model fits, into a single task. An explicit partition count prevents that.
    """
    return rows.repartition(task_count(rows.sparkSession), *partition_cols)
