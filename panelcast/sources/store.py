"""Result tables with idempotent writes, stored as folders of numbered batches.

A batch is written to a hidden staging folder and then renamed to ``batch=<number>``, so the commit is
atomic and writing the same batch number again is a no-op. Data is never overwritten or
deleted. Like a streaming checkpoint, a table requires atomic renames and a single writer at a time.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    expr,
    from_json,
    lit,
    max_by,
    pmod,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from panelcast.functions.columns import null_safe_join
from panelcast.sources.filesystem import FileSystem, escape_glob

BATCH = "batch"

_BUCKET = "_bucket"
_NUM_BUCKETS = 4096

# Use standard CSV quoting and disable trimming so that strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class BatchTable:
    """An append-only Parquet table. Any Spark reader sees it as partitioned by ``batch``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None
        self._files = FileSystem(spark, path)

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order, optionally only those less than ``before``."""
        batch_ids = sorted(
            int(name.partition("=")[2])
            for name in self._files.names_starting(self._folder(""))
        )
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def has(self, batch: int) -> bool:
        return self._files.exists(self._folder(batch))

    def append(self, rows: DataFrame, batch: int | None = None) -> int:
        """Write ``rows`` as the given batch (by default the next one) unless it exists. Returns the batch ID."""
        if batch is None:
            batch = max(self.batches(), default=-1) + 1
        self._schema = rows.schema
        if not self.has(batch):
            self._files.rename(self._stage(rows), self._folder(batch))
        return batch

    def replace(self, rows: DataFrame) -> int:
        """Write ``rows`` as the only batch. Previous batches are moved to hidden folders, which readers ignore."""
        previous_batches = self.batches()
        staging_path = self._stage(rows)
        for batch_id in previous_batches:
            self._files.rename(
                self._folder(batch_id),
                f"{self.path}/_replaced-{batch_id}-{uuid.uuid4().hex}",
            )
        batch = max(previous_batches, default=-1) + 1
        self._schema = rows.schema
        self._files.rename(staging_path, self._folder(batch))
        return batch

    def publish(self, rows: DataFrame, batch: int | None = None) -> DataFrame:
        """Append ``rows`` and return them as read back from the table."""
        return self.read([self.append(rows, batch)]).drop(BATCH)

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default), including the ``batch`` column."""
        batches = self.batches() if batches is None else batches
        if not batches:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._load([escape_glob(self._folder(batch)) for batch in batches])

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the ``rows`` whose keys are not in the table yet."""
        batches = self.batches()
        if not batches:
            return rows
        return null_safe_join(
            rows, self.read(batches).select(*keys).distinct(), keys, "left_anti"
        )

    def _folder(self, batch: int | str) -> str:
        return f"{self.path}/{BATCH}={batch}"

    def _stage(self, rows: DataFrame) -> str:
        folder = f"{self.path}/_staging-{uuid.uuid4().hex}"
        self._write(rows, folder)
        return folder

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _load(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        return (reader.schema(self._schema) if self._schema else reader).parquet(
            *folders
        )


class CsvReport(BatchTable):
    """A batch table stored as CSV with a header. Array columns are serialized as JSON and parsed back on read."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path)
        self._schema = schema
        self._lists = {
            f.name: f.dataType for f in schema if isinstance(f.dataType, ArrayType)
        }

    def _write(self, rows: DataFrame, folder: str) -> None:
        serialized_df = rows.withColumns({name: to_json(name) for name in self._lists})
        serialized_df.write.options(**_CSV_OPTIONS).csv(folder)

    def _load(self, folders: list[str]) -> DataFrame:
        csv_schema = StructType()
        for field in self._schema:
            csv_schema.add(
                field.name, "string" if field.name in self._lists else field.dataType
            )
        # Use a null sentinel that never occurs in the data, so that quoted empty strings are not read as NULL.
        reader = self.spark.read.options(
            **_CSV_OPTIONS, basePath=self.path, multiLine=True, nullValue="\0"
        )
        rows = reader.schema(csv_schema).csv(folders)
        return rows.withColumns(
            {
                name: from_json(name, data_type)
                for name, data_type in self._lists.items()
            }
        )


class KeyedTable:
    """A merge-on-read table with one current row per key, updated by upserts.

    An upsert writes only the changed rows, and a read returns the latest row per key. Batches are compacted in
    tiers with a fan-in of ``merge_every``: by default, every 16th upsert compacts the previous 15, every 256th
    the previous 255, and so on. A row is thus rewritten once per tier, and a read opens at most 15 batches per tier.

    If ``bucket_by`` is set to a subset of the keys, rows are sorted by a hash of those columns, and :meth:`lookup`
    skips the Parquet pages of other buckets. Writers and readers of a table must agree on both settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge_every: int = 16,
        bucket_by: Sequence[str] = (),
    ):
        if merge_every < 2:
            raise ValueError("merge_every must be at least 2")
        self.log = BatchTable(spark, path)
        self.keys = list(keys)
        self.merge_every = merge_every
        self.bucket_by = list(bucket_by)

    def upsert(self, rows: DataFrame, batch: int | None = None) -> int:
        """Insert or replace ``rows``, which must have unique keys. Each batch ID is applied only once."""
        previous_batches = self.log.batches(before=batch)
        if self.bucket_by:
            rows = rows.withColumn(_BUCKET, self._bucket())
        batches_to_compact = self._live(previous_batches)[
            len(self._live([*previous_batches, None])) - 1 :
        ]
        if batches_to_compact:
            rows = self._newest(
                rows.withColumn(BATCH, lit(previous_batches[-1] + 1)).unionByName(
                    self.log.read(batches_to_compact)
                )
            )
        if self.bucket_by:
            rows = rows.repartition(_BUCKET).sortWithinPartitions(_BUCKET)
        return self.log.append(rows, batch)

    def current(self, before: int | None = None) -> DataFrame | None:
        """Return the latest snapshot, or the snapshot before a given batch. Returns None if it has no batches."""
        batches = self._live(self.log.batches(before))
        return self._merged(batches, lit(True)) if batches else None

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame | None:
        """Like :meth:`current`, but filtered to the keys in ``keys_df``, which is evaluated more than once.

        Active keys are found in the latest batch. Older batches are scanned only for the buckets of the remaining
        keys, so inactive keys add no read cost.
        """
        batches = self._live(self.log.batches(before))
        if not batches or not self.keys:
            return self.current(before)
        keys_df = keys_df.select(*self.keys).distinct()
        latest_df = self._merged(batches[-1:], lit(True))
        matched_df = null_safe_join(latest_df, keys_df, self.keys, "semi")
        missing_keys_df = null_safe_join(keys_df, latest_df, self.keys, "anti")
        buckets = (
            missing_keys_df.agg(collect_set(self._bucket())).first()[0]
            if len(batches) > 1
            else []
        )
        if not buckets:
            return matched_df
        bucket_filter = (
            expr(f"{_BUCKET} IN ({', '.join(map(str, buckets))})")
            if self.bucket_by
            else lit(True)
        )
        return matched_df.unionByName(
            null_safe_join(
                self._merged(batches[:-1], bucket_filter),
                missing_keys_df,
                self.keys,
                "semi",
            )
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.bucket_by or self.keys), lit(_NUM_BUCKETS))

    def _merged(self, batches: list[int], condition: Column) -> DataFrame:
        rows = self.log.read(batches).filter(condition).drop(_BUCKET)
        return rows.drop(BATCH) if len(batches) == 1 else self._newest(rows)

    def _live(self, batches: list) -> list:
        """Return the batches that have not been compacted into a later batch."""
        live_batches = []
        remaining = len(batches)
        span = 1
        while remaining:
            while remaining % (span * self.merge_every) == 0:
                span *= self.merge_every
            live_batches.append(batches[remaining - 1])
            remaining -= span
        return live_batches[::-1]

    def _newest(self, rows: DataFrame) -> DataFrame:
        columns = [name for name in rows.columns if name != BATCH]
        latest_values = (
            max_by(name, BATCH).alias(name) for name in columns if name not in self.keys
        )
        return (
            rows.groupBy(*self.keys).agg(F.max(BATCH), *latest_values).select(*columns)
        )
