"""A persistent table of autoregressive models, refreshed incrementally as new batches arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, lit, when

from panelcast.functions.columns import null_safe_join, alias_columns
from panelcast.functions.frequencies import Frequency
from panelcast.functions.numbers import is_finite
from panelcast.models import autoregression
from panelcast.operators.packed import pack
from panelcast.operators.resample import aggregate_periods
from panelcast.sources.store import BATCH, BatchTable, KeyedTable


class ModelStore:
    """Maintains one model per series, refitting only the series affected by each batch.

    ``folder`` stores the models and each batch's period totals, so old raw rows never need to be reread.
    Series with fewer than ``min_periods`` periods are listed without a model.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        freq: Frequency | str,
        lags: Sequence[int] | int,
        min_periods: int,
    ):
        self.keys = list(keys)
        self.freq = freq
        self.lags = lags
        self.min_periods = min_periods
        self._totals = BatchTable(spark, f"{folder}/period_totals")
        self._models = KeyedTable(spark, f"{folder}/models", keys)

    def deliver(
        self, batch_id: int, df: DataFrame, time_col: str, value_col: str
    ) -> None:
        """Ingest a batch and upsert its models. Batch IDs must increase; a retry only completes unfinished work."""
        totals = {"total": F.sum(value_col), "count": count("*")}
        self._totals.append(
            aggregate_periods(
                df.filter(is_finite(value_col)), self.keys, time_col, self.freq, totals
            ),
            batch_id,
        )

        affected_keys = self._totals.read([batch_id]).select(*self.keys).distinct()
        history = null_safe_join(
            self._totals.read(self._totals.batches(before=batch_id + 1)),
            affected_keys,
            self.keys,
            "left_semi",
        )
        means = history.groupBy(*self.keys, "period").agg(
            *alias_columns(value=F.sum("total") / F.sum("count"), delivery=F.min(BATCH))
        )
        series = pack(means, self.keys, deliveries="delivery").withColumns(
            {
                "values": when(col("n") >= self.min_periods, col("values")),
                "first_delivery": array_min("deliveries"),
                "last_delivery": lit(batch_id),
            }
        )
        self._models.upsert(
            autoregression.fit(series, self.lags).drop("values", "deliveries"), batch_id
        )

    def models(self) -> DataFrame | None:
        """Return the current models, with the IDs of the first and last batch that contributed to each."""
        return self._models.current()
