import numpy as np
import pandas as pd
import pytest

from panelcast.segmented import trees
from panelcast.segmented.series import LongSeries
from panelcast.session import session_settings
from tests.support import from_pandas

SMALL_BLOCK_SETTINGS = {
    "spark.sql.shuffle.partitions": "23",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture(autouse=True)
def deep_trees(monkeypatch):
    monkeypatch.setattr(trees, "FAN_IN", 4)


@pytest.fixture(scope="package")
def readings():
    """Generate readings with a hot key, a NULL key, a constant series and lengths around a segment boundary."""
    rng = np.random.default_rng(0)
    lengths = {
        "hot": 1500,
        None: 130,
        "flat": 70,
        "stuck": 90,
        "1": 1,
        "2": 2,
        "3": 3,
        "5": 5,
        "32": 32,
        "33": 33,
    }

    def make_series(key, n):
        x = (
            1e4
            + np.convolve(
                rng.normal(0, 5, n), 0.9 ** np.arange(n) * np.cos(np.arange(n))
            )[:n]
        )
        x[: {"flat": n, "stuck": 50}.get(key, 0)] = 7.0
        y = rng.normal(0, 3e-4, n) + 1e-5 * np.roll(x - x.mean(), 2)
        return pd.DataFrame(
            {
                "key": key,
                "time": np.arange(n) // 3,
                "step": np.arange(n),
                "x": x,
                "y": y,
            }
        )

    return pd.concat(
        [make_series(*item) for item in lengths.items()], ignore_index=True
    )


@pytest.fixture(scope="package")
def rows(spark, readings):
    return from_pandas(spark, readings.sample(frac=1, random_state=0))


@pytest.fixture(scope="package")
def series(spark, rows):
    """Build a LongSeries with small sort blocks, Arrow batches and segments to exercise every boundary type."""
    with session_settings(spark, SMALL_BLOCK_SETTINGS):
        return LongSeries.of(
            rows.union(rows),
            ["key"],
            ["time", "step"],
            ["step", "x", "y"],
            True,
            segment_rows=32,
        )


@pytest.fixture(scope="package")
def by_key(readings):
    return {
        None if pd.isna(key) else key: group
        for key, group in readings.groupby("key", dropna=False)
    }
