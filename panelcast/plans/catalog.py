"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from panelcast.plans import (
    arima,
    calendars,
    decomposition,
    diagnostics,
    forecasting,
    loading,
    profiling,
    readings,
    resampling,
    sales,
    scoring,
    shaping,
    smoothing,
    streams,
    summaries,
)

_JOB_MODULES = (
    loading,
    calendars,
    shaping,
    resampling,
    profiling,
    smoothing,
    decomposition,
    diagnostics,
    scoring,
    forecasting,
    arima,
    summaries,
    sales,
    readings,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
