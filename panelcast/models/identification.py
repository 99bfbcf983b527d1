"""Identify each series' ARIMA order from unit-root tests and correlograms, following Box and Jenkins (1970)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, least, lit, struct

from panelcast.functions import arrays
from panelcast.operators.autocorrelation import suggest_orders
from panelcast.operators.packed import replace_values

_PACKED_COLUMNS = ("start", "n", "values")


def identify_orders(series: DataFrame, max_order: int = 4) -> DataFrame:
    """Add the order columns required by :func:`panelcast.models.arima.fit` to packed series that already have ``d``.

    After ``d`` differences, ``p`` and ``q`` count the consecutive significant lags in the PACF and ACF respectively,
    capped at ``max_order``. The output also includes ``pacf``, ``acf`` and their sample size ``n_differenced``.
    Only models without differencing include a mean. Series that are constant after differencing are dropped.
    """
    differences = arrays.differences("values", array_repeat(lit(1), col("d")))
    stationary = replace_values(
        series.withColumn("_original", struct(*_PACKED_COLUMNS)), differences
    )
    return suggest_orders(stationary, season=1).select(
        *(
            col("_original")[name].alias(name) if name in _PACKED_COLUMNS else name
            for name in series.columns
        ),
        *(least(name, lit(max_order)).alias(name) for name in ("p", "q")),
        *(lit(0).alias(name) for name in ("sp", "sd", "sq")),
        (col("d") == 0).alias("with_mean"),
        col("n").alias("n_differenced"),
        "acf",
        "pacf",
    )
