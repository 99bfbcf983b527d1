"""Summary statistics for fitted models of any family."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, log, try_divide

from panelcast.functions.distributions import critical_value, normal_two_sided_pvalue


def information_criteria(num_params: Column) -> dict[str, Column]:
    """Compute ``aic``, ``bic`` and ``hqic`` from ``loglik`` and ``nobs``. ``num_params`` must include the variance."""
    deviance = -2 * col("loglik")
    log_nobs = log("nobs")
    penalties = {"aic": 2, "bic": log_nobs, "hqic": 2 * log(log_nobs)}
    return {
        name: deviance + penalty * num_params for name, penalty in penalties.items()
    }


def coefficient_rows(
    models: DataFrame, passthrough_columns: Sequence[str], level: float = 0.95
) -> DataFrame:
    """Explode the arrays ``term``, ``estimate`` and ``std_errors`` into rows with a z-test and a confidence interval."""
    terms = arrays_zip("term", "estimate", col("std_errors").alias("std_error"))
    coefficients = models.select(*passthrough_columns, inline(terms)).withColumn(
        "z", try_divide("estimate", "std_error")
    )
    margin = critical_value(level) * col("std_error")
    return coefficients.withColumns(
        {
            "p_value": normal_two_sided_pvalue(col("z")),
            "lower_bound": col("estimate") - margin,
            "upper_bound": col("estimate") + margin,
        }
    )
