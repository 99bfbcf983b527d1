"""Detect the months and weeks in which weekly series peak every year, and rank the series by peak score.

Run :func:`weekly_cycles`, then :func:`find_significant_peaks`, which screens periods with
:func:`mark_peak_candidates` and confirms them with the uplift test, and finally :func:`rank_peaks`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    flatten,
    inline,
    month,
    size,
    sort_array,
    struct,
    transform,
    weekday,
    weekofyear,
    when,
    year,
)

from panelcast.functions import arrays
from panelcast.functions.columns import named_struct
from panelcast.functions.frequencies import WEEK
from panelcast.functions.numbers import finite_or_null
from panelcast.operators import packed
from panelcast.operators.decompose import hp_filter
from panelcast.operators.long_series import number_rows
from panelcast.operators.profile import minmax_scale
from panelcast.operators.resample import aggregate_periods
from panelcast.operators.uplift import moments, uplift_test_from_moments
from panelcast.workspace import checkpoint, repartition_across_cores

GRAINS = ("month", "week")

# Hodrick-Prescott smoothing parameter, large enough to leave the annual seasonality of weekly data in the cycle.
WEEKLY_SMOOTHING = 129600.0


def weekly_cycles(
    df: DataFrame,
    keys: Sequence[str],
    date: str,
    value: str,
    smoothing: float = WEEKLY_SMOOTHING,
) -> DataFrame:
    """Pack and detrend each weekly series, returning the cyclical component as the array ``cycle``.

    Missing values are not imputed: a series whose values are not on consecutive Sundays gets a
    ``skip_reason``, as does a linear series, which has no cyclical component.
    """
    finite_value = finite_or_null(value)
    non_sunday_count = count_if(finite_value.isNotNull() & (weekday(date) != 6))
    weeks = aggregate_periods(
        df, keys, date, WEEK, {"value": avg(finite_value), "stray": non_sunday_count}
    )
    series = packed.pack(weeks, keys, strays="stray")
    screened = packed.screen(
        series,
        no_values=col("n") == 0,
        not_on_sundays=array_max("strays") > 0,
        missing_weeks=col("n_valued") < col("n"),
        linear=arrays.is_linear("values"),
    )
    return hp_filter(screened, smoothing).select(
        *keys, "start", "n", "cycle", packed.SKIP_REASON
    )


def _weeks_by_period(
    cycles: DataFrame, keys: Sequence[str], grains: Sequence[str]
) -> DataFrame:
    """Explode cycles to one row per week and ``grain``, with its ``period_no`` and that period's ``occurrence``."""
    if not grains or set(grains) - set(GRAINS):
        raise ValueError(f"grains must be taken from {GRAINS}")
    sunday = WEEK.label("period")
    grain_structs = {
        "month": named_struct(
            grain="month", period_no=month(sunday), occurrence=year(sunday)
        ),
        "week": named_struct(
            grain="week",
            period_no=weekofyear(sunday),
            occurrence=col("period").cast("int"),
        ),
    }
    # Repartition the packed series by key so that downstream aggregations and windows need no further shuffle.
    weeks = packed.unpack(
        repartition_across_cores(packed.filter_usable(cycles), *keys),
        keys,
        cycle="cycle",
    )
    return weeks.select(
        *keys, "cycle", inline(array(*(grain_structs[grain] for grain in grains)))
    )


def mark_peak_candidates(
    cycles: DataFrame,
    keys: Sequence[str],
    grains: Sequence[str] = GRAINS,
    quantile: float = 0.75,
    min_hits: int = 3,
) -> DataFrame:
    """Flag the calendar months and ISO weeks in which a cycle exceeds a threshold both on average and repeatedly.

    Each occurrence of a period yields one observation, its mean cycle value. The ``threshold`` is a quantile of
    all observations for months, and of the period means for weeks, where single observations are too noisy.
    A ``candidate`` has its mean and at least ``min_hits`` observations above the threshold. The moments
    for the uplift test are computed in the same aggregation.
    """
    period_keys = [*keys, "grain", "period_no"]
    weeks = sort_array(collect_list(struct("occurrence", "cycle"))).alias("weeks")
    periods = (
        _weeks_by_period(cycles, keys, grains)
        .groupBy(*period_keys)
        .agg(weeks, struct(*moments("cycle")).alias("m"))
    )

    def occurrence_mean(occurrence: Column) -> Column:
        return arrays.mean(
            F.filter("weeks", lambda week: week["occurrence"] == occurrence)["cycle"]
        )

    monthly_means = transform(array_distinct("weeks.occurrence"), occurrence_mean)
    observations = when(col("grain") == "month", monthly_means).otherwise(
        col("weeks.cycle")
    )
    periods = periods.withColumn("observations", sort_array(observations))
    periods = periods.withColumn("period_mean", arrays.mean("observations"))
    quantile_inputs = when(col("grain") == "month", col("observations")).otherwise(
        array("period_mean")
    )
    by_grain = periods.groupBy(*keys, "grain").agg(
        sort_array(flatten(collect_list(quantile_inputs))).alias("compared"),
        collect_list(struct("period_no", "period_mean", "observations", "m")).alias(
            "periods"
        ),
    )
    threshold = arrays.quantile("compared", quantile).alias("threshold")
    periods = by_grain.select(*keys, "grain", threshold, inline("periods"))
    periods = periods.withColumn(
        "hits", size(F.filter("observations", lambda x: x > col("threshold")))
    )
    is_candidate = (col("hits") >= min_hits) & (col("period_mean") > col("threshold"))
    return periods.select(
        *period_keys,
        "period_mean",
        "threshold",
        "hits",
        is_candidate.alias("candidate"),
        "m.*",
    )


def find_significant_peaks(
    cycles: DataFrame,
    keys: Sequence[str],
    grains: Sequence[str] = GRAINS,
    min_hits: int = 3,
    significance: float = 0.05,
    min_uplift: float = 20.0,
) -> DataFrame:
    """Return the candidate periods whose weeks pass the uplift test, with ``p_value`` and ``lower_bound``."""
    periods = mark_peak_candidates(cycles, keys, grains, min_hits=min_hits)
    test_results = uplift_test_from_moments(
        periods, [*keys, "grain"], "period_no", significance, min_uplift
    )
    return test_results.filter("candidate AND peak").select(
        *keys, "grain", "period_no", "p_value", "lower_bound"
    )


def rank_peaks(
    peaks: DataFrame, tiebreaker: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``confidence``, ``score`` and ``place``, comparing peaks of the same grain and ``within`` group.

    The score, from 0 to 100, is the average of the confidence in the uplift and its min-max scaled lower
    bound. ``place`` ranks the series within a period, breaking ties by the ``tiebreaker`` column. A year has
    few periods to partition by, so the ranking is distributed across many tasks.
    """
    group_keys = [*within, "grain"]
    scaled = minmax_scale(
        checkpoint(peaks),
        group_keys,
        "lower_bound",
        "_strength",
        top=100.0,
        few_groups=not within,
    )
    scored = scaled.withColumn("confidence", 100 * (1 - col("p_value")))
    scored = scored.withColumn(
        "score", (col("confidence") + col("_strength")) / 2
    ).drop("_strength")
    ranked = number_rows(
        scored, [*group_keys, "period_no"], [desc("score"), tiebreaker]
    )
    return ranked.withColumn("place", col("place").cast("int"))
