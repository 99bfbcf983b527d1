"""Jobs that score and rank series by trend and by seasonality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast.functions.datetimes import format_time, make_time
from panelcast.operators import packed, seasonality
from panelcast.operators.holidays import attach_holidays
from panelcast.operators.trend import trend_score
from panelcast.plans import inputs
from panelcast.plans.inputs import (
    EXPORT_COLUMN_KEYS,
    KEYWORD_KEYS,
    STUDY_COUNTRIES,
    STUDY_YEARS,
    TICKER_KEYS,
)
from panelcast.plans.outputs import Outputs, extract_file_number
from panelcast.plans.study import run_seasonality_study
from panelcast.sources.store import BATCH, CsvReport
from panelcast.sources.tables import read_table
from panelcast.workspace import checkpoint

_RANKING_COLUMNS = ("p_value", "confidence", "lower_bound", "score", "place")


def trend_score_weekly(
    spark: SparkSession,
    data_dir: str,
    date_column: str = "Week",
    freq: str = "W",
    periods: int = 4,
    invert: bool = False,
) -> DataFrame:
    """Score the slope and consistency of each keyword's recent trend in every export that has ``date_column``."""
    cells = inputs.load_download_cells(spark, data_dir, grains=(date_column,))
    scores = trend_score(
        cells, EXPORT_COLUMN_KEYS, "period_date", "interest", freq, periods, invert
    )
    return scores.drop("horizon", "smoothing")


def trend_score_horizons(
    spark: SparkSession, data_dir: str, days: tuple[int, ...] = (14, 30, 90, 365)
) -> DataFrame:
    """Score each ticker's price trend over each trailing window in ``days``; falling prices score positive."""
    return trend_score(
        read_table(spark, data_dir, "daily_quotes"),
        TICKER_KEYS,
        "trade_date",
        "close_price",
        "D",
        days,
    )


def _load_keyword_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonality.weekly_cycles(
        inputs.load_study_interest(spark, data_dir),
        KEYWORD_KEYS,
        "week_date",
        "interest",
    )


def _rank_keywords(
    spark: SparkSession, data_dir: str, grain: str, outputs: Outputs
) -> DataFrame:
    cycles = checkpoint(_load_keyword_cycles(spark, data_dir))
    outputs.table("skipped").replace(packed.skipped(cycles, KEYWORD_KEYS))
    return seasonality.rank_peaks(
        seasonality.find_significant_peaks(cycles, KEYWORD_KEYS, [grain]), "keyword"
    )


def seasonal_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each keyword's months and weeks whose interest is consistently high enough to be tested as a peak."""
    periods = seasonality.mark_peak_candidates(
        _load_keyword_cycles(spark, data_dir), KEYWORD_KEYS
    )
    return periods.select(
        "keyword", "grain", "period_no", "period_mean", "threshold", "hits", "candidate"
    )


def seasonality_score_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each keyword's peak months and rank the keywords within each month by seasonality score."""
    ranked = _rank_keywords(
        spark,
        data_dir,
        "month",
        Outputs(spark, "seasonality_score_monthly", output_dir),
    )
    month_name = format_time(make_time(STUDY_YEARS[0], col("period_no")), "%B").alias(
        "month_name"
    )
    return ranked.select("keyword", month_name, *_RANKING_COLUMNS)


def seasonality_score_weekly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank keywords within their peak weeks, attach the upcoming holidays, and write the result as CSV."""
    outputs = Outputs(spark, "seasonality_score_weekly", output_dir)
    ranked = _rank_keywords(spark, data_dir, "week", outputs)
    ranked = ranked.select(
        "keyword", col("period_no").alias("week_no"), *_RANKING_COLUMNS
    )
    holidays = read_table(spark, data_dir, "holiday_dates")
    ranked = attach_holidays(
        ranked, col("week_no"), holidays, STUDY_YEARS[1], STUDY_COUNTRIES
    )
    report = CsvReport(spark, outputs.path("ranking"), ranked.schema)
    return report.read([report.replace(ranked)]).drop(BATCH)


def seasonality_report_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived exports and run the full seasonality study on each of them."""
    outputs = Outputs(spark, "seasonality_report_run", output_dir)
    exports = outputs.unpack(
        read_table(spark, data_dir, "interest_exports"), "export_id"
    )
    ranked = run_seasonality_study(
        spark, exports, outputs.folder, read_table(spark, data_dir, "holiday_dates")
    )
    return ranked.select(extract_file_number("export_id"), *ranked.columns[1:])
