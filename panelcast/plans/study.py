"""End-to-end seasonality and trend pipelines that read a folder of CSV exports and write CSV reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from panelcast.functions.frequencies import Frequency, frequency
from panelcast.operators import packed, seasonality, trend
from panelcast.operators.holidays import attach_holidays
from panelcast.plans.inputs import STUDY_COUNTRIES, STUDY_YEARS, at_least, filter_years
from panelcast.sources import exports
from panelcast.sources.folders import FILE_NAME
from panelcast.sources.loading import Appends, process_new_files
from panelcast.sources.splits import CsvFolder
from panelcast.sources.store import CsvReport
from panelcast.workspace import checkpoint

_RANKING_COLUMNS = (
    FILE_NAME,
    "grain",
    "keyword",
    "period_no",
    "confidence",
    "lower_bound",
    "score",
    "place",
    "holidays",
)


def _prepare_report(
    folder: str, name: str, df: DataFrame
) -> tuple[CsvReport, DataFrame]:
    return CsvReport(df.sparkSession, f"{folder}/{name}", df.schema), df


def run_seasonality_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    holidays: DataFrame,
    years: tuple[int, int] = STUDY_YEARS,
    countries: Sequence[str] = STUDY_COUNTRIES,
) -> DataFrame:
    """Rank the peak months and weeks of each unprocessed weekly export in ``input_dir``.

    Each file is scored independently over the inclusive range ``years``; weeks are tagged with the holidays of the
    last year. Appends to three CSV reports under ``output_dir``: ``rankings``, ``rejected_input`` and
    ``skipped_keywords``. The job is safe to interrupt and rerun. Returns the rankings of this and all previous runs.
    """
    keys = [FILE_NAME, "keyword"]

    def build_reports(files: DataFrame) -> Appends:
        parsed = checkpoint(exports.parse_exports(files, grains=("Week",)))
        yield _prepare_report(
            output_dir, "rejected_input", exports.get_rejected_records(parsed)
        )

        cells = filter_years(exports.get_valid_cells(parsed), "period_date", years)
        cycles = checkpoint(
            seasonality.weekly_cycles(cells, keys, "period_date", "interest")
        )
        yield _prepare_report(
            output_dir, "skipped_keywords", packed.skipped(cycles, keys)
        )

        ranked = seasonality.rank_peaks(
            seasonality.find_significant_peaks(cycles, keys),
            "keyword",
            within=[FILE_NAME],
        )
        week = when(col("grain") == "week", col("period_no"))
        ranked = attach_holidays(ranked, week, holidays, years[1], countries)
        yield _prepare_report(output_dir, "rankings", ranked.select(*_RANKING_COLUMNS))

    return process_new_files(
        CsvFolder(spark, input_dir, exports.TITLE_LINES), output_dir, build_reports
    )[-1]


def run_trend_study(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    date_column: str = "Day",
    freq: Frequency | str = "D",
    horizons: Sequence[int] = (14, 30, 90, 365),
    invert: bool = False,
) -> DataFrame:
    """Score the recent trend of each keyword in the unprocessed exports in ``input_dir``.

    Files with the given ``date_column`` are resampled to ``freq``, and each keyword column is scored over one trailing
    window per entry in ``horizons``. With ``invert``, falling interest scores positive. Appends to three CSV reports
    under ``output_dir``: ``scores``, ``rejected_input`` and ``skipped_keywords``. The job is safe to interrupt and
    rerun. Returns the scores of this and all previous runs.
    """
    keys = [FILE_NAME, "column_no", "keyword"]
    if not horizons or min(horizons) < trend.MIN_PERIODS:
        raise ValueError(f"a horizon needs at least {trend.MIN_PERIODS} periods")

    def build_reports(files: DataFrame) -> Appends:
        parsed = checkpoint(exports.parse_exports(files, grains=(date_column,)))
        yield _prepare_report(
            output_dir, "rejected_input", exports.get_rejected_records(parsed)
        )

        cells = parsed.dropna(subset="column_no")
        series = packed.to_series(
            cells, keys, "period_date", "interest", freq, latest=max(horizons)
        )
        series = checkpoint(at_least(series, trend.MIN_PERIODS))
        yield _prepare_report(
            output_dir, "skipped_keywords", packed.skipped(series, keys)
        )

        series = packed.filter_usable(series).withColumn(
            "last_day", frequency(freq).label(packed.last_period())
        )
        series = series.withColumn("horizon", explode(lit(sorted(set(horizons)))))
        scored = trend.score_recent(series, col("horizon"), invert)
        report_columns = [
            "horizon",
            "last_day",
            "n",
            "smoothing",
            "angle",
            "r2",
            "correlation",
            "score",
        ]
        yield _prepare_report(
            output_dir, "scores", scored.select(*keys, *report_columns)
        )

    return process_new_files(
        CsvFolder(spark, input_dir, exports.TITLE_LINES), output_dir, build_reports
    )[-1]
