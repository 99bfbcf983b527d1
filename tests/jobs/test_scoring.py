import calendar

import numpy as np
import pandas as pd

from panelcast.plans import scoring
from tests import brute_force
from tests.brute_force import trend_score
from tests.support import assert_rows

RANKING_COLUMNS = [
    "keyword",
    "period_no",
    "p_value",
    "confidence",
    "lower_bound",
    "score",
    "place",
]


def test_trend_score_weekly(tables):
    cells = tables.cells.query("grain == 'Week'")
    keys = ["export_id", "column_no", "keyword"]
    series_by_key = brute_force.resample_by_key(
        cells, keys, "period_date", "interest", "W"
    )
    expected = [
        (*key, len(y[-4:]), *trend_score(y[-4:], 6.25, 1))
        for key, y in series_by_key.items()
        if len(y) >= 3
    ]
    assert_rows(tables.run(scoring.trend_score_weekly), expected)


def test_trend_score_on_daily_exports(built):
    result = built.run(
        scoring.trend_score_weekly, date_column="Day", freq="D", periods=14, invert=True
    )
    assert_rows(result, [(9, 2, "sled", 3, *trend_score([5, 6, 8], 6.25, -1))])


def test_trend_score_horizons(tables):
    tickers = brute_force.resample_by_key(
        tables["daily_quotes"], "ticker", "trade_date", "close_price", "D"
    )
    expected = []
    for key, y in tickers.items():
        for horizon in (14, 30, 90, 365) if len(y) >= 3 else ():
            n = min(horizon, len(y))
            smoothing = (
                129600
                if n >= 180
                else 14400 if n > 120 else 1600 if n > 30 else 100 if n > 14 else 6.25
            )
            expected.append(
                (key, horizon, n, smoothing, *trend_score(y[-n:], smoothing, -1))
            )
    assert_rows(tables.run(scoring.trend_score_horizons), expected, atol=1e-8)


def compute_keyword_cycles(interest_df):
    filtered_df = interest_df[interest_df.week_date.dt.year.between(2020, 2023)].dropna(
        subset="interest"
    )
    for keyword, rows in filtered_df.groupby("keyword"):
        y = rows.groupby("week_date").interest.mean()
        is_consecutive = y.index.equals(
            pd.date_range(y.index[0], y.index[-1], freq="W")
        )
        if is_consecutive and not brute_force.is_constant(np.diff(y)):
            yield keyword, y - brute_force.hp_trend(y, 129600)


def period_of(series, grain):
    return (
        series.index.month
        if grain == "month"
        else series.index.isocalendar().week.to_numpy(int)
    )


def screen_periods(cycle, grain):
    observed = cycle.resample("ME").mean() if grain == "month" else cycle
    means = observed.groupby(period_of(observed, grain)).mean()
    threshold = (observed if grain == "month" else means).quantile(0.75)
    exceedances = (observed > threshold).groupby(period_of(observed, grain)).sum()
    is_candidate = (exceedances >= 3) & (means > threshold)
    return [
        (period, mean, threshold, exceedances[period], is_candidate[period])
        for period, mean in means.items()
    ]


def expected_ranking(interest_df, grain):
    peaks = []
    for keyword, cycle in compute_keyword_cycles(interest_df):
        scaled = (cycle - cycle.min()) / np.ptp(cycle)
        for period in (
            period
            for period, *_, is_candidate in screen_periods(scaled, grain)
            if is_candidate
        ):
            _, lower, _, p_value = brute_force.uplift(
                scaled, scaled[period_of(scaled, grain) == period]
            )
            if p_value < 0.05 and lower > 20:
                peaks.append((keyword, period, p_value, 100 * (1 - p_value), lower))
    peaks = pd.DataFrame(peaks, columns=RANKING_COLUMNS[:5])
    min_bound = peaks.lower_bound.min()
    bound_range = peaks.lower_bound.max() - peaks.lower_bound.min()
    peaks["score"] = (
        peaks.confidence + 100 * (peaks.lower_bound - min_bound) / (bound_range or 1)
    ) / 2
    peaks = peaks.sort_values(["score", "keyword"], ascending=[False, True])
    return peaks.assign(place=peaks.groupby("period_no").cumcount() + 1)


def upcoming_holidays_by_week(tables):
    holidays = tables["holiday_dates"].query(
        "country in ['US', 'GB', 'IN'] and holiday_date.dt.year == 2023"
    )
    weeks = holidays.holiday_date.dt.isocalendar().week
    return {
        week: sorted(set(holidays.holiday_name[weeks.between(week, week + 2)]))
        for week in range(1, 54)
    }


def test_seasonal_candidates(tables):
    expected = [
        (keyword, grain, *period_stats)
        for keyword, cycle in compute_keyword_cycles(tables["search_interest"])
        for grain in ("month", "week")
        for period_stats in screen_periods(cycle, grain)
    ]
    assert_rows(tables.run(scoring.seasonal_candidates), expected)


def test_seasonality_score_monthly(tables):
    expected = expected_ranking(tables["search_interest"], "month")
    expected["month_name"] = [
        calendar.month_name[month] for month in expected.pop("period_no")
    ]
    assert_rows(tables.run(scoring.seasonality_score_monthly), expected, rtol=0)


def test_seasonality_score_weekly(tables):
    expected = expected_ranking(tables["search_interest"], "week").rename(
        columns={"period_no": "week_no"}
    )
    expected["holidays"] = expected.week_no.map(upcoming_holidays_by_week(tables))
    assert_rows(tables.run(scoring.seasonality_score_weekly), expected, rtol=0)


def test_seasonality_report_run(tables):
    holidays = upcoming_holidays_by_week(tables)
    expected = []
    for export_id, cells in tables.cells.query("grain == 'Week'").groupby("export_id"):
        for grain in ("month", "week"):
            for row in expected_ranking(
                cells.rename(columns={"period_date": "week_date"}), grain
            ).itertuples(index=False):
                upcoming_holidays = holidays[row.period_no] if grain == "week" else None
                expected.append(
                    (
                        export_id,
                        grain,
                        row.keyword,
                        row.period_no,
                        *row[3:],
                        upcoming_holidays,
                    )
                )
    assert_rows(tables.run(scoring.seasonality_report_run), expected, rtol=0)


def test_detects_synthetic_peak_and_reports_skipped_keywords(built, tmp_path):
    ranked = built.run(scoring.seasonality_score_monthly, output_dir=str(tmp_path))
    assert set(ranked[ranked.month_name == "December"].keyword) >= {
        "sled",
        "sled ",
        "Sled",
    }
    skipped = pd.read_parquet(tmp_path / "skipped")
    assert dict(zip(skipped.keyword, skipped.skip_reason)) == {
        "constant": "linear",
        "single": "linear",
        "gappy": "missing_weeks",
        "stray": "not_on_sundays",
        "unknown": "no_values",
    }
