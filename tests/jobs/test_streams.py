import pandas as pd

from panelcast.plans import streams
from tests.brute_force import trend_score
from tests.support import assert_rows


def test_stream_export_ingest(tables):
    cells = tables.cells.query("grain == 'Week'").sort_values(
        ["exported_at", "export_id", "interest"]
    )
    grouped = cells.rename(columns={"period_date": "week_date"}).groupby(
        ["keyword", "week_date"]
    )
    expected = (
        grouped[["interest", "export_id", "exported_at"]]
        .last()
        .assign(n_cells=grouped.size())
    )
    assert_rows(tables.run(streams.stream_export_ingest), expected.reset_index())


def test_stream_holt_forecast(tables):
    quotes = (
        tables["daily_quotes"]
        .dropna(subset="close_price")
        .drop_duplicates()
        .sort_values("trade_date")
    )
    expected = []
    for ticker, rows in quotes.groupby("ticker"):
        level = rows.close_price.iloc[0]
        trend = rows.close_price.diff().shift(-1).iloc[0]
        for price in rows.close_price:
            level, prev_level = 0.7 * price + 0.3 * (level + trend), level
            trend = 0.1 * (level - prev_level) + 0.9 * trend
        expected.append(
            (ticker, len(rows), rows.trade_date.max(), level, trend, level + trend)
        )
    assert_rows(tables.run(streams.stream_holt_forecast), expected)


def test_stream_trend_scores(tables):
    expected = [
        (keyword, len(y[-14:]), y.index[-1], trend_score(y[-14:], 6.25, 1)[-1])
        for keyword, y in tables.weekly.items()
        if len(y) >= 3
    ]
    assert_rows(tables.run(streams.stream_trend_scores), expected)


def test_stream_traffic_smoothing(tables):
    delay = tables.readings.received_at - tables.readings.counted_at
    valid_df = tables.readings[delay.between(pd.Timedelta(0), pd.Timedelta(hours=24))]
    vehicles_by_site = valid_df.groupby("site_id").vehicles
    expected = valid_df[["reading_id", "site_id", "counted_at"]].assign(
        mean_12=vehicles_by_site.transform(lambda x: x.rolling(12).mean()),
        mean_so_far=vehicles_by_site.transform(lambda x: x.expanding().mean()),
        ewma=vehicles_by_site.transform(lambda x: x.ewm(span=12, adjust=False).mean()),
    )
    assert_rows(tables.run(streams.stream_traffic_smoothing), expected, rtol=0)
