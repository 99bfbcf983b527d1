"""Small input tables covering the edge cases and data quality issues found in real feeds.

All data is synthetic, including the deliberately malformed CSV files.
"""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
SUNDAYS = pd.date_range("2019-10-06", "2024-01-28", freq="W")

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write(folder, name, rows):
    fields = [field.split() for field in SCHEMAS[name].split(",")]
    columns = {
        field: pa.array([row[i] for row in rows], _TYPES[dtype])
        for i, (field, dtype) in enumerate(fields)
    }
    pq.write_table(pa.table(columns), f"{folder}/{name}.parquet")


def monthly_series(rng):
    t = np.arange(110)
    seasonal = np.sin(t * np.pi / 6)
    series_values = [
        ((200 + 3 * t) * (1 + 0.2 * seasonal) + rng.normal(0, 6, 110)).round(),
        (3e6 + np.cumsum(2000 + 300 * seasonal + rng.normal(0, 20, 110))).round()[:96],
        (20 * seasonal + rng.normal(0, 9, 110)).round(1)[:64],
        (rng.poisson(30, 50) * (rng.random(50) < 0.6)).astype(float),
        (400 + np.cumsum(rng.normal(3, 10, 37))).round(1),
        np.full(90, 7.25),
        100.0 + 2 * t[:61],
        np.tile([5.0, 9.0, 4.0, 7.0], 22),
        np.r_[np.zeros(40), 3.0],
        *(rng.normal(50, 5, length).round(2) for length in (1, 2, 3, 5, 8, 13, 24)),
        np.r_[9.5, 1e6, 1e6, rng.normal(9.5, 0.3, 107).round(2)],
    ]
    rows = []
    for series_id, values in enumerate(series_values, start=1):
        end = {4: "2021-07-01", 5: "1970-06-01"}.get(series_id, "2023-12-01")
        months = pd.date_range(end=end, periods=len(values), freq="MS").date
        rows += [
            (series_id, "units", month, value) for month, value in zip(months, values)
        ]
    del rows[20:23]
    rows[30], rows[31], rows[32] = (
        (*rows[30][:3], None),
        (*rows[31][:3], NAN),
        (*rows[32][:3], -INF),
    )
    mid_month = rows[40][2].replace(day=17)
    return [
        *rows,
        rows[5],
        (1, None, mid_month, 300.0),
        (99, "units", mid_month, None),
        (99, "units", mid_month, NAN),
    ]


def traffic_counts(rng):
    start = dt.datetime(2012, 12, 20)
    event_times_by_site = {
        7: [
            start + dt.timedelta(seconds=int(second))
            for second in rng.integers(0, 90 * 86400, 2500)
        ],
        8: [
            dt.datetime(2013, 3, 8) + dt.timedelta(minutes=30 * step)
            for step in range(260)
            if not 90 < step < 120
        ],
        9: [dt.datetime(2013, 1, 31, 23, 59, 59, 999999)],
        10: [dt.datetime(2013, 11, 3, 1, 30)] * 40,
    }
    delay_probabilities = {
        60: 0.75,
        0: 0.03,
        50_000: 0.15,
        86_400: 0.02,
        86_401: 0.02,
        900_000: 0.02,
        -5: 0.01,
    }
    rows = []
    for site_id, event_times in event_times_by_site.items():
        for event_time in event_times:
            count = float(rng.poisson(90 if event_time.hour in (8, 17) else 30))
            count = (
                rng.choice([count, None, NAN, INF], p=[0.985, 0.005, 0.005, 0.005])
                if site_id != 9
                else count
            )
            delay = rng.choice(
                list(delay_probabilities), p=list(delay_probabilities.values())
            )
            rows.append(
                (
                    site_id,
                    event_time,
                    count,
                    event_time + dt.timedelta(seconds=int(delay)),
                )
            )
    for hour in range(60):
        event_time = start + dt.timedelta(hours=hour)
        rows += [(11, event_time, 0.0, event_time), (12, event_time, None, event_time)]
    rows.append((8, None, 5.0, start))
    rows = [
        (int(reading_id), *row)
        for reading_id, row in zip(rng.permutation(len(rows)), rows)
    ]
    return rows + rows[::25] + [rows[3]] * 200


def store_orders(rng):
    categories = [
        "Furniture",
        "Office Supplies",
        "Devices",
        "furniture",
        "Furniture ",
        None,
    ]
    stores = [
        (1, "2018-01-09", 2150, 1500),
        (2, "2019-02-11", 1750, 260),
        (3, "2023-03-04", 90, 12),
    ]
    rows = []
    for store_id, start_date, n_days, n_lines in stores:
        for offset in rng.integers(0, n_days, n_lines):
            day = (pd.Timestamp(start_date) + pd.Timedelta(days=int(offset))).date()
            amount = round(rng.gamma(3, 40) * (1.6 if day.month > 9 else 1) - 15, 2)
            amount = rng.choice([amount, None, NAN], p=[0.98, 0.01, 0.01])
            category = rng.choice(categories, p=[0.4, 0.45, 0.09, 0.02, 0.02, 0.02])
            if not (store_id == 2 and day.year == 2021 and day.month < 5):
                rows.append(
                    (
                        store_id,
                        "ref",
                        day,
                        None,
                        "",
                        *[None] * 9,
                        category,
                        " ",
                        "desk",
                        amount,
                        1,
                        0.0,
                        NAN,
                    )
                )
    for day, category in itertools.product(
        pd.date_range("2019-01", "2023-12", freq="MS").date, categories[:2]
    ):
        rows.append(
            (
                4,
                "standing order",
                day,
                day,
                "",
                *[None] * 9,
                category,
                "",
                "",
                10.0,
                1,
                0.0,
                1.0,
            )
        )
    return [(row_id, *row) for row_id, row in enumerate(rows + rows[:5])]


def _generate_interest(rng, peak_week, height):
    distance = (SUNDAYS.isocalendar().week.to_numpy(int) - peak_week + 26) % 52 - 26
    return np.clip(
        20 + height * np.exp(-((distance / 3) ** 2)) + rng.normal(0, 3, len(SUNDAYS)),
        0,
        100,
    ).astype(int)


def search_interest(rng):
    shared_interest = _generate_interest(rng, 51, 70)
    interest_by_keyword = {
        "sled": shared_interest,
        "sled ": shared_interest,
        "Sled": _generate_interest(rng, 50, 50),
        'kite, 12" size\\': _generate_interest(rng, 14, 60),
        "d\u00e9cor \u51ac": _generate_interest(rng, 1, 40),
        "": _generate_interest(rng, 27, 45),
        "noise": _generate_interest(rng, 1, 0),
        "rising": _generate_interest(rng, 1, 0) + np.arange(len(SUNDAYS)) // 4,
        "constant": np.full(len(SUNDAYS), 40),
        "gappy": _generate_interest(rng, 30, 60),
        "stray": _generate_interest(rng, 40, 60),
    }
    fetched_at = dt.datetime(2024, 1, 30)
    rows = [
        (keyword, week.date(), int(value), fetched_at)
        for keyword, values in interest_by_keyword.items()
        for week, value in zip(SUNDAYS, values)
        if not (keyword == "gappy" and week.month == 12)
    ]
    rows += [
        ("late", week.date(), int(value), fetched_at)
        for week, value in zip(SUNDAYS[-12:], shared_interest)
    ]
    day = dt.date(2022, 5, 1)
    return rows + [
        rows[100],
        ("noise", day, 99, fetched_at),
        ("rising", day, 1, dt.datetime(2024, 6, 1)),
        ("Sled", day + dt.timedelta(days=1), None, fetched_at),
        ("stray", day + dt.timedelta(days=1), 50, fetched_at),
        ("single", day, 5, fetched_at),
        ("unknown", day, None, fetched_at),
    ]


def interest_exports(rng):
    def to_csv(header, dates, *columns, eol="\n"):
        return eol.join(
            [
                "\ufeffTopic: all",
                ",,",
                header,
                *(",".join(map(str, row)) for row in zip(dates, *columns)),
            ]
        )

    weeks = SUNDAYS.strftime("%Y-%m-%d")
    months = pd.date_range("2016-01", "2023-12", freq="MS").strftime("%Y-%m")
    seasonal = [_generate_interest(rng, week, 60) for week in (51, 50, 14, 51)]
    valid_csv = to_csv(
        'Week,sled: (All areas),Sled,"kite, 12"" size\\: (Cocos (Keeling) Is.)",sled',
        weeks,
        *seasonal,
    )
    monthly = (
        45 + 25 * np.sin(np.arange(96) * np.pi / 6) + rng.normal(0, 3, 96)
    ).astype(int)
    malformed_lines = [
        "2023-01-01,<1,100,",
        '"2023-01-08","7",101,',
        "",
        "2023-01-08,9,-1,",
        "2023-02-30,5,5,",
        "2023-1-15,5,5,",
        "2023-01-16,007,n/a,",
        "2023-01-29,5",
        "2023-02-05,4.5, 6,",
        "2023-02-12,30,99999999999999999999,",
        "2023-02-19,1,2,3,4",
    ]
    csv_texts = [
        valid_csv,
        valid_csv,
        to_csv(
            "Week,noise,flat",
            weeks,
            _generate_interest(rng, 1, 0),
            [3] * len(weeks),
            eol="\r\n",
        )
        + "\r\n",
        to_csv(
            "Month,gym: (All areas),flat,new",
            months,
            monthly,
            ["<1"] * 96,
            [""] * 40 + list(monthly[:56]),
        ),
        "\n".join(["", "", "Week,a: (b) c,rising,empty", *malformed_lines]),
        "",
        "Download failed\n\nTry again later\nCode,41\n",
        "Topic\n\nWeek,sled",
        "Topic\n\nweek,sled\n2023-01-01,5\n",
        "Topic\n\nDay,sled\n2023-01-01,5\n2023-01-02,6\n2023-01-03,8\n",
        "Topic\n\nWeek\n2023-01-01\n",
    ]
    timestamps = [
        dt.datetime(2024, 1, 30),
        dt.datetime(2024, 1, 30),
        dt.datetime(2024, 3, 10, 2, 30, 0, 7),
    ]
    return [
        (file_id, "interest.csv", timestamps[min(file_id, 2)], text)
        for file_id, text in enumerate(csv_texts)
    ]


def series_files(rng):
    csv_texts = [
        '\ufeff"Month","Riders, Ferry"\r\n"1995-01",859\r\n"1995-13",1\r\n\r\n0001-02," 7.5 "\r\n0009-12,-3\r\n',
        'Date, Price, Units\n2015-03-02,6.95,"9,365"\n2015-02-30,1,2\n2015-03-04,,NaN\n2015-03-05,1.,.5\nA footer\n \n',
        ",w,x\n1/1/2004,6,+48\n12/31/2004,1e3,0012\n2/29/2003,1,2\n1/1/2004,6,48,revised\n,,\n1/1/2004,6,+48",
        "DATE,Gauge\n2016--9-10,48.5\n2016--31-4,1\n2021-03-14 02:30:00,2\n2021-03-14 24:00:00,3\n0000-01-01,4\n",
        "",
        "Date,Only a header\n",
        "Date\n2020-01-01\n",
    ]
    return [(file_id, "series.csv", text) for file_id, text in enumerate(csv_texts)]


def daily_births(rng):
    days = pd.date_range("2020-01-01", periods=120).date
    shocks = rng.normal(0, 4, 121)
    births = [
        rng.poisson(40, 120),
        (60 + shocks[1:] + 0.7 * shocks[:-1]).round(),
        rng.poisson(20 + np.arange(120) / 3),
        np.zeros(100),
        np.arange(45),
        [12, 5, 11, 12, 9],
        [4],
    ]
    rows = [
        (district, day, int(count))
        for district, counts in enumerate(births)
        for day, count in zip(days, counts)
    ]
    del rows[50:53]
    rows[10] = (*rows[10][:2], None)
    return [*rows, rows[7], rows[10], (9, days[0], None)]


def daily_quotes(rng):
    days = pd.bdate_range("2015-11-02", "2018-03-30").date
    prices = (80 + np.cumsum(rng.normal(0, 1, len(days)))).round(2)
    rows = [
        ("AAA", day, price, int(rng.integers(1, 9)) * 100)
        for day, price in zip(days, prices)
    ]
    rows[0] = ("AAA", days[0], None, None)
    rows[300] = ("AAA", days[300], NAN, 5)
    rows[-2] = ("AAA", days[-2], INF, 5)
    rows += [
        ("aaa", day, round(price / 100, 1), None)
        for day, price in zip(days, prices)
        if day.year != 2016
    ]
    rows += [("FLAT", day, 3.3, 0) for day in days[280:330]]
    return [
        *rows,
        rows[300],
        rows[301],
        ("ONE", days[400], 1.0, 1),
        ("VOID", days[400], None, None),
    ]


def macro_quarters(rng):
    rows = []
    for economy, length in [(1, 44), (2, 2), (3, 9)]:
        values = (
            (100 + np.cumsum(rng.normal(0.5, 1, (length, 12)), axis=0))
            .round(2)
            .astype(object)
        )
        values[:, 7], values[:5, 6] = 2.1, None
        if economy == 1:
            values[9, 0], values[20, 3], values[21, 4] = None, NAN, INF
        quarters = pd.date_range(end="2023-12-31", periods=length, freq="QE")
        rows += [
            (economy, end.date(), end.year, end.quarter, *row)
            for end, row in zip(quarters, values)
        ]
    del rows[30:32]
    return rows


def signal_panels(rng):
    months = pd.date_range("2018-01-01", periods=60, freq="MS").date
    rows = []
    for panel, length in [(1, 60), (2, 7), (3, 40), (4, 4)]:
        cause = (
            rng.integers(20, 90, length + 2) if panel != 3 else np.full(length + 2, 5)
        )
        effect = cause[:-2] + rng.integers(-20, 20, length)
        rows += [
            (panel, month, int(y), 1, None, int(x))
            for month, y, x in zip(months, effect, cause[2:])
        ]
    rows[5] = (*rows[5][:5], None)
    del rows[17]
    return [*rows, (1, dt.date(2019, 1, 15), 50, 1, 1, 60)]


def holiday_dates(rng):
    holidays = [
        ("US", 1, 1, "New Year's Day"),
        ("GB", 1, 1, "New Year's Day"),
        ("US", 1, 2, "Second Day"),
        ("IN", 4, 9, 'F\u00eate of "Kites", Spring'),
        ("US", 5, 31, "May's End"),
        ("US", 12, 24, "Midwinter Eve"),
        ("US", 12, 25, "Midwinter"),
        ("XA", 12, 27, "Elsewhere"),
    ]
    rows = [
        (country, dt.date(year, *date), name)
        for year in range(2012, 2025)
        for country, *date, name in holidays
    ]
    return rows + rows[:9]


def events(rng):
    start = dt.datetime(2024, 3, 10, 1)
    rows = [
        (
            i,
            start + dt.timedelta(seconds=int(rng.integers(0, 60)) * 120 + i % 3 * 50),
            event_type,
            rng.normal(),
        )
        for i, event_type in enumerate(["click", "Click", None] * 40)
    ]
    return [
        *rows,
        rows[0],
        (900, None, "click", 1.0),
        (901, start, "click", NAN),
        (902, start, "view", None),
    ]


def orders(rng):
    start = dt.datetime(1995, 1, 1)
    rows = [
        (
            order_id,
            round(rng.uniform(1e3, 5e5), 2),
            start + dt.timedelta(days=int(rng.integers(0, 900))),
            priority,
        )
        for order_id, priority in enumerate(["1-URGENT", "5-LOW", None] * 40)
    ]
    return [*rows, (900, None, start, "5-LOW"), (901, 5.0, None, "5-LOW")]


def write_all(folder):
    for name in SCHEMAS:
        rng = np.random.default_rng(1)
        rows = globals()[name](rng)
        write(folder, name, [rows[index] for index in rng.permutation(len(rows))])
