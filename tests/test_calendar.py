import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from panelcast.functions import datetimes
from panelcast.functions.frequencies import frequency
from panelcast.operators import custom, holidays, panel, resample
from panelcast.sources.generators import date_range, gaussian_noise
from tests.support import assert_rows, from_pandas, to_pandas

HOLIDAYS = [
    dt.date(1969, 12, 31),
    dt.date(1970, 1, 1),
    dt.date(1970, 1, 2),
    dt.date(1970, 7, 4),
    dt.date(1971, 3, 1),
]

# Maps each frequency alias to the pandas rule with the same periods and labels.
RULES = {
    **{
        alias: alias
        for alias in "B D W MS SMS BMS QS BQS YS BYS ME SME BME QE BQE YE BYE h 6h 30min".split()
    },
    **{
        "M": "ME",
        "Q": "QE",
        "A": "YE",
        "AS": "YS",
        "BA": "BYE",
        "H": "h",
        "20T": "20min",
    },
    "C": pd.offsets.CustomBusinessDay(holidays=HOLIDAYS),
    "CBM": pd.offsets.CustomBusinessMonthEnd(holidays=HOLIDAYS),
    "CBMS": pd.offsets.CustomBusinessMonthBegin(holidays=HOLIDAYS),
}


@pytest.fixture(scope="module")
def readings():
    """Return readings that span the Unix epoch and include a leap day and a long gap."""
    times = pd.date_range("1968-02-20", "1971-04-10", freq="457min")
    times = times[(times < "1969-02-01") | (times > "1969-08-20")]
    return pd.DataFrame(
        {"key": "a", "time": times, "x": np.arange(len(times), dtype=float)}
    )


@pytest.mark.parametrize("alias", RULES)
def test_resample_matches_pandas(spark, readings, alias):
    df = from_pandas(spark, readings)
    freq = frequency(alias, HOLIDAYS)
    actual = resample.resample(df, ["key"], "time", freq, {"x": avg("x")}, label="time")
    expected = readings.set_index("time").x.resample(RULES[alias]).mean()
    expected = expected[expected.first_valid_index() : expected.last_valid_index()]
    assert_rows(to_pandas(actual.drop("key")), expected.reset_index())


@pytest.mark.parametrize(
    "alias, rule", [("S", "s"), ("250L", "250ms"), ("7000U", "7000us")]
)
def test_high_frequency_resample_matches_pandas(spark, alias, rule):
    start = dt.datetime(2021, 3, 14, 2, 30)
    ticks = pd.DataFrame(
        {"key": 1, "time": pd.date_range(start, periods=50, freq="333333us"), "x": 1.0}
    )
    freq = frequency(alias, origin=start)
    actual = resample.resample(
        from_pandas(spark, ticks), ["key"], "time", freq, {"x": avg("x")}
    )
    expected = ticks.set_index("time").x.resample(rule, origin="start").mean()
    assert_rows(to_pandas(actual), [(1, *row) for row in expected.items()])


@pytest.mark.parametrize("alias, rule", [("7T", "7min"), ("5H", "5h"), ("3D", "3D")])
def test_intervals_not_dividing_a_day_use_start_day_origin_per_series(
    spark, readings, alias, rule
):
    panel_pdf = pd.concat(
        [
            readings[4:40],
            readings[8:50].assign(key=None),
            readings[-30:].assign(key="c"),
        ]
    )
    series = panel_pdf.set_index("time").groupby("key", dropna=False).x
    expected = [
        (None if pd.isna(key) else key, *row)
        for key, x in series
        for row in x.resample(rule).mean().items()
    ]
    df = from_pandas(spark, panel_pdf)
    aggregations = {"x": avg("x")}
    assert_rows(
        to_pandas(resample.resample(df, ["key"], "time", alias, aggregations)), expected
    )
    assert_rows(
        to_pandas(
            resample.resample_many(df, ["key"], "time", [alias], aggregations).drop(
                "freq"
            )
        ),
        expected,
    )
    custom_df = custom.resample_apply(
        df, ["key"], "time", "x", alias, pd.Series.mean, "double"
    )
    assert_rows(to_pandas(custom_df.drop("n")), expected)


def test_business_hour_shifts_match_pandas(spark):
    times = pd.DataFrame(
        {"time": pd.date_range("2021-03-11", "2021-03-17", freq="30min")}
    )
    steps = (-17, -8, -1, 0, 1, 3, 8, 41)
    actual = from_pandas(spark, times).withColumns(
        {str(k): datetimes.shift_time("time", k, "BH") for k in steps}
    )

    def add_business_hours(time, hours):
        for _ in range(max(abs(hours), 1)):
            time += pd.offsets.BusinessHour(int(np.sign(hours)))
        return time

    expected = {
        str(k): [add_business_hours(time, k) for time in times.time] for k in steps
    }
    assert_rows(to_pandas(actual), times.assign(**expected))


@pytest.mark.parametrize("how", ["outer", "left", "inner"])
def test_align_tables_matches_pandas_merge(spark, readings, how):
    panel_pdf = readings[:10].assign(key=["a", None] * 5)
    left = panel_pdf[:6]
    right = panel_pdf[3:].rename(columns={"x": "y"})
    actual = panel.align_tables(
        from_pandas(spark, left), [from_pandas(spark, right)], ["key", "time"], how
    )
    assert_rows(to_pandas(actual), left.merge(right, how))


@pytest.mark.parametrize(
    "year, wrap, weeks",
    [(2019, False, []), (2019, True, [51, 52]), (2020, True, [1, 52, 53])],
)
def test_holiday_lookahead_can_wrap_into_next_year(spark, year, wrap, weeks):
    rows = [
        ("XA", day, "Opening Day") for day in (dt.date(2020, 1, 1), dt.date(2021, 1, 6))
    ]
    calendar_df = spark.createDataFrame(
        rows, "country string, holiday_date date, holiday_name string"
    )
    actual = holidays.attach_holidays(
        spark.range(1, 54), col("id"), calendar_df, year, ["XA"], wrap=wrap
    )
    assert sorted(row.id for row in actual.collect() if row.holidays) == weeks


@pytest.mark.parametrize("stretch", [1, 2, 5, 100])
def test_chunked_densify_matches_unchunked(spark, stretch):
    periods = [-7, -5, -1, 0, 4, 5, 9, 31, 34]
    rows = [
        (key, period, None if period % 5 in (3, 4) else period, 1)
        for key in ("a", None)
        for period in periods
    ]
    rows = spark.createDataFrame(
        [*rows, ("b", 4, 1, 1)], "key string, period long, price long, trades long"
    )
    unchunked, chunked = (
        resample.densify(rows, ["key"], {"trades": 0}, ["price"], size)
        for size in (None, stretch)
    )
    assert unchunked.count() == 2 * 42 + 1
    assert_rows(to_pandas(chunked), to_pandas(unchunked))


@pytest.mark.parametrize("alias", ["", "N", "0T", "2W", "fortnight"])
def test_rejects_unsupported_frequency(alias):
    with pytest.raises(ValueError, match="unsupported frequency"):
        frequency(alias)


@pytest.mark.parametrize("alias", ["D", "H", "W", "M", "MS", "Q", "B", "BME", "SME"])
def test_shift_time_matches_pandas(spark, readings, alias):
    steps = (-3, -1, 1, 2)
    shifted = {str(k): datetimes.shift_time("time", k, alias) for k in steps}
    actual = from_pandas(spark, readings).withColumns(shifted).select("x", *shifted)
    expected = {
        str(k): pd.DatetimeIndex(readings.time).shift(k, RULES[alias]) for k in steps
    }
    assert_rows(
        to_pandas(actual), pd.DataFrame({"x": readings.x, **expected}), key=["x"]
    )


def test_format_time_matches_strftime_and_round_trips(spark):
    times = pd.DataFrame(
        {"time": pd.date_range("2021-03-13 01:02:03", periods=60, freq="85min")}
    )
    text_format = "%A %a %B %b %d %-d %m %-m %Y %y %j, %H %I:%M:%S %p"
    numeric_format = "%Y--%-d-%m at %H.%M.%S"
    actual = from_pandas(spark, times).select(
        datetimes.format_time("time", text_format).alias("text"),
        datetimes.parse_time(
            datetimes.format_time("time", numeric_format), "%Y", numeric_format
        ).alias("time"),
    )
    assert_rows(
        to_pandas(actual), times.assign(text=times.time.dt.strftime(text_format))
    )


def test_make_time_and_add_duration(spark):
    start = datetimes.make_time(2020, 1, 2, 13, 30, 15)
    columns = datetimes.add_duration(start, col("id"), "s"), datetimes.make_time(
        2021, 2, col("id") + 28
    )
    assert spark.range(2).select(*columns).collect() == [
        (dt.datetime(2020, 1, 2, 13, 30, 15), dt.datetime(2021, 2, 28)),
        (dt.datetime(2020, 1, 2, 13, 30, 16), None),
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"start": "2020-01-01", "periods": 7},
        {"start": "2017-08-01", "end": "2018-10-31", "freq": "h"},
        {"start": "2018-06-01", "end": "2018-06-22", "freq": "7D"},
        {"start": "2018-06-02", "end": "2019-01-15", "freq": "MS"},
        {"start": "2018-06-02", "end": "2019-01-15", "freq": "ME"},
        {"start": "2018-06-02", "periods": 4, "freq": "B"},
        {"start": "2018-06-02", "end": "2018-06-01"},
    ],
)
def test_date_range_matches_pandas(spark, options):
    assert sorted(to_pandas(date_range(spark, **options)).label) == list(
        pd.date_range(**options)
    )


def test_date_range_can_exclude_end(spark):
    assert (
        date_range(
            spark, "2018-06-01", "2018-06-22", freq="7D", include_end=False
        ).count()
        == 3
    )


def test_noise_is_normal_and_independent_of_partitioning(spark):
    noise = gaussian_noise("id", mean=150, std=10, seed=3).alias("x")
    pdf, partitioned_pdf = (
        to_pandas(spark.range(20_000, numPartitions=count).select("id", noise))
        for count in (1, 7)
    )
    assert_rows(pdf, partitioned_pdf, atol=0, rtol=0)
    assert (pdf.x.mean(), pdf.x.std(), pdf.x.kurt(), pdf.x.autocorr()) == pytest.approx(
        (150, 10, 0, 0), abs=0.2
    )
