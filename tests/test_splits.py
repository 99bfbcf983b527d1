import datetime as dt
import io

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import BufferReader
from pyspark.sql.functions import format_string, octet_length, spark_partition_id

from panelcast.cli import main
from panelcast.plans.outputs import extract_file_number
from panelcast.sources import exports, folders, series_files, splits
from panelcast.sources.loading import load_large_csv
from panelcast.sources.splits import CsvFolder
from panelcast.sources.tables import read_table
from panelcast.sources.typed_csv import parse_typed
from tests import brute_force
from tests.support import assert_rows, to_pandas


@settings(max_examples=300, deadline=None)
@given(st.text("a,é\r\n\n", max_size=40), st.integers(0, 2), st.integers(1, 9))
def test_byte_ranges_cover_file_without_gaps_or_overlap(text, title_lines, length):
    data = text.encode()
    streams = {
        start: io.BufferedReader(BufferReader(data))
        for start in range(0, len(data) + 1, length)
    }
    headers, bodies = zip(
        *(
            splits._read_range(stream, title_lines, start, length)
            for start, stream in streams.items()
        )
    )
    assert len(set(headers)) == 1 and headers[0] + b"".join(bodies) == data
    assert all(body.endswith(b"\n") for body in list(filter(None, bodies))[:-1])


@pytest.mark.parametrize(
    "table, number, title_lines, parse",
    [
        ("interest_exports", "export_id", 2, exports.parse_exports),
        ("series_files", "file_id", 0, series_files.parse_series_files),
    ],
)
def test_parsing_splits_matches_parsing_whole_files(
    built, tmp_path, table, number, title_lines, parse
):
    blank_line_files = [
        (90, "Topic\n\nWeek,a" + "\r\n" * 99 + "2023-01-01,5"),
        (91, "Topic\n\nWeek,a" + "\n" * 99),
    ]
    files_df = read_table(built.spark, built.folder, table).select(number, "csv_text")
    files_df = files_df.union(
        built.spark.createDataFrame([*blank_line_files, (92, "error\n" * 99)])
    )
    folders.unpack_files(
        files_df, format_string("%d.csv", number), str(tmp_path), subfolders=3
    )
    splits_df = CsvFolder(
        built.spark, str(tmp_path), title_lines, split_bytes=37
    ).read()
    assert splits_df.count() > 3 * files_df.count()
    assert_rows(
        to_pandas(
            parse(splits_df.select(extract_file_number(number), "split", "csv_text"))
        ),
        to_pandas(parse(files_df)),
    )


def test_parallel_read_of_single_file_preserves_line_numbers(spark, tmp_path):
    path = tmp_path / "one [large] file.csv"
    path.write_text(
        "﻿Title\n\nname,number\n"
        + "".join(f"冬{n},{n}\r\n" for n in range(4, 5000))
        + "last,x"
    )
    sizes = splits.read_file(spark, str(path), 2, 1000).select(
        spark_partition_id(), octet_length("csv_text")
    )
    partition_ids, lengths = zip(*sizes.collect())
    assert len(set(partition_ids)) > 1 and max(lengths) < 1100
    for _ in range(2):
        loaded = load_large_csv(
            spark,
            str(path),
            str(tmp_path),
            "number int, name string",
            2,
            split_bytes=1000,
        )
        assert sorted(loaded[0].collect()) == [(n, n, f"冬{n}") for n in range(4, 5000)]
        assert loaded[1].collect() == [(5000, None, "last", "bad_number", "last,x")]


def test_parse_typed_reports_first_error_per_line(spark):
    timestamp = dt.datetime(2013, 3, 10, 2, 30, 0, 500)
    # Synthetic input: one valid line, then a different malformed case on each line.
    cases = {
        '1,"2013-03-10 02:30:00.0005", 1e3 ,"a, ""b""",': (
            1,
            timestamp,
            1000.0,
            'a, "b"',
            None,
            "ok",
        ),
        "2,2013-03-10 02:30:00.0005,1": (None, None, None, None, None, "bad_width"),
        "3,,,,": (3, None, None, None, None, "bad_time"),
        "4,2013-02-30 00:00:00,1,,7": (4, None, 1.0, None, 7, "bad_time"),
        "x,2013-03-10T02:30:00.0005,,,": (None, timestamp, None, None, None, "missing"),
        "6,2013-03-10 02:30:00.0005,NaN,,": (
            6,
            timestamp,
            None,
            None,
            None,
            "bad_number",
        ),
        "7,2013-03-10 02:30:00.0005,-Infinity,,": (
            7,
            timestamp,
            None,
            None,
            None,
            "bad_number",
        ),
        "8,2013-03-10 02:30:00.0005,1,,1.5": (
            8,
            timestamp,
            1.0,
            None,
            None,
            "bad_number",
        ),
    }
    file_df = spark.createDataFrame(
        [("\n".join(['id, at,"x",note,lane', "", *cases, ""]),)], "csv_text string"
    )
    parsed_df = parse_typed(
        file_df,
        "id long, at timestamp_ntz, x double, note string, lane int",
        optional=["lane"],
    )
    assert sorted(parsed_df.collect()) == [
        (line_no, *row, line) for line_no, (line, row) in enumerate(cases.items(), 3)
    ]
    assert {
        row.status for row in parse_typed(file_df, "id long, absent int").collect()
    } == {"bad_header"}
    with pytest.raises(ValueError, match="status"):
        parse_typed(file_df, "status string")


def test_subfolders_are_listed_in_parallel(spark, tmp_path):
    expected = [
        "top.csv",
        *(f"{year}/{month}/a b.csv" for year in range(12) for month in range(2)),
    ]
    for name in [
        *expected,
        "_hidden/a.csv",
        "1/.a.csv",
        "1/notes.txt",
        "reports/a.csv",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    (tmp_path / "1" / "loop").symlink_to(tmp_path)
    files_df = folders.list_files(
        spark, f"{tmp_path}/", except_in=str(tmp_path / "reports")
    )
    assert sorted(files_df.collect()) == sorted((name, len(name)) for name in expected)
    assert (
        max(
            row["count"]
            for row in files_df.groupBy(spark_partition_id()).count().collect()
        )
        < len(expected) - 1
    )


def test_cli_loads_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Title\nday,x\n1/2/2023,5\nnever,6\n")
    options = [
        "--schema",
        "day date, x int",
        "--title-lines",
        "1",
        "--layouts",
        "%-m/%-d/%Y",
    ]
    main(["load-file", str(tmp_path / "a.csv"), str(tmp_path), *options])
    assert pd.read_parquet(tmp_path / "rows").values.tolist() == [
        [3, dt.date(2023, 1, 2), 5, 0]
    ]


def test_cli_trends_writes_reports_and_skips_processed_files(spark, tmp_path):
    days = pd.date_range("2023-01-01", periods=40)
    lines = [
        f"{day:%Y-%m-%d},{2 * n + n % 3},x,{'' if n else 5}"
        for n, day in enumerate(days)
        if n != 35
    ]
    (tmp_path / "daily.csv").write_text(
        "\n".join(["Topic", "", "Day,kite: (All),junk,once", *lines])
    )
    (tmp_path / "weekly.csv").write_text("Topic\n\nWeek,kite\n2023-01-01,5")
    for _ in range(2):
        main(
            [
                "trends",
                str(tmp_path),
                str(tmp_path / "reports"),
                "--horizons",
                "14",
                "90",
                "--invert",
            ]
        )

    def read_report(name):
        files = (tmp_path / "reports" / name).glob("batch=*/*.csv")
        return pd.concat(part for part in map(pd.read_csv, files) if len(part))

    y = [2 * n + n % 3 for n in [*range(35), 34, *range(36, 40)]]
    recent_score = brute_force.trend_score(y[-14:], 6.25, -1)[3]
    full_score = brute_force.trend_score(y, 1600, -1)[3]
    assert_rows(
        read_report("scores")[["horizon", "n", "score"]],
        [(14, 14, recent_score), (90, 40, full_score)],
    )
    assert set(zip(read_report("scores").keyword, read_report("scores").last_day)) == {
        ("kite", "2023-02-09")
    }
    assert_rows(
        read_report("skipped_keywords")[["keyword", "skip_reason"]],
        [("junk", "no_values"), ("once", "too_short")],
    )
    rejected = read_report("rejected_input").query("problem != 'bad_cell'")
    assert rejected[["file_name", "problem"]].values.tolist() == [
        ["weekly.csv", "other_grain"]
    ]
