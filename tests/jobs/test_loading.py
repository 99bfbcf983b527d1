import re

import pandas as pd

from panelcast.plans import loading
from tests import brute_force
from tests.support import assert_rows

TIME_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d{4}--\d\d?-\d\d?": "%Y--%d-%m",
    r"\d{4}-\d\d": "%Y-%m",
}


def test_interest_export_load(tables):
    assert_rows(
        tables.run(loading.interest_export_load),
        tables.cells.drop(columns="exported_at"),
    )


def parse_cell(header, fields, col_idx):
    if len(fields) != len(header):
        return None, None, "bad_width"
    raw_time = (
        "19" + fields[0][2:] if re.fullmatch(r"000[1-9]-\d\d", fields[0]) else fields[0]
    )
    timestamp = next(
        filter(
            None,
            (brute_force.parse_time(raw_time, *fmt) for fmt in TIME_FORMATS.items()),
        ),
        None,
    )
    if timestamp is None:
        return None, None, "bad_time"
    if re.fullmatch(r"-?\d+(\.\d+)?", fields[col_idx]):
        return timestamp, float(fields[col_idx]), "ok"
    return timestamp, None, "bad_number" if fields[col_idx] else "missing"


def test_series_file_load(tables):
    expected = []
    for file in tables["series_files"].itertuples():
        header, *lines = (
            [field.strip(" ") for field in line]
            for line in brute_force.parse_csv_lines(file.csv_text)
        )
        for line_no, fields in enumerate(lines, start=2):
            for idx in range(1, len(header) if fields else 0):
                expected.append(
                    (
                        file.file_id,
                        line_no,
                        idx + 1,
                        header[idx],
                        *parse_cell(header, fields, idx),
                    )
                )
    assert_rows(tables.run(loading.series_file_load), expected)


def test_interest_history_upsert(tables):
    def get_latest_records(records):
        return {
            (keyword, week): (value, ts) for ts, value, keyword, week in sorted(records)
        }

    history = tables["search_interest"].dropna()[
        ["fetched_at", "interest", "keyword", "week_date"]
    ]
    exports = tables.cells.query("grain == 'Week'")[
        ["exported_at", "interest", "keyword", "period_date"]
    ]
    history, exports = (
        list(df.itertuples(index=False, name=None)) for df in (history, exports)
    )
    existing = get_latest_records(history)
    expected = [
        (
            *key,
            value,
            ts,
            (
                "inserted"
                if key not in existing
                else "kept" if existing[key][0] == value else "updated"
            ),
        )
        for key, (value, ts) in get_latest_records(history + exports).items()
    ]
    assert_rows(tables.run(loading.interest_history_upsert), expected)


def test_rejected_exports_are_quarantined_with_a_reason(built, tmp_path):
    built.run(loading.interest_export_load, output_dir=str(tmp_path))
    quarantine = pd.read_parquet(tmp_path / "quarantine")
    assert all(
        (tmp_path / "files" / name).is_file() for name in set(quarantine.file_name)
    )
    quarantine["file_name"] = quarantine.file_name.str.rpartition("/")[2]
    files = quarantine[quarantine.line_no.isna()]
    assert dict(zip(files.file_name, files.problem)) == {
        "5.csv": "no_header",
        "6.csv": "bad_header",
        "7.csv": "no_data",
        "8.csv": "bad_header",
        "9.csv": "other_grain",
        "10.csv": "no_keywords",
    }
    lines = quarantine[(quarantine.file_name == "4.csv") & quarantine.column_no.isna()]
    assert dict(zip(lines.line_no, lines.problem)) == {
        8: "bad_date",
        9: "bad_date",
        11: "bad_width",
        14: "bad_width",
    }
    assert {"101", "-1", "n/a", "4.5", " 6", ""} <= set(
        quarantine[quarantine.problem == "bad_cell"].raw
    )


def test_invalid_cells_are_quarantined_with_raw_line(built, tmp_path):
    cells = built.run(loading.series_file_load, output_dir=str(tmp_path))
    assert len(pd.read_parquet(tmp_path / "panel")) == (cells.status == "ok").sum()
    assert {"A footer", "2015-02-30,1,2"} <= set(
        pd.read_parquet(tmp_path / "quarantine").line
    )
