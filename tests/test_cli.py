import pandas as pd
import pytest

from panelcast.cli import main
from panelcast.plans.catalog import discover_jobs


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines[::2]] == list(discover_jobs())
    assert all(line.strip().endswith(".") for line in lines[1::2])


def test_run_applies_options_and_writes_output(built, tmp_path):
    main(
        [
            "run",
            "sarima_grid_search",
            built.folder,
            "p=[0]",
            "sq=[1]",
            "holdout=6",
            "--output",
            str(tmp_path),
        ]
    )
    result = pd.read_parquet(tmp_path / "result")
    assert set(zip(result.p, result.sq)) == {(0, 1)} and set(result.place) == {
        1,
        2,
        3,
        4,
    }
    assert len(pd.read_parquet(tmp_path / "best_orders")) == result.store_id.nunique()


def test_run_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "kpss_test", "tables", "lags=3"])
    assert "has no option 'lags'" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command, table, text",
    [
        ("load-exports", "interest", "Topic\n\nWeek,kite\n2023-01-01,5"),
        ("load-series", "panel", "Day,x\n1/2/2023,5"),
    ],
)
def test_load_commands_ingest_csv_directory(spark, tmp_path, command, table, text):
    (tmp_path / "a.csv").write_text(text)
    main([command, str(tmp_path), str(tmp_path / "_loaded")])
    assert list(pd.read_parquet(tmp_path / "_loaded" / table).file_name) == ["a.csv"]


def test_study_writes_csv_reports_for_given_years(built, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "reports"
    landing_dir.mkdir()
    for export in (
        built["interest_exports"].query("export_id in (0, 2, 6)").itertuples()
    ):
        (landing_dir / f"interest ({export.export_id}).csv").write_text(export.csv_text)
    holidays_path = f"{built.folder}/holiday_dates.parquet"
    main(
        [
            "study",
            str(landing_dir),
            str(output_dir),
            "--holidays",
            holidays_path,
            "--years",
            "2020",
            "2022",
        ]
    )

    def read_report(name):
        return pd.concat(map(pd.read_csv, output_dir.glob(f"{name}/batch=*/*.csv")))

    assert "sled" in set(
        read_report("rankings").query("grain == 'month' and period_no == 12").keyword
    )
    assert read_report("rejected_input")[["file_name", "problem"]].values.tolist() == [
        ["interest (6).csv", "bad_header"]
    ]
    assert read_report("skipped_keywords")[
        ["keyword", "n", "skip_reason"]
    ].values.tolist() == [["flat", 156, "linear"]]
