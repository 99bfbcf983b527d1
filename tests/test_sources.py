import datetime as dt
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from panelcast import workspace
from panelcast.sources import csv_text, exports, folders, loading
from panelcast.sources.loading import load_exports
from panelcast.sources.series_files import read_series_csv
from panelcast.sources.splits import CsvFolder
from panelcast.sources.store import BatchTable, CsvReport, KeyedTable
from panelcast.sources.tables import read_table
from panelcast.streaming.feeds import stream_csv_folder
from panelcast.streaming.ingest import ingest_weekly_exports
from tests.support import assert_rows, get_executed_plan, to_pandas


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path / "odd [name]"))
    assert table.append(spark.range(2)) == table.append(spark.range(9), batch=0) == 0
    assert table.append(spark.range(1)) == 1
    with pytest.raises(Exception, match="broken"):
        table.append(
            spark.range(9).where(assert_true(col("id") < 8, "broken").isNull())
        )
    assert sorted(BatchTable(spark, table.path).read().collect()) == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]


def test_upserts_keep_latest_row_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], merge_every=3)
    expected = {}
    assert table.current() is None
    for batch_id, keys in enumerate(
        [["a", None], ["b"], [None], ["c"], [], ["a", "c"], ["b"]]
    ):
        table.upsert(
            spark.createDataFrame(
                [(batch_id, key) for key in keys], "value int, key string"
            ),
            batch_id,
        )
        expected.update(dict.fromkeys(keys, batch_id))
        assert sorted(table.current().collect(), key=str) == sorted(
            table.current(batch_id + 1).collect(), key=str
        )
        assert {row.key: row.value for row in table.current().collect()} == expected
    assert sorted(row.value for row in table.current(before=2).collect()) == [0, 0, 1]


def test_compaction_rewrites_old_rows_once_per_level(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], merge_every=3)
    batch_sizes = [
        table.log.read([table.upsert(spark.range(n, n + 1 if n else 100))]).count()
        for n in range(12)
    ]
    assert (
        batch_sizes == [100, 1, 100, 1, 1, 3, 1, 1, 100, 1, 1, 3]
        and table.current().count() == 100
    )


def test_csv_report_round_trips_edge_case_strings(spark, tmp_path):
    texts = [
        "",
        " padded ",
        'a "b", c\\',
        "two\nlines\r\n",
        "#hash",
        "null",
        "\u51ac",
        None,
    ]
    rows = [
        (text, [text] if text else None if text is None else [], 1 / 3)
        for text in texts
    ]
    report_df = spark.createDataFrame(
        rows, "text string, names array<string>, share double"
    )
    assert_rows(
        to_pandas(CsvReport(spark, str(tmp_path), report_df.schema).publish(report_df)),
        rows,
        atol=0,
        rtol=0,
    )


def test_chunked_file_preserves_line_numbers(built, monkeypatch):
    monkeypatch.setattr(csv_text, "LINES_PER_PIECE", 3)
    files_df = read_table(built.spark, built.folder, "interest_exports").drop(
        "file_name"
    )
    assert_rows(to_pandas(exports.extract_export_cells(files_df)), built.cells)


def test_unpack_files_preserves_names_and_content(spark, tmp_path):
    files = [("interest (1) 50%+.csv", "a\r\n\u51ac"), ("b.csv", "b\n")]
    archive_df = spark.createDataFrame(files, "name string, csv_text string")
    assert folders.unpack_files(archive_df, col("name"), str(tmp_path)) == 2
    assert sorted(
        CsvFolder(spark, str(tmp_path)).read().drop("split").collect()
    ) == sorted(files)


def test_incremental_load_ingests_only_new_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    (landing_dir / "empty.csv").touch()
    for count, name in enumerate(["a.csv", "b.csv"], start=1):
        (landing_dir / name).write_text(
            "Topic\n\nWeek,kite\n2023-01-01,5\n2023-01-08,x\n"
        )
        for _ in range(2):
            cells_df, quarantine_df = load_exports(spark, str(landing_dir), output_dir)
            assert (cells_df.count(), quarantine_df.count()) == (count, count + 1)


def test_processed_files_are_not_reopened(spark, tmp_path):
    opened_files = []

    def process(files_df):
        opened_files.extend(row.file_name for row in files_df.collect())
        return []

    for name in ("a.csv", "b.csv", ".hidden.csv", "notes.txt"):
        (tmp_path / name).touch()
        loading.process_new_files(
            CsvFolder(spark, str(tmp_path)), str(tmp_path / "output"), process
        )
    assert opened_files == ["a.csv", "b.csv"]


def test_file_contents_are_not_shuffled(spark, tmp_path):
    plan = get_executed_plan(
        exports.parse_exports(
            CsvFolder(spark, str(tmp_path), exports.TITLE_LINES).read()
        )
    )
    assert "Exchange" not in plan.partition("MapInArrow read(")[0]


def test_stream_quarantines_empty_file_once(spark, tmp_path):
    (tmp_path / "empty.csv").touch()
    for _ in range(2):
        files_df = stream_csv_folder(
            CsvFolder(spark, str(tmp_path), exports.TITLE_LINES),
            str(tmp_path / "arrivals"),
        )
        weekly_df = ingest_weekly_exports(
            files_df.selectExpr("*", "1 AS export_id", "0 AS exported_at"),
            str(tmp_path),
        )
    assert weekly_df.count() == 0
    assert [
        row.problem
        for row in spark.read.parquet(str(tmp_path / "quarantine")).collect()
    ] == ["no_header"]


def test_read_series_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ',a,b\n1/2/1959,"1.5",NaN\n0001-03, 2 ,x\nnever,3,4\n'
    )
    assert read_series_csv(spark, str(tmp_path), "time", ["a", "b"]).collect() == [
        (dt.datetime(1959, 1, 2), 1.5, None),
        (dt.datetime(1901, 3, 1), 2, None),
        (None, 3, 4),
    ]


def test_run_path_uses_configured_checkpoint_dir(spark):
    assert workspace.make_run_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )


def test_scratch_space_cleans_up_only_its_own_checkpoints(spark):
    existing_df = workspace.checkpoint(spark.range(3))
    with workspace.scratch_space(spark) as folder:
        assert workspace.checkpoint(
            spark.range(4)
        ).count() == 4 and workspace.make_run_path(spark, "a").startswith(folder)
        assert list(Path(folder).glob("*/rdd-*"))
    assert (
        existing_df.count(),
        workspace.checkpoint(spark.range(5)).count(),
        Path(folder).exists(),
    ) == (3, 5, False)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
