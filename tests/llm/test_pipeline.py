"""All documents, insults and benchmark items in this module are synthetic test data."""

import re
from pathlib import Path

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import make_documents, random_text, table
from tests.llm.test_toxicity import labels, sentence

BENCHMARK_ITEM = f"{random_text('question', 25)}? {random_text('answer', 6)}"
ARTICLE = random_text("article", 300)
LABELLED_TEXTS = {
    doc_id: sentence(doc_id, "blockhead" if doc_id % 4 == 0 else None)
    for doc_id in range(200)
}
INJECTED_TEXTS = {
    300: ARTICLE,
    301: ARTICLE.replace(" ", "  "),
    302: f"{ARTICLE} with another ending",
    303: f"{random_text('before', 80)} {BENCHMARK_ITEM}",
    304: f"{ARTICLE}. You blockhead.",
    305: None,
    306: "",
    307: random_text("long", 40_000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        *LABELLED_TEXTS.items(),
        *INJECTED_TEXTS.items(),
        (1, LABELLED_TEXTS[1]),
        (None, "no id"),
    ]
    make_documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    labels(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in LABELLED_TEXTS]
    ).write.parquet(f"{path}/labels.parquet")
    table(
        spark, item_id=(pa.int64(), [1]), text=(pa.string(), [BENCHMARK_ITEM])
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_removes_expected_documents(spark, folder, tmp_path):
    sequences = corpus_pipeline.run(spark, folder, str(tmp_path)).collect()
    removed_by_stage = {
        "toxicity": {304, *range(0, 200, 4)},
        "exact_dedup": {300, 306, None},
        "jaccard_join": {302},
        "decontamination": {303},
    }
    remaining_ids = {*LABELLED_TEXTS, *INJECTED_TEXTS, None}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / name))
        remaining_ids -= removed_by_stage[name]
        assert {row.doc_id for row in stage_df.collect()} == remaining_ids, name
        assert (
            stage_df.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        )
    assert sorted(
        doc_id
        for row in sequences
        for doc_id, start in zip(row.doc_ids, row.starts)
        if not start
    ) == sorted(remaining_ids)


def test_interrupted_run_resumes_from_failed_stage(
    spark, folder, tmp_path, monkeypatch
):
    calls = []

    def flaky_stage(spark, docs, sf_dir):
        calls.append(len(calls))
        return docs.filter(
            f"assert_true({len(calls)} != 2 OR doc_id != 307, 'interrupted') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    with pytest.raises(Exception, match="interrupted"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    assert (
        corpus_pipeline.run(spark, folder, str(tmp_path)).count()
        == len(LABELLED_TEXTS) + len(INJECTED_TEXTS) + 2
    )
    assert len(calls) == 3


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, make_documents(spark, []), folder).collect() == []


def test_readme_example_runs(spark, folder, tmp_path):
    examples = re.findall(
        r"```python\n(.*?)```",
        (Path(__file__).parents[2] / "README.md").read_text(),
        re.DOTALL,
    )
    tables = {"docs": "documents", "labels": "labels", "test_items": "benchmark"}
    namespace = {
        name: spark.read.parquet(f"{folder}/{table_name}.parquet")
        for name, table_name in tables.items()
    }
    namespace |= {"spark": spark, "folder": str(tmp_path)}
    exec(examples[-1], namespace)
    assert namespace["sequences"].count() > 0
