import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from panelcast.llm import exact_dedup, golomb, queries
from tests.llm.support import (
    assert_retained_rows,
    collect_by_id,
    make_documents,
    random_text,
    collect_sorted,
    run_duckdb_query,
)

LONG_TEXT = random_text("long", 200_000)
TEXTS = {
    **{doc_id: random_text(doc_id, 8) for doc_id in range(100, 200)},
    **dict.fromkeys(range(200, 300), "a flood of copies"),
    1: "one two",
    2: "one\ttwo\r\n",
    3: " onetwo\v\f",
    4: "One two",
    5: "one two",
    6: None,
    7: "",
    8: " \n",
    9: "é😀 ",
    10: " é😀",
    11: LONG_TEXT,
    12: LONG_TEXT + " ",
    13: LONG_TEXT + ".",
}


@settings(deadline=None)
@given(st.lists(st.integers(0, 1 << 62), max_size=60))
def test_golomb_round_trip(values):
    assert golomb.decode(
        golomb.encode(np.array(sorted(values), np.int64))
    ).tolist() == sorted(values)


def test_golomb_bits_per_value_is_within_two_of_log2_mean_gap():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 12, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 14


@pytest.mark.parametrize(
    "spare_bits", [0, 10], ids=["many collisions", "few collisions"]
)
def test_duplicate_groups_match_sql(spark, spare_bits):
    docs_df = make_documents(spark, TEXTS)
    actual = collect_sorted(
        exact_dedup.find_duplicate_groups(docs_df, spare_bits=spare_bits)
    )
    assert actual == run_duckdb_query(
        queries.EXACT_DUPLICATES_SQL, documents=docs_df.select("doc_id", "text")
    )
    assert [row[1] for row in actual[:13]] == [2, 2, 2, 4, 5, 8, 8, 8, 9, 9, 12, 12, 13]
    assert_retained_rows(
        exact_dedup.drop_duplicates(docs_df, spare_bits=spare_bits),
        docs_df,
        [row[0] for row in actual if row[3]],
    )


@pytest.mark.parametrize(
    "sender", [0, 1, 99], ids=["at home", "moved", "in a new partition"]
)
def test_only_duplicate_texts_are_candidates_in_any_partition(spark, sender):
    texts = [random_text(i % 50, 5).encode() for i in range(60)]
    first_df = (
        spark.createDataFrame(pa.table({"text": texts}))
        .coalesce(1)
        .withColumn("sender", lit(0))
    )
    second_df = (
        spark.createDataFrame(pa.table({"text": texts[10:12]}))
        .coalesce(1)
        .withColumn("sender", lit(1))
    )
    exchange = exact_dedup._exchange_fingerprints(
        first_df.union(second_df).repartitionById(2, col("sender")), 20
    )
    [(_, _, candidate_mask)] = exchange.screen(
        iter([pa.record_batch({"text": texts, "sender": [sender] * 60})])
    )
    assert np.flatnonzero(candidate_mask).tolist() == [*range(12), *range(50, 60)]


def test_merges_partial_groups_when_task_buffer_overflows(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "PILE_BYTES", 0)
    docs_df = make_documents(spark, dict.fromkeys(range(4), LONG_TEXT), partitions=1)
    assert {
        (row.keep_id, row.group_size)
        for row in exact_dedup.find_duplicate_groups(docs_df).collect()
    } == {(0, 4)}


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_documents(spark, [(1, "a"), (1, "a"), (2, "a"), (None, "b")])
    assert {
        doc_id: row.group_size
        for doc_id, row in collect_by_id(
            exact_dedup.find_duplicate_groups(docs_df)
        ).items()
    } == {1: 2, 2: 2}
    assert_retained_rows(exact_dedup.drop_duplicates(docs_df), docs_df, [1])
    assert exact_dedup.find_duplicate_groups(make_documents(spark, [])).collect() == []


def test_job_matches_sql(spark, corpus):
    expected = run_duckdb_query(
        queries.EXACT_DUPLICATES_SQL,
        documents=spark.read.parquet(f"{corpus}/documents.parquet"),
    )
    assert collect_sorted(queries.exact_duplicates(spark, corpus)) == expected
