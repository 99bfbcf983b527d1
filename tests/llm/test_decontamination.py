"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import re
from collections import Counter
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import udf

from panelcast.llm import bm25, decontamination, queries
from panelcast.llm.decontamination import Benchmark, LeakRule, find_leaks
from tests.llm.support import (
    assert_retained_rows,
    collect_by_id,
    make_documents,
    random_text,
    collect_sorted,
    table,
    with_conflicting_columns,
    words,
)

QUESTIONS = {
    item_id: random_text(f"question {item_id}", 30) for item_id in range(12)
} | {20: random_text("q", 7), 21: random_text("l", 400)}
ANSWERS = {
    item_id: random_text(f"answer {item_id}", 2 if item_id == 20 else 8)
    for item_id in QUESTIONS
}


def make_benchmark(spark, items):
    ids, questions, answers = zip(*items) if items else ((), (), ())
    items_df = table(
        spark,
        item_id=(pa.int64(), ids),
        text=(pa.string(), questions),
        answer=(pa.string(), answers),
    )
    return Benchmark(with_conflicting_columns(items_df), answer_col="answer")


def sample_benchmark(spark):
    return make_benchmark(
        spark,
        [(item_id, QUESTIONS[item_id], ANSWERS[item_id]) for item_id in QUESTIONS],
    )


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [1, 150, 400])
def test_block_max_search_matches_exhaustive_scoring(
    block_size, threshold, monkeypatch
):
    monkeypatch.setattr(bm25, "CELLS_AT_ONCE", 500)
    rng = np.random.default_rng(block_size)
    impacts = rng.integers(1, 100, (40, 70)) * (
        rng.random((40, 70)) < np.linspace(0.02, 0.8, 40)[:, None]
    )
    impacts[:, 69] = 1
    query_terms = rng.random((90, 40)) < 0.25
    index = bm25.BlockMaxIndex(
        *np.nonzero(impacts), impacts[impacts > 0], threshold, block_size
    )
    scores = query_terms @ impacts
    expected = [
        (query, entry, scores[query, entry])
        for query, entry in zip(*np.nonzero(scores >= threshold))
    ]
    assert (
        expected
        and sorted(zip(*index.search(*np.tile(np.nonzero(query_terms), 2)))) == expected
    )


def test_detects_injected_leaks_and_ignores_near_misses(spark):
    def item_text(item_id):
        return f"{QUESTIONS[item_id]}? {ANSWERS[item_id]}"

    edited_words = item_text(3).split()
    edited_words[15] = "changed"
    texts = {
        100
        + offset: f"{random_text(offset, offset)} {item_text(0)} {random_text('after', 90)}"
        for offset in range(0, 200, 7)
    }
    texts |= {
        1: item_text(1).upper().replace(" ", ",\n"),
        2: f"Question: {QUESTIONS[2]} {random_text('working', 25)} Answer: {ANSWERS[2]}",
        3: " ".join(edited_words),
        4: QUESTIONS[4],
        5: f"{random_text('long', 150_000)} {item_text(5)} {item_text(6)}",
        6: " ".join(sorted(item_text(7).split())),
        7: " ".join(item_text(8).split()[:10]),
        8: QUESTIONS[20],
        9: item_text(20),
        10: f"{random_text('before', 33)} {item_text(21)}",
        11: random_text("clean", 3000),
    }
    leaks_df = find_leaks(make_documents(spark, texts), sample_benchmark(spark)).drop(
        "score", "retrieved_by"
    )
    expected = [
        (1, 1, 1, 1),
        (2, 2, 1, 1),
        (3, 3, 29 / 30, 1),
        (4, 4, 1, 0),
        (5, 5, 1, 1),
        (5, 6, 1, 1),
    ]
    expected += [
        (9, 20, 1, 1),
        (10, 21, 1, 1),
        *((doc_id, 0, 1, 1) for doc_id in texts if doc_id >= 100),
    ]
    assert collect_sorted(leaks_df) == expected


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(ngram=3, min_overlap=0.3, min_words_alone=6)]
)
def test_leaks_match_brute_force(spark, rule):
    sizes = [
        (13, 50),
        (14, 300),
        (50, 13),
        (12, 50),
        (30, 30),
        (10, 10),
        (20, 2),
        (3, 3),
        (26, 0),
    ]
    items = [
        (
            words(f"asked {item_id}", question_len),
            words(f"answered {item_id}", answer_len),
        )
        for item_id, (question_len, answer_len) in enumerate(sizes)
    ]
    docs = []
    for question, answer in items:
        halves = [part[: max(5, (len(part) + 1) // 2)] for part in (question, answer)]
        scattered = [
            word
            for start in (0, 5, 10)
            for word in question[start : start + 5] + words(start, 300)
        ]
        for excerpt in (question, answer, *halves, halves[0] + halves[1], scattered):
            docs.append(
                words(len(docs), 3 * len(docs))
                + excerpt
                + words("after", len(docs) % 2 * 90)
            )

    def count_covered_words(part, doc):
        size = min(rule.ngram, len(part))
        doc_ngrams = {tuple(doc[start : start + size]) for start in range(len(doc))}
        match_starts = [
            start
            for start in range(len(part) - size + 1)
            if tuple(part[start : start + size]) in doc_ngrams
        ]
        return len({start + offset for start in match_starts for offset in range(size)})

    expected = []
    for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items)):
        counts = [(count_covered_words(part, doc), len(part)) for part in item]
        qualifying_counts = [
            count for count, length in counts if count >= rule.min_overlap * length
        ]
        if (
            len(qualifying_counts) == 2
            or max(qualifying_counts, default=0) >= rule.min_words_alone
        ):
            expected.append(
                (
                    doc_id,
                    item_id,
                    *(count / length if length else None for count, length in counts),
                )
            )
    benchmark = make_benchmark(
        spark, [(item_id, *map(" ".join, item)) for item_id, item in enumerate(items)]
    )
    leaks_df = find_leaks(
        make_documents(spark, enumerate(map(" ".join, docs))), benchmark, rule=rule
    )
    assert collect_sorted(leaks_df.drop("score", "retrieved_by")) == expected
    retrieval_outcomes = {
        (row.retrieved_by, row.score >= rule.min_score) for row in leaks_df.collect()
    }
    assert retrieval_outcomes == {("bm25", True), ("ngrams", False)}


def test_leak_below_score_threshold_reports_actual_score(spark):
    question, answer = (
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in (("q", 15), ("a", 45))
    )
    leaks_df = find_leaks(
        make_documents(spark, {1: question}),
        make_benchmark(spark, [(7, question, answer)]),
    )
    assert collect_sorted(leaks_df) == [
        (1, 7, pytest.approx(0.25, abs=1e-4), 1, 0, "ngrams")
    ]


@pytest.mark.parametrize(
    "shard_words", [1_000_000, 40], ids=["one shard", "three shards"]
)
def test_bm25_scores_use_global_statistics_across_shards(spark, shard_words):
    items = [f"the the of {random_text(i, 15 + 10 * i)}".split()[i:] for i in range(4)]
    doc_frequency = Counter(word for item in items for word in set(item))
    mean_length = sum(map(len, items)) / 4

    def bm25_score(query, item):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / mean_length)
        term_counts = {word: item.count(word) for word in set(query)}
        return sum(
            math.log(5 / (doc_frequency[word] + 0.5)) * tf / (tf + length_norm)
            for word, tf in term_counts.items()
        )

    docs_df = make_documents(
        spark, {doc_id: " ".join(item[:-4]) for doc_id, item in enumerate(items)}
    )
    benchmark = make_benchmark(
        spark, [(item_id, " ".join(item), None) for item_id, item in enumerate(items)]
    )
    leaks = sorted(find_leaks(docs_df, benchmark, shard_words=shard_words).collect())
    assert [row.score for row in leaks] == pytest.approx(
        [bm25_score(item[:-4], item) / bm25_score(item, item) for item in items],
        abs=1e-4,
    )
    assert {row.answer_overlap for row in leaks} == {None}


def test_shards_are_built_on_executors_and_share_one_scan(spark, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        rows_read.add(1)
        return text

    docs_df = make_documents(spark, {i: QUESTIONS[i] for i in range(12)}).withColumn(
        "text", count_reads("text")
    )
    monkeypatch.setattr(
        type(docs_df), "toArrow", lambda _: pytest.fail("the items were collected")
    )
    leaks_df = find_leaks(docs_df, sample_benchmark(spark), shard_words=100)
    assert collect_sorted(leaks_df.select("doc_id", "item_id")) == [
        (i, i) for i in range(12)
    ]
    assert rows_read.value == 12


@pytest.mark.parametrize(
    ("text", "answer"),
    [
        ("A. B? C. D.", "C. D."),
        ("A b. C d.\n", "C d."),
        ("A\nb 1.5", "b 1.5"),
        ("Why?", ""),
    ],
)
def test_splits_item_text_without_answer_column(spark, text, answer):
    items_df = table(spark, 1, text=(pa.string(), [text]))
    parts = items_df.select(
        *decontamination._split_question_answer(Benchmark(items_df))
    ).first()
    assert "".join(parts) == text and parts[1].strip() == answer


def test_handles_nulls_duplicates_and_empty_input(spark):
    benchmark = make_benchmark(
        spark,
        [(1, None, None), (2, "too short", ""), *[(None, QUESTIONS[0], None)] * 2],
    )
    docs_df = make_documents(
        spark,
        [
            (1, None),
            (2, ""),
            *[(3, "too short")] * 2,
            *[(4, QUESTIONS[0])] * 2,
            (None, "x"),
        ],
    )
    report = collect_by_id(decontamination.contamination_report(docs_df, benchmark))
    assert {
        doc_id: (row.contaminated, row.n_items) for doc_id, row in report.items()
    } == {
        **dict.fromkeys((1, 2, 3), (False, 0)),
        4: (True, 1),
    }
    assert_retained_rows(
        decontamination.drop_contaminated(docs_df, benchmark), docs_df, [1, 2, 3]
    )
    assert_retained_rows(
        decontamination.drop_contaminated(docs_df, make_benchmark(spark, [])),
        docs_df,
        [1, 2, 3, 4],
    )
    assert (
        decontamination.contamination_report(
            make_documents(spark, []), benchmark
        ).collect()
        == []
    )


def test_leak_rule_rejects_zero_min_score():
    with pytest.raises(ValueError):
        LeakRule(min_score=0)


def test_job_flags_documents_containing_benchmark_items(spark, corpus):
    def read_normalized_texts(table_name):
        rows = spark.read.parquet(f"{corpus}/{table_name}.parquet").collect()
        return {
            row[0]: " ".join(re.findall(r"[^\W_]+", row.text.lower())) for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in read_normalized_texts("documents").items()
    }
    assert any(expected.values())
    assert {
        doc_id: row.contaminated
        for doc_id, row in collect_by_id(queries.benchmark_leaks(spark, corpus)).items()
    } == expected


def test_short_items_are_reported_as_skipped_or_matched_in_full(spark, caplog):
    benchmark = make_benchmark(
        spark,
        [
            (1, None, None),
            (2, "too short", ""),
            (3, "Why?", "Thus"),
            (4, QUESTIONS[0], None),
        ],
    )
    docs_df = make_documents(
        spark, {1: "far too short here", 2: "short too", 3: "Why? Thus.", 4: "why not"}
    )
    assert sorted(decontamination.unsearched_items(benchmark).collect()) == [
        (1, 0),
        (2, 2),
        (3, 2),
    ]
    assert (
        find_leaks(docs_df, benchmark).collect() == [] and "3 test items" in caplog.text
    )
    leaks_df = find_leaks(docs_df, benchmark, rule=LeakRule(min_item_words=1))
    assert sorted(leaks_df.select("doc_id", "item_id").collect()) == [(1, 2), (3, 3)]


def test_loads_each_shard_once_across_batches(monkeypatch):
    loaded, searched = [], []

    def fake_load_shard(uri):
        loaded.append(uri)
        return SimpleNamespace(
            leaks=lambda chunk: searched.append((uri, chunk["id"][0].as_py())) or []
        )

    monkeypatch.setattr(decontamination, "_load_shard", fake_load_shard)
    list(
        decontamination._search_shards(
            (pa.record_batch({"id": [n], "text": ["a text"]}) for n in range(50)),
            ["a", "b"],
        )
    )
    assert sorted(loaded) == ["a", "b"] and sorted(searched) == [
        (uri, n) for uri in "ab" for n in range(50)
    ]
