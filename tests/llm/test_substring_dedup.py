import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import array, col, element_at, lit

from panelcast.llm import queries
from panelcast.llm.substring_dedup import remove_repeats
from tests.llm.support import collect_by_id, make_documents, random_text


def deduplicate_and_verify(spark, texts, **options):
    return checked(remove_repeats(make_documents(spark, texts), **options), dict(texts))


def checked(result, texts):
    """Verify the removed spans against the original texts and return the deduplicated texts by document ID."""
    rows = collect_by_id(result)
    for doc_id, row in rows.items():
        text = texts[doc_id] or ""
        offsets = [0, *(offset for span in row.removed for offset in span), len(text)]
        assert offsets == sorted(offsets)
        assert row.text == "".join(
            text[start:end] for start, end in zip(offsets[0::2], offsets[1::2])
        )
        assert row.removed_chars == len(text) - len(row.text)
    return {doc_id: row.text for doc_id, row in rows.items()}


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(0)
    lines = [
        "on every page",
        *(random_text(i, 1 + i % 6) + " é😀" * (i % 2) for i in range(400)),
    ]
    formatters = (str, str.upper, lambda line: line.replace(" ", "\t "))
    pages = {
        doc_id: [
            rng.choice(formatters)(line)
            for line in [lines[0], *rng.choices(lines, k=6)]
        ]
        for doc_id in range(120)
    }
    seen, expected = set(), {}
    for doc_id, page in pages.items():
        retained_lines = []
        for line in page:
            if (normalized := tuple(line.lower().split())) not in seen:
                seen.add(normalized)
                retained_lines.append(line)
        expected[doc_id] = "\n".join(retained_lines)
    assert (
        deduplicate_and_verify(
            spark, {doc_id: "\n".join(page) for doc_id, page in pages.items()}
        )
        == expected
    )


def test_paragraph_dedup_compares_whole_paragraphs(spark):
    texts = {1: "a b\nc\n\nd", 2: "e\n\nA\nb c\r\n \r\nf", 3: "a b\nd"}
    assert deduplicate_and_verify(spark, texts, unit="paragraph") == {
        1: texts[1],
        2: "e\n\nf",
        3: texts[3],
    }


def test_rank_takes_precedence_over_doc_id(spark):
    rank = element_at(
        array(*map(lit, (None, float("nan"), 5.0, 2.0, 2.0))), col("doc_id").cast("int")
    )
    docs = make_documents(spark, dict.fromkeys(range(1, 6), "same")).withColumn(
        "rank", rank
    )
    assert [
        doc_id
        for doc_id, row in collect_by_id(remove_repeats(docs, rank_col="rank")).items()
        if row.text
    ] == [4]


def test_removes_short_duplicates_only_within_long_runs(spark):
    texts = {1: "a b\nc d\ne f", 2: "a b\nnew\nc d\ne f\nlast"}
    assert deduplicate_and_verify(spark, texts, min_words=4)[2] == "a b\nnew\nlast"


@pytest.mark.parametrize(
    ("partitions", "passage_words"), [(1, None), (3, 50), (16, 50)]
)
def test_removes_short_lines_with_high_document_frequency(
    spark, partitions, passage_words
):
    def make_page(doc_id, *shared_lines):
        return "\n".join(
            [f"own {doc_id}", *shared_lines, *["rare line"] * (5 if doc_id < 4 else 0)]
        )

    texts = {
        doc_id: make_page(doc_id, "on every page", *["just common"] * (doc_id < 5))
        for doc_id in range(30)
    }
    docs = make_documents(spark, texts, partitions)
    result = remove_repeats(
        docs, min_words=30, passage_words=passage_words, common_docs=5
    )
    assert checked(result, texts) == {
        doc_id: make_page(doc_id) if doc_id else texts[0] for doc_id in texts
    }


def test_reports_removal_reason_for_each_span(spark):
    texts = {
        1: "menu\na b\nc d",
        2: "menu\nnew\na b\nc d",
        3: "menu\na b\nc d\nlast",
        4: "a b\nother",
    }
    rows = collect_by_id(
        remove_repeats(make_documents(spark, texts), min_words=4, common_docs=3)
    )
    assert {doc_id: (row.text, row.reasons) for doc_id, row in rows.items()} == {
        1: (texts[1], []),
        2: ("new", ["boilerplate", "repeat"]),
        3: ("last", ["repeat"]),
        4: ("other", ["boilerplate"]),
    }


def test_explicit_window_size_is_independent_of_min_words(spark):
    phrase = random_text("phrase", 29)
    lines = {
        doc_id: f"{random_text(doc_id, 40)} {phrase} {random_text(-doc_id - 0.5, 40)}"
        for doc_id in range(10)
    }
    texts = {doc_id: f"{line}\nfooter" for doc_id, line in lines.items()}
    assert deduplicate_and_verify(
        spark, texts, min_words=1, passage_words=50, window_words=30
    ) == lines | {0: texts[0]}


def test_removes_duplicate_passages_within_lines_and_preserves_unique_text(spark):
    passages = [[f"shared{i}x{pos}" for pos in range(50)] for i in range(20)]
    unique_parts = {
        doc_id: (random_text(doc_id, doc_id % 37), random_text(-doc_id - 0.5, 60))
        for doc_id in range(100)
    }
    texts = {
        doc_id: " ".join([prefix, *passages[doc_id % 20], suffix])
        for doc_id, (prefix, suffix) in unique_parts.items()
    }
    for doc_id, text in deduplicate_and_verify(
        spark, texts, min_words=30, passage_words=50
    ).items():
        shared_words = [word for word in text.split() if word.startswith("shared")]
        assert len(shared_words) == (50 if doc_id < 20 else 0)
        assert [word for word in text.split() if word not in shared_words] == " ".join(
            unique_parts[doc_id]
        ).split()


@pytest.mark.parametrize("partitions", [1, 7])
def test_removes_overlapping_passages_completely(spark, partitions):
    rng = random.Random(0)
    pages = [random_text("source", 900).split()] * 2
    for doc_id in range(2, 80):
        pages.append(random_text(doc_id, doc_id % 5).split())
        for source in rng.choices(pages[:-1], k=2):
            start = rng.randrange(max(1, len(source) - 50))
            pages[doc_id] += source[start : start + rng.randint(35, 140)]
    texts = {
        doc_id: "".join(word + rng.choice(" " * 40 + "\n") for word in page)
        for doc_id, page in enumerate(pages)
    }

    def find_duplicate_positions(size):
        first_seen, positions = {}, set()
        for doc_id, page in enumerate(pages):
            for start in range(len(page) - size + 1):
                if first_seen.setdefault(
                    tuple(page[start : start + size]), (doc_id, start)
                ) != (doc_id, start):
                    positions |= {(doc_id, pos) for pos in range(start, start + size)}
        return positions

    rows = collect_by_id(
        remove_repeats(
            make_documents(spark, texts, partitions),
            unit="paragraph",
            min_words=30,
            passage_words=50,
        )
    )
    removed = {
        (doc_id, pos)
        for doc_id, text in texts.items()
        for pos, word in enumerate(re.finditer(r"\S+", text))
        if any(start <= word.start() < end for start, end in rows[doc_id].removed)
    }
    assert find_duplicate_positions(50) <= removed <= find_duplicate_positions(30)


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "\n \n"),
        (5, "x"),
        (5, "x"),
        (None, "y"),
    ]
    rows += [(6, long_text), (7, long_text + "\nz")]
    expected = {1: "", 2: "", 3: "\n \n", 4: "\n \n", 5: "x", 6: long_text, 7: "z"}
    assert deduplicate_and_verify(spark, rows) == expected
    assert (
        deduplicate_and_verify(spark, rows, min_words=30, passage_words=50) == expected
    )
    assert deduplicate_and_verify(spark, []) == {}


@pytest.mark.parametrize(
    "options",
    [{"unit": "page"}, {"min_words": 0}, {"min_words": 9, "passage_words": 8}],
)
def test_rejects_invalid_arguments(spark, options):
    with pytest.raises(ValueError):
        remove_repeats(make_documents(spark, []), **options)


@pytest.mark.parametrize(
    "options",
    [{"window_words": 5}, {"window_words": 9, "passage_words": 8}, {"common_docs": 1}],
)
def test_rejects_invalid_window_words_and_common_docs(spark, options):
    with pytest.raises(ValueError):
        remove_repeats(make_documents(spark, []), **options)


def test_job_keeps_line_document_frequency_below_ten(spark, corpus):
    rows = queries.repeated_passages(spark, corpus).collect()
    pages = [
        {tuple(line.lower().split()) for line in row.text.split("\n")} for row in rows
    ]
    assert max(Counter(line for page in pages for line in page if line).values()) < 10


def test_job_modifies_all_docs_with_long_duplicates_and_none_without_short_ones(
    spark, corpus
):
    texts = dict(
        spark.read.parquet(f"{corpus}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )

    def find_docs_with_duplicate_ngrams(size):
        seen, doc_ids = set(), set()
        for doc_id in sorted(texts):
            words = texts[doc_id].lower().split()
            for ngram in (
                tuple(words[start : start + size])
                for start in range(len(words) - size + 1)
            ):
                doc_ids |= {doc_id} if ngram in seen else set()
                seen.add(ngram)
        return doc_ids

    modified_ids = {
        doc_id
        for doc_id, text in checked(
            queries.repeated_passages(spark, corpus), texts
        ).items()
        if text != texts[doc_id]
    }
    assert (
        set()
        < find_docs_with_duplicate_ngrams(50)
        <= modified_ids
        <= find_docs_with_duplicate_ngrams(8)
    )


def test_job_removes_expected_words(spark, corpus):
    texts = dict(
        sorted(
            spark.read.parquet(f"{corpus}/documents.parquet")
            .select("doc_id", "text")
            .collect()
        )
    )
    lines = {
        doc_id: [tuple(line.lower().split()) for line in text.split("\n")]
        for doc_id, text in texts.items()
    }
    doc_frequency = Counter(line for page in lines.values() for line in set(page))

    def find_duplicate_positions(units):
        first_seen = {}
        duplicates = (
            unit for unit in units if first_seen.setdefault(unit[2], unit) != unit
        )
        return {
            (doc_id, start + offset)
            for doc_id, start, words in duplicates
            for offset in range(len(words))
        }

    def iter_ngrams(size):
        pages = ((doc_id, text.lower().split()) for doc_id, text in texts.items())
        return (
            (doc_id, i, tuple(page[i : i + size]))
            for doc_id, page in pages
            for i in range(len(page) - size + 1)
        )

    indexed_lines = [
        (doc_id, *line)
        for doc_id, page in lines.items()
        for line in zip(accumulate(map(len, page), initial=0), page)
    ]
    long_or_common_lines = (
        line
        for line in indexed_lines
        if len(line[2]) >= 30 or doc_frequency[line[2]] >= 10
    )
    removed = {
        (doc_id, pos)
        for doc_id, row in collect_by_id(
            queries.repeated_passages(spark, corpus)
        ).items()
        for pos, word in enumerate(re.finditer(r"\S+", texts[doc_id]))
        if any(start <= word.start() < end for start, end in row.removed)
    }
    assert (
        find_duplicate_positions(iter_ngrams(50))
        | find_duplicate_positions(long_or_common_lines)
        <= removed
        <= find_duplicate_positions(iter_ngrams(30))
        | find_duplicate_positions(indexed_lines)
    )
