import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.periodic_runs import find_runs, collapse_runs
from tests.llm.support import collect_by_id, make_documents, random_text, collect_sorted
from tests.support import get_executed_plan


def reference_runs(words, min_words=0, min_repeats=2):
    """Find runs by brute force, returning (start, length, period) with the smallest period for each span."""
    periods = {}
    for period in range(1, int(len(words) / min_repeats) + 1):
        mismatches = [
            position
            for position, (word, shifted_word) in enumerate(zip(words, words[period:]))
            if word != shifted_word
        ]
        for left, right in zip([-1, *mismatches], [*mismatches, len(words) - period]):
            if right - left - 1 + period >= max(min_words, min_repeats * period):
                periods.setdefault((left + 1, right - left - 1 + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(text, min_words=6, min_repeats=4):
    words = [word.decode() for word in (text or "").encode().split()]
    runs = reference_runs(words, min_words, min_repeats)
    dropped_positions = {
        position
        for start, length, period in runs
        for position in range(start + period, start + length)
    }
    retained_words = [
        word for position, word in enumerate(words) if position not in dropped_positions
    ]
    return runs, " ".join(retained_words), len(words), len(retained_words)


def row_to_tuple(row):
    return [tuple(run) for run in row.runs], row.text, row.n_words, row.n_kept


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 6)), max_size=8
    )
)
def test_find_runs_matches_brute_force(segments):
    words = "".join(pattern * repeats for pattern, repeats in segments)
    assert sorted(find_runs(words)) == sorted(reference_runs(words))


def test_finds_nested_runs_in_fibonacci_word():
    previous, word = "a", "ab"
    while len(word) < 1500:
        previous, word = word, word + previous
    assert sorted(find_runs(word)) == sorted(reference_runs(word))


@pytest.mark.parametrize("limits", [{}, {"min_words": 3, "min_repeats": 2.5}])
def test_collapse_runs_matches_brute_force(spark, limits):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ha " * 5,
        "ha " * 6,
        "Ha ha " * 3,
        "a\xa0b " * 6 + "a " * 9,
        "so\tit\n\ngoes " * 4 + "so it",
        ("x " * 7 + "y ") * 5,
        "a b " * 4 + "b " * 5 + "c b " * 4,
        "雨 が 降る " * 9,
        *(
            " ".join(random_text(rng.randrange(3), 2) for _ in range(60))
            for _ in range(20)
        ),
    ]
    actual = collect_by_id(
        collapse_runs(make_documents(spark, enumerate(texts)), **limits)
    )
    assert [row_to_tuple(actual[doc_id]) for doc_id in range(len(texts))] == [
        reference_collapse(text, **limits) for text in texts
    ]


def test_collapses_runs_in_very_long_texts(spark):
    period = " ".join(map(str, range(50_000)))
    actual = collect_by_id(
        collapse_runs(
            make_documents(
                spark, {1: "la " * 300_000, 2: f"first {f'{period} ' * 4} last"}
            )
        )
    )
    assert row_to_tuple(actual[1]) == ([(0, 300_000, 1)], "la", 300_000, 1)
    assert row_to_tuple(actual[2]) == (
        [(1, 200_000, 50_000)],
        f"first {period} last",
        200_002,
        50_002,
    )


def test_handles_duplicates_null_ids_empty_input_and_invalid_min_repeats(spark):
    rows = [(1, "no " * 8), (1, "no " * 8), (None, "yes " * 8), (2, "no " * 8)]
    assert collect_sorted(
        collapse_runs(make_documents(spark, rows)).select("doc_id", "text")
    ) == [(1, "no"), (2, "no")]
    empty_df = collapse_runs(make_documents(spark, []))
    assert (empty_df.columns, empty_df.count()) == (
        ["doc_id", "runs", "text", "n_words", "n_kept"],
        0,
    )
    with pytest.raises(ValueError):
        collapse_runs(empty_df, min_repeats=1)


def test_collapse_runs_does_not_shuffle_text(spark, corpus):
    assert "Exchange" not in get_executed_plan(
        collapse_runs(spark.read.parquet(f"{corpus}/documents.parquet"))
    )
