import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.llm import minhash_dedup, queries
from panelcast.llm.bit_signatures import BitMinHash
from panelcast.llm.minhash_dedup import (
    drop_near_duplicates,
    find_duplicate_components,
    compute_signatures,
)
from tests.llm.support import (
    assert_retained_rows,
    make_documents,
    random_text,
    collect_sorted,
    run_duckdb_query,
    without_broadcasts,
    words,
)

BIGRAM_MINHASH = BitMinHash(ngram=2)


def reference_components(texts, ngram=2):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().lower().split()
        starts = range(max(len(tokens) - ngram + 1, bool(tokens)))
        shingles[doc_id] = {tuple(tokens[start : start + ngram]) for start in starts}
    components = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


def make_near_duplicate(original_tokens, seed, n_edits):
    tokens = list(original_tokens)
    rng = random.Random(seed)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.randrange(3)}"
    return " ".join(tokens)


def number_range_text(start, stop):
    return " ".join(map(str, range(start, stop)))


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shared", [0, 50, 80])
def test_similarity_estimate_is_unbiased_and_matches_theoretical_variance(bits, shared):
    scheme = BitMinHash(ngram=1, bits=bits)
    n_exclusive = (100 - shared) // 2
    starts = [
        1000 * pair + offset for pair in range(400) for offset in (0, n_exclusive)
    ]
    signatures = scheme.sign(
        pa.array(
            [number_range_text(start, start + shared + n_exclusive) for start in starts]
        )
    )["signature"]
    assert len(signatures[0]) * 64 == scheme.hashes * bits
    estimates = scheme.similarities(
        signatures, np.arange(0, 800, 2), np.arange(1, 800, 2)
    )
    mismatch_prob = (1 - shared / 100) * (1 - 0.5**bits)
    expected_std = np.sqrt(mismatch_prob * (1 - mismatch_prob) / scheme.hashes) / (
        1 - 0.5**bits
    )
    assert estimates.mean() == pytest.approx(shared / 100, abs=expected_std / 5)
    assert estimates.std() == pytest.approx(expected_std, rel=0.15)
    assert shared != 80 or estimates.min() >= scheme.least_estimate


def test_spark_and_numpy_similarity_estimates_match(spark):
    signatures_df = compute_signatures(
        make_documents(
            spark, {1: number_range_text(0, 90), 2: number_range_text(10, 100)}
        ),
        scheme=BIGRAM_MINHASH,
    )
    spark_estimate = signatures_df.agg(
        BIGRAM_MINHASH.similarity(F.min("signature"), F.max("signature"))
    ).first()[0]
    assert (
        spark_estimate
        == BIGRAM_MINHASH.similarities(
            signatures_df.toArrow()["signature"].combine_chunks(), [0], [1]
        )[0]
    )
    assert 0.7 < spark_estimate < 0.9


def test_components_match_brute_force_on_edge_cases(spark):
    texts = [
        *(
            None,
            None,
            "",
            " \t\n",
            "Word",
            "wORD ",
            "word word",
            "word word word",
            "É",
            "é",
            "a\xa0b",
            "a\x0bb",
            "a b",
        ),
        *(
            number_range_text(0, 41),
            number_range_text(0, 51),
            number_range_text(100, 140),
            number_range_text(100, 151),
        ),  # Pairs sharing 40 and 39 of 50 shingles
        *(
            number_range_text(1000 + 8 * step, 1100 + 8 * step)
            for step in (3, 0, 5, 1, 4, 2)
        ),  # A chain of transitive matches
        *(random_text(1, 200_000), random_text(1, 190_000)),
    ]
    rows = [*enumerate(texts), (4, "Word"), (None, "word")]
    expected = reference_components(dict(enumerate(texts)))
    assert (
        collect_sorted(
            find_duplicate_components(
                make_documents(spark, rows), scheme=BIGRAM_MINHASH
            )
        )
        == expected
    )
    assert [row[2] for row in expected] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        6,
        8,
        9,
        10,
        11,
        11,
        13,
        13,
        15,
        16,
        *[17] * 6,
        23,
        23,
    ]


def test_no_false_negatives_near_similarity_threshold(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "BLOCK_TEXTS", 8)
    texts = {
        seed: make_near_duplicate(words(seed % 2, 70), seed, 3 + seed % 3)
        for seed in range(400)
    }
    expected = reference_components(texts)
    with without_broadcasts(spark):
        assert (
            collect_sorted(
                find_duplicate_components(
                    make_documents(spark, texts), scheme=BIGRAM_MINHASH
                )
            )
            == expected
        )
    assert 20 < sum(row[3] for row in expected) < 350


def test_large_cluster_shuffles_each_text_about_once(spark, monkeypatch):
    comparison_dfs = []
    original_fn = minhash_dedup._confirmed
    monkeypatch.setattr(
        minhash_dedup,
        "_confirmed",
        lambda df, *args: comparison_dfs.append(df) or original_fn(df, *args),
    )
    texts = {
        seed: make_near_duplicate(words(0, 200), seed, 3) for seed in range(3000)
    } | {-1: random_text(5, 200)}
    docs_df = make_documents(spark, texts)
    assert_retained_rows(
        drop_near_duplicates(docs_df, scheme=BIGRAM_MINHASH), docs_df, [-1, 0]
    )
    group_sizes = [
        row["count"]
        for df in comparison_dfs
        for row in df.groupBy("meeting").count().collect()
    ]
    assert (
        sum(group_sizes) < 1.2 * len(texts)
        and max(group_sizes) < 1.5 * minhash_dedup.BLOCK_TEXTS
    )


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_handles_empty_input_and_null_text(spark, texts):
    assert collect_sorted(
        find_duplicate_components(make_documents(spark, texts))
    ) == reference_components(texts)


@pytest.mark.parametrize(
    "options", [{"ngram": 0}, {"hashes": 100}, {"bits": 0}, {"threshold": 0.01}]
)
def test_rejects_invalid_minhash_config(options):
    with pytest.raises(ValueError):
        BitMinHash(**options)


def test_job_matches_brute_force_and_sql(spark, corpus):
    columns = pq.read_table(f"{corpus}/documents.parquet").to_pydict()
    expected = reference_components(dict(zip(columns["doc_id"], columns["text"])))
    assert collect_sorted(queries.near_duplicate_components(spark, corpus)) == expected
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    assert (
        run_duckdb_query(queries.NEAR_DUPLICATE_COMPONENTS_SQL, documents=docs_df)
        == expected
    )
