import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import jaccard_join, queries
from panelcast.llm.jaccard_join import SimilarityConfig, choose_bands
from tests.llm.support import (
    assert_retained_rows,
    make_documents,
    random_text,
    collect_sorted,
    without_broadcasts,
    words,
)


def make_near_duplicate(seed, n_words, n_edits, variant):
    tokens = words(seed, n_words)
    rng = random.Random(variant)
    for position in rng.sample(range(n_words), n_edits):
        tokens[position] = f"edit{variant}"
    return " ".join(tokens)


def brute_force_similar_pairs(texts, ngram=5, threshold=0.8):
    def get_shingles(text):
        tokens = (text or "").lower().split()
        return {
            tuple(tokens[start : start + ngram])
            for start in range(max(len(tokens) - ngram, 0) + 1)
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    pairs = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    scored_pairs = (
        (a, b, overlap / (len(shingles[a]) + len(shingles[b]) - overlap))
        for a, b, overlap in pairs
    )
    return [pair for pair in scored_pairs if pair[2] >= threshold]


def brute_force_clusters(texts):
    edges = brute_force_similar_pairs(texts)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    degrees = dict.fromkeys(texts, 0)
    for a, b, _ in edges:
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if clusters[a] is not clusters[b]:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            min(clusters[doc_id]),
            degrees[doc_id],
            doc_id == min(clusters[doc_id]),
        )
        for doc_id in sorted(texts)
    ]


CHAIN_WORDS = words("chain", 300)
TEXTS = {
    # A group large enough to span several tiles, with similarities above and below the threshold.
    **{1000 + i: make_near_duplicate("crowd", 150, i % 5, i) for i in range(240)},
    **{2000 - i: " ".join(CHAIN_WORDS[8 * i : 8 * i + 100]) for i in range(20)},
    **{doc_id: random_text(doc_id, 40) for doc_id in range(100, 140)},
    1: None,
    2: "",
    3: "Two words",
    4: "two\n words",
    5: "two other words",
    6: random_text("tie", 8),
    7: random_text("tie", 9),
    8: make_near_duplicate("long", 60_000, 0, 0),
    9: make_near_duplicate("long", 60_000, 500, 1),
    -10: random_text("long", 30_000),
}


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99), (1.0, 0.5)]
)
def test_chooses_fewest_bands_that_meet_target_recall(threshold, recall):
    bands, rows_per_band = choose_bands(threshold, recall, 128)
    assert bands * rows_per_band <= 128
    assert (
        1 - (1 - threshold**rows_per_band) ** (bands - 1)
        < recall
        <= 1 - (1 - threshold**rows_per_band) ** bands
    )


def test_band_collision_rate_matches_theoretical_probability():
    texts = [random_text(seed, n_words) for seed in range(2000) for n_words in (44, 54)]
    batch = pa.record_batch({"id": range(len(texts)), "text": texts})
    bands = np.array(
        pa.Table.from_batches(
            jaccard_join._minhash_batches([batch], SimilarityConfig())
        )["bands"].to_pylist()
    )
    collisions = bands[0::2] == bands[1::2]
    assert collisions.mean() == pytest.approx(
        0.8 ** choose_bands(0.8, 0.9999, 128)[1], abs=0.01
    )
    assert collisions.any(axis=1).mean() >= 0.999


@pytest.mark.parametrize(
    "options", [{"ngram": 0}, {"threshold": 0}, {"recall": 1}, {"max_hashes": 2}]
)
def test_rejects_invalid_similarity_config(options):
    with pytest.raises(ValueError):
        SimilarityConfig(**options)


def test_clusters_and_edge_counts_match_brute_force(spark):
    expected = brute_force_clusters(TEXTS)
    assert (7, 6, 1, False) in expected and (2000, 1981, 1, False) in expected
    assert (
        collect_sorted(
            jaccard_join.find_similarity_classes(make_documents(spark, TEXTS))
        )
        == expected
    )


def test_keeps_one_document_per_cluster_with_broadcast_disabled(spark):
    docs_df = make_documents(
        spark, [*TEXTS.items(), (100, TEXTS[100]), (None, "no id")]
    )
    with without_broadcasts(spark):
        assert_retained_rows(
            jaccard_join.drop_near_duplicates(docs_df),
            docs_df,
            [row[0] for row in brute_force_clusters(TEXTS) if row[3]],
        )


def test_deduplicates_large_cluster_without_all_pairs_comparison(spark, monkeypatch):
    comparison_dfs = []
    original_fn = jaccard_join._meetings
    monkeypatch.setattr(
        jaccard_join,
        "_meetings",
        lambda *args: comparison_dfs.append(original_fn(*args)) or comparison_dfs[-1],
    )
    cluster_texts = {
        doc_id: f"{random_text('flood', 100)} {random_text(doc_id, 10)}"
        for doc_id in range(2500)
    }
    # Each outlier matches exactly one cluster member, except the last, which matches none.
    outlier_texts = {
        5000
        + i: f"{cluster_texts[100 * i]} {random_text(-i - 0.5, 60 if i == 20 else 22)}"
        for i in range(21)
    }
    deduplicated_df = jaccard_join.drop_near_duplicates(
        make_documents(spark, cluster_texts | outlier_texts)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 5020]
    assert sum(df.count() for df in comparison_dfs) < 6 * len(cluster_texts)


def test_similar_pairs_use_one_representative_for_exact_duplicates(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MATRIX_CELLS", 256)
    distinct_texts = {
        doc_id: make_near_duplicate("pairs", 60, 1 + doc_id % 6, doc_id)
        for doc_id in range(30)
    }
    docs_df = make_documents(spark, {**distinct_texts, 50: distinct_texts[3].upper()})
    pairs_df = jaccard_join.find_similar_pairs(
        docs_df, similarity=SimilarityConfig(ngram=3, threshold=0.6)
    )
    assert collect_sorted(pairs_df) == sorted(
        [*brute_force_similar_pairs(distinct_texts, 3, 0.6), (3, 50, 1.0)]
    )


def test_handles_empty_input(spark):
    assert (
        jaccard_join.find_similarity_classes(make_documents(spark, [])).collect() == []
    )


def test_job_matches_brute_force(spark, corpus):
    texts = dict(
        spark.read.parquet(f"{corpus}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_sorted(
        queries.near_duplicate_classes(spark, corpus)
    ) == brute_force_clusters(texts)
