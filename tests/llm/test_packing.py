import random
from collections import defaultdict

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import queries, tokens
from panelcast.llm.packing import DEFAULT_LENGTHS, pack_best_fit, pack_documents
from tests.llm.support import make_documents, random_text, collect_sorted


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.Tokenizer(tokens.load_ranks())


@pytest.fixture(scope="module")
def encode(tokenizer):
    ranks = tokens.load_ranks()
    reference_encoding = tiktoken.Encoding(
        "plain", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: [
        *reference_encoding.encode_ordinary(text or ""),
        tokenizer.end_of_text,
    ]


def unpack_and_verify(sequences, lengths):
    """Reassemble each document's tokens, asserting that every sequence uses the smallest capacity that fits."""
    segments_by_doc = defaultdict(list)
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        assert sum(row.lengths) == row.n_tokens == len(row.input_ids)
        assert row.capacity == min(
            length for length in lengths if length >= row.n_tokens
        )
        for i, (doc_id, start, length) in enumerate(
            zip(row.doc_ids, row.starts, row.lengths)
        ):
            assert start % max(lengths) == 0
            segments_by_doc[doc_id].append(
                (start, row.input_ids[sum(row.lengths[:i]) :][:length])
            )
    return {
        doc_id: [token for _, segment in sorted(segments) for token in segment]
        for doc_id, segments in segments_by_doc.items()
    }


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text("ab's 1.\n\té😀  ", max_size=25), min_size=1, max_size=5))
def test_batch_tokenization_matches_tiktoken(tokenizer, encode, texts):
    token_ids, counts = tokenizer.encode(pa.array(["skipped", *texts])[1:])
    assert token_ids.tolist() == [token for text in texts for token in encode(text)]
    assert counts.tolist() == [len(encode(text)) for text in texts]


@pytest.mark.parametrize(
    "alphabet",
    ["的一是不了人我在有他。，「」1", "かなカナー漢字、。\n　'sre٣ǹ"],
    ids=["Chinese", "mixed"],
)
def test_tokenization_of_long_text_without_spaces_matches_tiktoken(
    tokenizer, encode, alphabet
):
    text = "".join(random.Random(0).choices(alphabet, k=40_000))
    assert tokenizer.encode(pa.array([text]))[0].tolist() == encode(text)


def naive_packing(sizes, costs):
    """Pack items using best-fit decreasing, scanning every bin for each item."""

    def choose_capacity(min_capacity, remaining_size):
        ranked = (
            (cost / min(size, remaining_size), abs(size - remaining_size), size)
            for size, cost in costs.items()
        )
        return min(choice for choice in ranked if choice[2] >= min_capacity)[2]

    sorted_items = sorted(range(len(sizes)), key=lambda item: -sizes[item])
    bins = []
    for position, item in enumerate(sorted_items):
        free_space = [
            (capacity - sum(sizes[i] for i in items), bin_index)
            for bin_index, (capacity, items) in enumerate(bins)
        ]
        if candidates := [entry for entry in free_space if entry[0] >= sizes[item]]:
            bins[min(candidates)[1]][1].append(item)
        else:
            bins.append(
                (
                    choose_capacity(
                        sizes[item], sum(sizes[i] for i in sorted_items[position:])
                    ),
                    [item],
                )
            )
    return [
        (choose_capacity(*[sum(sizes[i] for i in items)] * 2), items)
        for _, items in bins
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 32), max_size=40), st.tuples(*[st.integers(1, 40)] * 3))
def test_best_fit_matches_naive_packing(sizes, cost_values):
    costs = dict(zip((8, 16, 32), cost_values))
    assert pack_best_fit(sizes, costs) == naive_packing(sizes, costs)


def test_encodes_very_long_word_losslessly(tokenizer):
    bytes_by_rank = {rank: token for token, rank in tokens.load_ranks().items()}
    text = "aé" * 15_000 + " " * 30_000
    assert (
        b"".join(
            map(bytes_by_rank.get, tokenizer.encode(pa.array([text]))[0][:-1].tolist())
        ).decode()
        == text
    )


@pytest.mark.parametrize(
    ("sizes", "costs", "bins"),
    [
        ([12, 9, 9, 2], {20: 20}, [(20, [0]), (20, [1, 2, 3])]),
        ([4, 4, 4, 4], {4: 4, 8: 7}, [(8, [0, 1]), (8, [2, 3])]),
        ([4, 4, 4, 4], {4: 4, 8: 9}, [(4, [0]), (4, [1]), (4, [2]), (4, [3])]),
        ([2, 6, 4], {4: 4, 8: 9}, [(8, [1, 0]), (4, [2])]),
        ([6, 6, 6], {6: 6, 10: 9}, [(6, [0]), (6, [1]), (6, [2])]),
        ([], {4: 4}, []),
    ],
    ids=[
        "tightest bin",
        "long is cheaper",
        "short is cheaper",
        "jointly",
        "downsized",
        "nothing",
    ],
)
def test_best_fit_returns_expected_bins(sizes, costs, bins):
    assert pack_best_fit(sizes, costs) == bins


def test_packing_is_lossless_dense_and_independent_of_partitioning(spark, encode):
    texts = {doc_id: random_text(doc_id, doc_id % 90) for doc_id in range(400)} | {
        -1: None,
        -2: "<|endoftext|>",
        -3: random_text("l", 30_000),
    }
    rows = [*texts.items(), (5, texts[5]), (None, "no id")]
    lengths = (64, 128, 512)
    packed_df = pack_documents(make_documents(spark, rows), lengths, pool_bytes=100_000)
    sequences = packed_df.collect()
    assert unpack_and_verify(sequences, lengths) == {
        doc_id: encode(text) for doc_id, text in texts.items()
    }
    assert len({row.sequence_id >> 32 for row in sequences}) > 1
    assert sum(row.n_tokens for row in sequences) > 0.98 * sum(
        row.capacity for row in sequences
    )
    repacked_df = pack_documents(
        make_documents(spark, rows[::-1], partitions=5), lengths, pool_bytes=100_000
    )
    assert collect_sorted(repacked_df) == sorted(map(tuple, sequences))


def test_handles_empty_input_and_rejects_empty_lengths(spark):
    assert pack_documents(make_documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        pack_documents(make_documents(spark, []), lengths=[])


def test_job_packs_every_document(spark, corpus, encode):
    rows = (
        spark.read.parquet(f"{corpus}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = unpack_and_verify(
        queries.packed_sequences(spark, corpus).collect(), DEFAULT_LENGTHS
    )
    assert actual == {doc_id: encode(text) for doc_id, text in rows}
