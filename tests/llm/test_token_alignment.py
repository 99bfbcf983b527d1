import base64
import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from panelcast.llm import queries
from panelcast.llm.token_alignment import (
    DEFAULT_TOKENIZERS,
    align,
    link_support,
    pair_counts,
    find_roots,
)
from panelcast.llm.vocabularies import Lexicon, load_vocabulary
from tests.llm.support import collect_by_id, make_documents, random_text, collect_sorted

_rng = random.Random(2)
# Synthetic tokenizer edge cases: irregular whitespace, special token literals and out-of-vocabulary characters.
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces ",
    "line\r\n next \n\n\tlast \r",
    "it's <|endoftext|> and <s> or </s><unk> <0x41>",
    "a ▁ is B's own mark for a space",
    "雨が降る。 🦔 ǹaïve \x00 ﬁ",
    "a\xa0 \xa0b 　  c \x1c d",
    "same words " * 30,
    "x" * 5000,
    *(random_text(seed, 40) for seed in range(8)),
    *(
        "".join(_rng.choices(" " * 6 + "ae's1.\n\r\t\xa0\x85　é。", k=60))
        for _ in range(200)
    ),
]


@cache
def plain_tokenizers():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = Tokenizer.from_file(f"{tokenizer_dir}/{DEFAULT_TOKENIZERS[0]}")
    tokenizer_a.encode_special_tokens = True
    with open(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", "rb") as lines:
        bytes_by_id = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, lines)
        }
    return (
        tokenizer_a,
        bytes_by_id,
        sentencepiece.SentencePieceProcessor(
            model_file=f"{tokenizer_dir}/{DEFAULT_TOKENIZERS[1]}"
        ),
    )


def reference_tokens(text):
    """Encode the full text with both tokenizers and return each one's token IDs with their byte ranges."""
    if not text:
        return [], []
    tokenizer_a, bytes_by_id, tokenizer_b = plain_tokenizers()
    a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
    b_ids = tokenizer_b.encode(text)
    pieces = zip(map(tokenizer_b.is_byte, b_ids), map(tokenizer_b.id_to_piece, b_ids))
    b_bytes = [
        bytes([int(piece[1:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()
        for is_byte, piece in pieces
    ]
    encodings = [(a_ids, [bytes_by_id[token] for token in a_ids]), (b_ids, b_bytes)]
    if any(
        b"".join(token_bytes) != f" {text}".encode() for _, token_bytes in encodings
    ):
        return [], []
    return [
        list(
            zip(
                ids,
                accumulate(map(len, token_bytes), initial=0),
                accumulate(map(len, token_bytes)),
            )
        )
        for ids, token_bytes in encodings
    ]


def reference_alignment(text):
    """Return the alignment groups and the ID pairs of all tokens with overlapping byte ranges."""
    a_tokens, b_tokens = reference_tokens(text)
    tokens_by_byte = [
        [token for token in side for _ in range(*token[1:])]
        for side in (a_tokens, b_tokens)
    ]
    boundaries = sorted(
        {token[2] for token in a_tokens} & {token[2] for token in b_tokens}
    )
    groups = [
        (
            *(
                [token[0] for token in dict.fromkeys(side[start:end])]
                for side in tokens_by_byte
            ),
            end - 1,
        )
        for start, end in zip([0, *boundaries], boundaries)
    ]
    return groups, [(left[0], right[0]) for left, right in set(zip(*tokens_by_byte))]


def reference_counts(texts):
    counts = Counter(pair for text in texts for pair in reference_alignment(text)[1])
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return {
        pair: (count, count == max_counts[pair[1]]) for pair, count in counts.items()
    }


def reference_report(texts):
    counts = reference_counts(texts.values())
    report = []
    for doc_id, text in sorted(texts.items()):
        groups, links = reference_alignment(text)
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[:2]) for group in groups
        )
        sizes = [
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
        ]
        support = [sum(counts[pair][field] for pair in links) for field in (1, 0)]
        report.append(
            (
                doc_id,
                *sizes,
                *support,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return report


def test_find_roots_resolves_long_chains():
    successors = np.minimum(
        np.arange(3000) + 1, np.repeat([0, 1999, 2999], [1, 1999, 1000])
    )
    assert find_roots(successors).tolist() == [0] + [1999] * 1999 + [2999] * 1000


@pytest.mark.parametrize("name", DEFAULT_TOKENIZERS)
def test_default_vocabularies_support_per_word_encoding(name):
    assert load_vocabulary(name).stops_at_words


def test_cached_encodings_match_reference():
    lexicon = Lexicon([load_vocabulary(name) for name in DEFAULT_TOKENIZERS], size=3000)
    for count in [30, 30, 1, 1, 90, 5, 40, 40]:
        texts = random.Random(count).sample(
            TEXTS[2:10] + random_text(0, 90).split(), count
        )
        ids, exact_mask = lexicon.encode(
            pa.array(dict.fromkeys(f" {text}" for text in texts), pa.large_string())
        )
        for text, a_ids, b_ids, is_exact in zip(
            dict.fromkeys(texts),
            *(side.to_pylist() for side in ids),
            exact_mask,
            strict=True,
        ):
            assert ([a_ids, b_ids] if is_exact else [[], []]) == [
                [token[0] for token in side] for side in reference_tokens(text)
            ]


def test_alignment_matches_full_text_reference(spark):
    actual = collect_by_id(align(make_documents(spark, enumerate(TEXTS))))
    for doc_id, text in enumerate(TEXTS):
        groups, links = reference_alignment(text)
        assert (
            [tuple(group) for group in actual[doc_id].groups],
            actual[doc_id].n_links,
        ) == (groups, len(links)), text
    assert [doc_id for doc_id, row in sorted(actual.items()) if not row.groups] == [
        0,
        1,
        6,
    ]


def test_tokenizers_can_be_swapped(spark):
    swapped = align(
        make_documents(spark, {1: TEXTS[7]}), tokenizers=DEFAULT_TOKENIZERS[::-1]
    ).first()
    assert [
        (group.b, group.a, group.end) for group in swapped.groups
    ] == reference_alignment(TEXTS[7])[0]


def test_pair_counts_with_ties(spark):
    expected = sorted(
        (*pair, *stats) for pair, stats in reference_counts(TEXTS).items()
    )
    assert (
        collect_sorted(pair_counts(make_documents(spark, enumerate(TEXTS)))) == expected
    )
    assert (
        max(Counter(b_id for _, b_id, _, is_best in expected if is_best).values()) > 1
    )


@pytest.mark.parametrize("common_pairs", [1, 300, 1_000_000])
def test_link_support_matches_for_broadcast_and_shuffled_pairs(spark, common_pairs):
    keep_cols = ["n_a", "n_b", "n_groups", "n_links"]
    support_df = link_support(
        make_documents(spark, enumerate(TEXTS)),
        keep=keep_cols,
        common_pairs=common_pairs,
    )
    assert collect_sorted(support_df) == [
        row[:-1] for row in reference_report(dict(enumerate(TEXTS)))
    ]


def test_handles_edge_case_rows_long_text_and_empty_input(spark):
    texts = {1: "twice", 2: random_text(1, 100_000)}
    support_df = link_support(
        make_documents(spark, [*texts.items(), (1, "twice"), (None, "nameless")])
    )
    assert collect_sorted(support_df) == [
        (row[0], *row[4:7]) for row in reference_report(texts)
    ]
    assert collect_sorted(link_support(make_documents(spark, {1: None}))) == [
        (1, 0, 0, 0)
    ]
    assert link_support(make_documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, corpus):
    docs = pq.read_table(f"{corpus}/documents.parquet").to_pydict()
    expected = reference_report(dict(zip(docs["doc_id"], docs["text"])))
    assert collect_sorted(queries.aligned_tokens(spark, corpus)) == expected
