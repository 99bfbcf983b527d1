"""Align the tokens that two tokenizers, A and B, produce for the same texts, for cross-tokenizer distillation.

Two tokens are linked if their byte ranges overlap. A group is a connected component of those links: the tokens between
two boundaries that both tokenizers share. Groups are found by pointer jumping. Every token points to the rightmost
overlapping token of the other tokenizer, and each iteration replaces a pointer with its target's pointer, doubling the
distance covered, until all point to the last token of their group. The initial pointers also list each link once.

Tokens are several times larger than their texts, so they are never persisted or shuffled: a job that needs them twice
encodes twice. Workers cache the tokens of recently seen words, so few words actually reach the tokenizers.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, shiftright, struct

from panelcast.functions.columns import alias_columns
from panelcast.llm.batches import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    slices_by_weight,
    sorted_unique,
    text_buffer,
)
from panelcast.llm.frames import broadcast_with_code, prepare_documents
from panelcast.llm.vocabularies import Lexicon, load_vocabulary, find_word_starts
from panelcast.workspace import checkpoint

DEFAULT_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

_CHUNK_BYTES = 1 << 17
_ALIGNMENT_SCHEMA = (
    "id long, groups array<struct<a: array<int>, b: array<int>, end: int>>, notation string, "
    "n_a long, n_b long, n_groups long, n_links long"
)


def align(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizers: tuple[str, str] = DEFAULT_TOKENIZERS,
) -> DataFrame:
    """Return one row per document: its id, ``groups``, and the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``.

    ``tokenizers`` names the files for A and B; see ``vocabularies.load_vocabulary``. Both encode the whole text with a
    leading space and no special tokens. Each group holds the token ids ``a`` and ``b``, and its ``end`` byte offset in
    the text. ``notation`` serializes the groups' ids as a single string, such as ``a1,a2|b1;a3|b2,b3``.

    A text has no tokens if it is null or empty, or if it does not round-trip through both tokenizers. Rows with a null
    id are dropped, duplicate rows count once, and other columns are ignored. Empty input returns no rows.
    """
    lexicon = _broadcast_lexicon(docs.sparkSession, tokenizers)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(alignment.columns())
            for alignment in _align_batches(batches, lexicon.value)
        )

    return (
        prepare_documents(docs, id_col, text_col)
        .mapInArrow(align_partition, _ALIGNMENT_SCHEMA)
        .withColumnRenamed("id", id_col)
    )


def pair_counts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizers: tuple[str, str] = DEFAULT_TOKENIZERS,
) -> DataFrame:
    """Return the vocabulary mapping: each ``a_id`` and ``b_id`` pair with its link ``count`` across all documents.

    ``best`` flags the pairs with the highest count for their ``b_id``, including ties. Input is as for ``align``.
    """
    return _count_token_pairs(
        prepare_documents(docs, id_col, text_col),
        _broadcast_lexicon(docs.sparkSession, tokenizers),
    ).drop("pair")


def link_support(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizers: tuple[str, str] = DEFAULT_TOKENIZERS,
    keep: Sequence[Column | str] = ("n_links",),
    common_pairs: int = 1_000_000,
) -> DataFrame:
    """Return link frequency statistics per document: its id, the ``keep`` columns, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is ``best`` in ``pair_counts``, and ``count_sum`` sums every link's
    ``count``. Both are 0 if there are no tokens. ``keep`` selects from the columns of ``align`` before checkpointing.

    A pair is common if its share of all links exceeds ``1 / common_pairs``, so fewer than ``common_pairs`` qualify.
    These are broadcast, at 17 bytes each. Only links of the remaining pairs are shuffled, so there are no hot keys.
    """
    spark = docs.sparkSession
    texts = prepare_documents(docs, id_col, text_col)
    lexicon = _broadcast_lexicon(spark, tokenizers)
    counts = checkpoint(
        _count_token_pairs(texts, lexicon).select("pair", "count", "best")
    )
    is_common = (
        col("count") > (counts.agg(F.sum("count")).first()[0] or 0) // common_pairs
    )
    common = spark.sparkContext.broadcast(counts.where(is_common).toArrow())

    lookup_fn = partial(_look_up_links, lexicon=lexicon, common=common)
    aligned = texts.mapInArrow(
        lookup_fn, f"{_ALIGNMENT_SCHEMA}, n_best long, count_sum long, rare array<long>"
    )
    summaries = checkpoint(
        aligned.select("id", "n_best", "count_sum", "rare", struct(*keep).alias("kept"))
    )
    rare_links = summaries.select("id", explode("rare").alias("pair")).join(
        counts.where(~is_common), "pair"
    )
    rare_totals = rare_links.groupBy("id").agg(
        *alias_columns(rare_best=count_if("best"), rare_sum=F.sum("count"))
    )
    total_cols = alias_columns(
        n_best=col("n_best") + col("rare_best"),
        count_sum=col("count_sum") + col("rare_sum"),
    )
    return (
        summaries.join(rare_totals, "id", "left")
        .fillna(0)
        .select(col("id").alias(id_col), "kept.*", *total_cols)
    )


def _broadcast_lexicon(spark: SparkSession, tokenizers: tuple[str, str]) -> Broadcast:
    return broadcast_with_code(
        spark, Lexicon([load_vocabulary(path) for path in tokenizers])
    )


def _count_token_pairs(texts: DataFrame, lexicon: Broadcast) -> DataFrame:
    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for alignment in _align_batches(batches, lexicon.value):
            yield pa.record_batch(
                list(np.unique(alignment.links()[0], return_counts=True)),
                ["pair", "count"],
            )

    totals = (
        texts.mapInArrow(count_pairs, "pair long, count long")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
    )
    token_id_cols = alias_columns(
        a_id=shiftright("pair", 32).cast("int"),
        b_id=col("pair").bitwiseAND(0xFFFFFFFF).cast("int"),
    )
    # Window partitions are bounded: each has at most one row per token id of A.
    is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
    return totals.select("pair", *token_id_cols, "count").withColumn("best", is_best)


class _Tokens(NamedTuple):
    """One tokenizer's concatenated tokens for a sequence of texts."""

    ids: np.ndarray
    ends: np.ndarray  # end offset of each token, in bytes
    bounds: np.ndarray  # the tokens of text i are ids[bounds[i]:bounds[i + 1]]


def find_roots(successors: np.ndarray) -> np.ndarray:
    """Find each element's root by pointer jumping. A root is an element that points to itself."""
    while not np.array_equal(next_successors := successors[successors], successors):
        successors = next_successors
    return successors


class _Alignment:
    """Tokens for a chunk of documents. Each points to the other tokenizer's token that contains its last byte."""

    def __init__(self, doc_ids: pa.Array, a: _Tokens, b: _Tokens):
        self.doc_ids, self.a, self.b = doc_ids, a, b
        self.a_to_b = np.searchsorted(b.ends, a.ends)
        self.b_to_a = np.searchsorted(a.ends, b.ends)

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each link's two token ids packed into an int64, and its document index."""
        a, b = self.a, self.b
        # Tokens with the same end offset point to each other, so A's pointers already cover that link.
        b_only = np.flatnonzero(a.ends[self.b_to_a] != b.ends)
        a_indices = np.append(np.arange(len(a.ids)), self.b_to_a[b_only])
        b_indices = np.append(self.a_to_b, b_only)
        return (
            a.ids[a_indices].astype(np.int64) << 32 | b.ids[b_indices],
            parent_indices(np.diff(a.bounds))[a_indices],
        )

    def columns(self) -> dict[str, pa.Array | np.ndarray]:
        a, b, b_offset = self.a, self.b, len(self.a.ids)
        successors = np.append(self.a_to_b + b_offset, self.b_to_a)
        # When two tokens point to each other, make A's token the root.
        roots = np.flatnonzero(successors[successors[:b_offset]] == np.arange(b_offset))
        successors[roots] = roots
        labels = find_roots(successors)
        a_sizes, b_sizes = (
            np.bincount(side_labels, minlength=b_offset)[roots]
            for side_labels in np.split(labels, [b_offset])
        )

        n_a = np.diff(a.bounds)
        n_b = np.diff(b.bounds)
        n_groups = np.diff(np.searchsorted(roots, a.bounds))
        text_starts = np.append(0, a.ends)[a.bounds[:-1]] + 1
        ends = (a.ends[roots] - np.repeat(text_starts, n_groups)).astype(np.int32)
        grouped_ids = list_array(a.ids, a_sizes), list_array(b.ids, b_sizes)
        groups = list_array(
            pa.StructArray.from_arrays([*grouped_ids, ends], ["a", "b", "end"]),
            n_groups,
        )
        id_strings = (
            pc.binary_join(ids.cast(pa.list_(pa.string())), ",") for ids in grouped_ids
        )
        notation = pc.binary_join(
            list_array(pc.binary_join_element_wise(*id_strings, "|"), n_groups), ";"
        )
        counts = {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "n_links": n_a + n_b - n_groups,
        }
        return {"id": self.doc_ids, "groups": groups, "notation": notation, **counts}


def _words(texts: pa.Array, split_words: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prepend a space to each non-empty text, and split it into words if ``split_words`` is set.

    Returns the dictionary-encoded segments and each text's offset into them.
    """
    data, offsets = text_buffer(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_nonempty)
    boundaries = sorted_unique(
        np.append(offsets, find_word_starts(data)) if split_words else offsets
    )
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return pc.dictionary_encode(words), np.searchsorted(boundaries, offsets)


def _align_batches(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[_Alignment]:
    for batch in filter(len, batches):
        words, bounds = _words(
            batch["text"], all(vocab.stops_at_words for vocab in lexicon.sides)
        )
        word_ids = words.indices.to_numpy()
        word_counts = np.diff(bounds)
        encoded, is_lossless = lexicon.encode(words.dictionary)
        lossy_positions = np.flatnonzero(~is_lossless[word_ids])
        is_valid_doc = np.diff(np.searchsorted(lossy_positions, bounds)) == 0
        for rows in slices_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
        ):
            valid_word_ids = word_ids[bounds[rows.start] : bounds[rows.stop]][
                np.repeat(is_valid_doc[rows], word_counts[rows])
            ]
            doc_offsets = lengths_to_offsets(word_counts[rows] * is_valid_doc[rows])
            tokens = []
            for dictionary_tokens, vocab in zip(encoded, lexicon.sides):
                word_tokens = dictionary_tokens.take(valid_word_ids)
                ids = word_tokens.values.to_numpy()
                offsets = word_tokens.offsets.to_numpy().astype(np.int64)
                tokens.append(
                    _Tokens(ids, np.cumsum(vocab.widths[ids]), offsets[doc_offsets])
                )
            yield _Alignment(batch["id"][rows], *tokens)


def _look_up_links(
    batches: Iterator[pa.RecordBatch], lexicon: Broadcast, common: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield alignments with totals over the links of common pairs, and the remaining links' pairs in ``rare``."""
    pair_index = pd.Index(common.value["pair"].to_numpy())
    counts = common.value["count"].to_numpy()
    is_best = common.value["best"].to_numpy()
    for alignment in _align_batches(batches, lexicon.value):
        pairs, doc_indices = alignment.links()
        positions = pair_index.get_indexer(pairs)
        n_docs = len(alignment.doc_ids)
        common_links = np.flatnonzero(positions >= 0)
        rare_links = np.flatnonzero(positions < 0)
        count_sum = np.zeros(n_docs, np.int64)
        np.add.at(count_sum, doc_indices[common_links], counts[positions[common_links]])
        support = {
            "n_best": np.bincount(
                doc_indices[common_links[is_best[positions[common_links]]]],
                minlength=n_docs,
            ),
            "count_sum": count_sum,
            "rare": list_array(
                pairs[rare_links[np.argsort(doc_indices[rare_links])]],
                np.bincount(doc_indices[rare_links], minlength=n_docs),
            ),
        }
        yield pa.record_batch(alignment.columns() | support)
