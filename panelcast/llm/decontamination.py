"""Detect benchmark contamination by finding training documents that contain test items.

Items are indexed with BM25 weights that Spark computes over the whole benchmark. Each document is split into
overlapping passages, and each passage is used as a query. Scores are normalized by the item's score against itself, so
a single threshold applies to all items. However, a leaked question or answer can account for an arbitrarily small
fraction of its item's weight. Questions and answers are therefore also indexed separately in an n-gram index, with a
threshold that every leak reaches. Each candidate item is then verified by the n-gram overlap of its question and answer.

Documents are never shuffled. Tasks build the index in size-bounded shards and write them to the shared folder. Texts
are read once and buffered to amortize the cost of loading each shard in turn.
"""

import logging
import pickle
import uuid
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas import Index
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    log1p,
    min_by,
    posexplode,
    regexp_substr,
    sort_array,
    struct,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.functions.columns import alias_columns
from panelcast.llm.batches import (
    iter_chunks,
    expand_ranges,
    lengths_to_offsets,
    parent_indices,
    sorted_unique,
)
from panelcast.llm.bm25 import FULL_SCORE, BlockMaxIndex
from panelcast.llm.frames import (
    prepare_documents,
    deduplicate_by_id,
    as_valid_text,
    exclude_ids,
)
from panelcast.llm.words import letter_or_digit, span_hashes, split_words
from panelcast.operators.long_series import running_sums
from panelcast.operators.skew import with_group_totals
from panelcast.sources.filesystem import FileSystem, resolve_arrow_filesystem
from panelcast.workspace import checkpoint, make_run_path

logger = logging.getLogger(__name__)

K1, B = 1.2, 0.75  # Standard BM25 parameters

# Longer items are split into multiple index entries. Passages are twice this length and overlap by half, so a copied
# entry always falls entirely within one passage.
ENTRY_WORDS = 64
PILE_BYTES = 128 << 20

_MATCH_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
        "retrieved_by": pa.string(),
    }
)


@dataclass(frozen=True)
class Benchmark:
    """A table of test items with integer ids.

    If ``answer_col`` is not set, the answer is the text after the last question mark, falling back to the last sentence.
    """

    items: DataFrame
    id_col: str = "item_id"
    text_col: str = "text"
    answer_col: str | None = None


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for retrieving candidate items and verifying leaks.

    An item is retrieved if a passage reaches ``min_score`` times the item's BM25 score against itself. Regardless of
    score, it is also retrieved by the passages near its n-grams if the text contains enough of them for a leak.

    The overlap of a question or answer is the fraction of its words covered by a sequence of ``ngram`` words that also
    occurs near those passages; a shorter part must match in full. The item has leaked if both overlaps reach
    ``min_overlap``, or if one does and covers at least ``min_words_alone`` words. Words are case-insensitive runs of
    letters and digits. Items with fewer than ``min_item_words`` words occur by chance in clean texts, so they are
    skipped and reported by ``unsearched_items``. Lower that limit to match them in full.
    """

    min_score: float = 0.5
    ngram: int = 5
    min_overlap: float = 0.5
    min_words_alone: int = 13
    min_item_words: int = 5

    def __post_init__(self):
        if not (
            0 < self.min_score <= 1
            and 0 < self.min_overlap <= 1
            and min(self.ngram, self.min_item_words) >= 1
        ):
            raise ValueError(
                "min_score and min_overlap must lie in (0, 1], and word counts must be positive"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: LeakRule = LeakRule(),
    shard_words: int = 1_000_000,
) -> DataFrame:
    """Return one row per document and leaked item.

    The columns are both ids, ``score``, ``question_overlap``, ``answer_overlap`` and ``retrieved_by``. The last is
    ``bm25`` if a passage reached the rule's ``min_score``, or ``ngrams`` if only the n-gram index found the item.

    An overlap is null if that part has no words. Each index shard holds at most ``shard_words`` words plus one item, at
    about 80 bytes per word; shard size does not affect results. Null and empty texts never match, on either side.
    Duplicate rows count once. Documents with a null id are dropped, but items with a null id are still searched.
    """
    docs_df = prepare_documents(docs, id_col, text_col)
    items_df = _compute_bm25_weights(benchmark, rule.min_item_words)
    cumulative_df = running_sums(
        items_df, [], ["item"], {"words_so_far": F.size("words")}
    )
    sharded_df = cumulative_df.withColumn(
        "shard", floor((col("words_so_far") - F.size("words")) / shard_words)
    )
    folder = make_run_path(docs.sparkSession, "leak-index")
    uri = FileSystem(docs.sparkSession, folder).uri(folder)
    shard_uris_df = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _write_shard(shard, rule, uri), "uri string"
    )
    search = partial(
        _search_shards, shards=[row.uri for row in shard_uris_df.collect()]
    )
    return checkpoint(
        docs_df.mapInArrow(search, from_arrow_schema(_MATCH_SCHEMA))
    ).withColumnRenamed("id", id_col)


def contamination_report(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Return one row per document: id, ``contaminated``, ``n_items`` and its top-scoring ``find_leaks`` match."""
    match_cols = _MATCH_SCHEMA.names[1:]
    best_match = min_by(struct(*match_cols), struct(-col("score"), *match_cols))
    leaks_df = find_leaks(docs, benchmark, id_col, text_col, rule).withColumnRenamed(
        id_col, "id"
    )
    summary_df = leaks_df.groupBy("id").agg(
        *alias_columns(n_items=F.count("*"), best=best_match)
    )
    n_items = coalesce("n_items", lit(0))
    report_df = (
        prepare_documents(docs, id_col, text_col)
        .select("id")
        .join(summary_df, "id", "left")
    )
    return report_df.select(
        col("id").alias(id_col),
        *alias_columns(contaminated=n_items > 0, n_items=n_items),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: Benchmark,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: LeakRule = LeakRule(),
) -> DataFrame:
    """Return the documents with no ``find_leaks`` match, preserving all columns."""
    docs = deduplicate_by_id(docs, id_col, text_col)
    return exclude_ids(
        docs,
        id_col,
        find_leaks(docs, benchmark, id_col, text_col, rule).select(id_col).distinct(),
    )


def unsearched_items(benchmark: Benchmark, rule: LeakRule = LeakRule()) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items that are too short for ``rule`` and therefore never match."""
    word_counts_df = _load_hashed_items(benchmark).select(
        "item_id", F.size("words").alias("n_words")
    )
    return word_counts_df.where(col("n_words") < rule.min_item_words)


def _load_hashed_items(benchmark: Benchmark) -> DataFrame:
    question, answer = _split_question_answer(benchmark)
    item_id = col(benchmark.id_col).cast("long")
    texts_df = benchmark.items.select(
        *alias_columns(item_id=item_id, question=question, answer=answer)
    )
    return texts_df.mapInArrow(
        _hash_items, "item_id long, asked long, words array<long>"
    ).distinct()


def _split_question_answer(benchmark: Benchmark) -> tuple[Column, Column]:
    text = as_valid_text(benchmark.text_col)
    if benchmark.answer_col:
        return text, as_valid_text(benchmark.answer_col)
    prefixes = (
        regexp_substr(text, lit(rf"(?s)^.*{end}(?=\s*+\S)"))
        for end in (r"\?", r"(?:[.!]\s|\S\r?\n)")
    )
    question = coalesce(*prefixes, text)
    return question, substr(text, F.length(question) + 1)


def _compute_bm25_weights(benchmark: Benchmark, min_words: int) -> DataFrame:
    """Return each distinct item's hashed ``words``, question word count (``asked``) and BM25-weighted ``postings``."""
    hashed_df = checkpoint(_load_hashed_items(benchmark))
    if n_short := hashed_df.where(F.size("words") < min_words).count():
        logger.warning(
            "%d test items have under %d words and are not searched; see unsearched_items",
            n_short,
            min_words,
        )
    items_df = hashed_df.where(F.size("words") >= min_words).withColumn(
        "item", xxhash64(*hashed_df.columns)
    )

    length = F.size("words").cast("long")
    n_parts = ceil(length / ENTRY_WORDS)
    n_entries, n_words = (
        total or 1 for total in items_df.agg(F.sum(n_parts), F.sum(length)).first()
    )
    words_df = items_df.select(
        "item",
        *alias_columns(length=length, parts=n_parts),
        posexplode("words").alias("position", "term"),
    )
    part = floor(col("position") * col("parts") / col("length")).alias("part")
    term_freqs_df = words_df.groupBy("item", "length", "parts", part, "term").agg(
        F.count("*").alias("tf")
    )
    postings_df = with_group_totals(term_freqs_df, ["term"], "item", df=F.count("*"))

    idf = log1p((n_entries - col("df") + 0.5) / (col("df") + 0.5))
    relative_length = col("length") / col("parts") * (n_entries / n_words)
    weight = (
        idf * col("tf") * (K1 + 1) / (col("tf") + K1 * (1 - B + B * relative_length))
    )
    sorted_postings = sort_array(
        collect_list(struct("part", "term", weight.alias("weight")))
    )
    return items_df.join(
        postings_df.groupBy("item").agg(sorted_postings.alias("postings")), "item"
    )


def _hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "question"):
        question_lengths = np.diff(
            split_words(chunk["question"], letter_or_digit).bounds
        )
        words = split_words(
            pc.binary_join_element_wise(chunk["question"], chunk["answer"], " "),
            letter_or_digit,
        )
        hashes = pa.ListArray.from_arrays(words.bounds, words.hashes().view(np.int64))
        yield pa.record_batch(
            {"item_id": chunk["item_id"], "asked": question_lengths, "words": hashes}
        )


class _PartIndex:
    """N-gram index with separate entries for questions and answers. Retrieves every item a text could have leaked."""

    def __init__(
        self, words: np.ndarray, offsets: np.ndarray, asked: np.ndarray, rule: LeakRule
    ):
        lengths = np.column_stack([asked, np.diff(offsets) - asked])
        is_longer = (lengths == lengths.max(axis=1, keepdims=True)).ravel()
        lengths = lengths.ravel()
        # In any leak, either the longer part meets the overlap threshold or the shorter part qualifies on its own.
        required_words = np.maximum(
            np.ceil(rule.min_overlap * lengths),
            np.where(is_longer, 1, max(1, rule.min_words_alone)),
        )
        sizes = np.minimum(rule.ngram, lengths)
        counts = np.where(
            (required_words <= lengths) | (sizes == rule.ngram), lengths - sizes + 1, 0
        )
        parts = parent_indices(counts)
        starts = expand_ranges(lengths_to_offsets(lengths)[:-1], counts)
        ngrams, self.terms = np.unique(
            span_hashes(words, starts, starts + sizes[parts]), return_inverse=True
        )
        self.ngrams = Index(ngrams)
        self.sizes = sorted_unique(sizes[parts])
        self.term_bounds = lengths_to_offsets(counts)[::2]

        # An n-gram's impact is an upper bound on the fraction of its part's required words that it can cover.
        postings, frequencies = np.unique(
            self.terms * len(lengths) + parts, return_counts=True
        )
        terms, parts = np.divmod(postings, len(lengths))
        impacts = np.ceil(
            frequencies * sizes[parts] * FULL_SCORE / required_words[parts]
        ).astype(np.int64)
        self.index = BlockMaxIndex(terms, parts, impacts, FULL_SCORE)

    def search(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield the text index, item index and sorted in-text positions of the item's n-grams for each match."""
        occurrences = [self._occurrences(hashes, offsets, size) for size in self.sizes]
        text_indices, terms, positions = map(np.concatenate, zip(*occurrences))
        keys = text_indices * len(self.ngrams) + terms
        order = np.argsort(keys)
        keys, positions = keys[order], positions[order]
        matched_texts, parts, _ = self.index.search(text_indices, terms)
        for text_idx, item in sorted(set(zip(matched_texts, parts // 2))):
            item_keys = text_idx * len(self.ngrams) + sorted_unique(
                self.terms[self.term_bounds[item] : self.term_bounds[item + 1]]
            )
            starts = np.searchsorted(keys, item_keys)
            ends = np.searchsorted(keys, item_keys, "right")
            yield text_idx, item, np.sort(
                positions[expand_ranges(starts, ends - starts)]
            )

    def _occurrences(
        self, hashes: np.ndarray, offsets: np.ndarray, size: int
    ) -> tuple[np.ndarray, ...]:
        counts = np.maximum(np.diff(offsets) - size + 1, 0)
        text_indices = parent_indices(counts)
        starts = expand_ranges(offsets[:-1], counts)
        terms = self.ngrams.get_indexer(span_hashes(hashes, starts, starts + size))
        is_indexed = terms >= 0
        return (
            text_indices[is_indexed],
            terms[is_indexed],
            starts[is_indexed] - offsets[text_indices[is_indexed]],
        )


class _BenchmarkShard:
    """A shard of benchmark items, with indexes for retrieval and word hashes for verification."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        self.asked = items["asked"].to_numpy()
        lengths = pc.list_value_length(items["words"]).to_numpy()
        self.words = pc.list_flatten(items["words"]).to_numpy().view(np.uint64)
        self.bounds = lengths_to_offsets(lengths)
        entry_counts = -(-lengths // ENTRY_WORDS)
        self.item_of_entry = parent_indices(entry_counts)

        parts, hashes, weights = (
            column.to_numpy() for column in pc.list_flatten(items["postings"]).flatten()
        )
        entries = (
            np.repeat(
                lengths_to_offsets(entry_counts)[:-1],
                pc.list_value_length(items["postings"]),
            )
            + parts
        )
        vocabulary, terms = np.unique(hashes.view(np.uint64), return_inverse=True)
        self.vocabulary = Index(vocabulary)
        impacts = np.ceil(
            weights / np.bincount(entries, weights)[entries] * FULL_SCORE
        ).astype(np.int64)
        self.threshold = max(1, int(rule.min_score * FULL_SCORE))
        self.index = BlockMaxIndex(terms, entries, impacts, self.threshold)
        self.parts = _PartIndex(self.words, self.bounds, self.asked, rule)

    def leaks(self, chunk: pa.RecordBatch) -> Iterator[dict]:
        words = split_words(chunk["text"], letter_or_digit)
        hashes = words.hashes()
        for (text_idx, item), hits in self._retrieve(hashes, words.bounds).items():
            starts, scores = zip(*hits)
            overlaps = self._verify(
                item,
                hashes[words.bounds[text_idx] : words.bounds[text_idx + 1]],
                np.array(starts),
            )
            if overlaps:
                values = (
                    chunk["id"][text_idx].as_py(),
                    self.item_ids[item],
                    min(1.0, max(scores) / FULL_SCORE),
                    *overlaps,
                )
                yield dict(
                    zip(
                        _MATCH_SCHEMA.names,
                        (
                            *values,
                            "bm25" if max(scores) >= self.threshold else "ngrams",
                        ),
                    )
                )

    def _retrieve(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """Map each (text, candidate item) pair to the start offsets and scores of the passages that retrieved it."""
        counts = np.maximum(-(-np.diff(offsets) // ENTRY_WORDS) - 1, 1)
        text_indices = parent_indices(counts)
        starts = expand_ranges(np.zeros_like(counts), counts) * ENTRY_WORDS
        lengths = np.minimum(2 * ENTRY_WORDS, np.diff(offsets)[text_indices] - starts)
        term_ids = self.vocabulary.get_indexer(hashes)
        passage_offsets = lengths_to_offsets(counts)

        def build_queries(passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            terms = term_ids[
                expand_ranges(
                    offsets[text_indices[passages]] + starts[passages],
                    lengths[passages],
                )
            ]
            return parent_indices(lengths[passages])[terms >= 0], terms[terms >= 0]

        candidates = defaultdict(list)
        for passage, entry, score in zip(
            *self.index.search(*build_queries(np.arange(len(text_indices))))
        ):
            candidates[text_indices[passage], self.item_of_entry[entry]].append(
                (starts[passage], score)
            )
        for text_idx, item, positions in self.parts.search(hashes, offsets):
            item_length = self.bounds[item + 1] - self.bounds[item]
            passages = passage_offsets[text_idx] + _passages_near(
                positions, item_length, counts[text_idx]
            )
            # If any passage reached the threshold, the best score is already known.
            score = (
                0
                if (text_idx, item) in candidates
                else self._best_score(item, *build_queries(passages))
            )
            candidates[text_idx, item] += [(start, score) for start in starts[passages]]
        return candidates

    def _best_score(self, item: int, queries: np.ndarray, terms: np.ndarray) -> float:
        entries = range(*np.searchsorted(self.item_of_entry, [item, item + 1]))
        return max(
            self.index.scores(queries, terms, entry).max(initial=0) for entry in entries
        )

    def _verify(
        self, item: int, text: np.ndarray, passage_starts: np.ndarray
    ) -> list[float | None] | None:
        """Return the question and answer overlaps if they qualify as a leak, otherwise None."""
        words = self.words[self.bounds[item] : self.bounds[item + 1]]
        ends = np.minimum(
            np.sort(passage_starts) + 2 * ENTRY_WORDS + len(words), len(text)
        )
        starts = np.maximum(
            np.sort(passage_starts) - len(words), np.append(0, ends[:-1])
        )
        positions = expand_ranges(starts, ends - starts)
        parts = np.split(words, [self.asked[item]])
        counts = [
            (_count_covered_words(part, text, positions, self.rule.ngram), len(part))
            for part in parts
        ]
        meets_overlap = [
            covered >= self.rule.min_overlap * length for covered, length in counts
        ]
        single_part_leak = any(
            met and covered >= self.rule.min_words_alone
            for met, (covered, _) in zip(meets_overlap, counts)
        )
        return (
            [covered / length if length else None for covered, length in counts]
            if single_part_leak or all(meets_overlap)
            else None
        )


def _passages_near(positions: np.ndarray, max_distance: int, count: int) -> np.ndarray:
    """Return which of a text's ``count`` passages are within ``max_distance`` words of any of the sorted ``positions``."""
    ends = np.minimum((positions + max_distance) // ENTRY_WORDS + 1, count)
    starts = np.maximum(
        (positions - max_distance) // ENTRY_WORDS - 1, np.append(0, ends[:-1])
    )
    return expand_ranges(starts, ends - starts)


def _count_covered_words(
    part: np.ndarray, text: np.ndarray, positions: np.ndarray, ngram: int
) -> int:
    """Count the words of ``part`` covered by an n-gram that starts at one of the ``positions`` in ``text``."""
    ngram = min(ngram, len(part))
    if not ngram:
        return 0
    starts = np.arange(len(part) - ngram + 1)
    positions = positions[positions + ngram <= len(text)]
    matched_starts = starts[
        np.isin(
            span_hashes(part, starts, starts + ngram),
            span_hashes(text, positions, positions + ngram),
        )
    ]
    return len(sorted_unique((matched_starts[:, None] + np.arange(ngram)).ravel()))


def _write_shard(items: pa.Table, rule: LeakRule, folder: str) -> pa.Table:
    """Index the items and write the shard to a uniquely named file, so task attempts cannot overwrite each other."""
    fs, path = resolve_arrow_filesystem(folder)
    filename = uuid.uuid4().hex
    fs.create_dir(path)
    with fs.open_output_stream(f"{path}/{filename}") as file:
        file.write(cloudpickle.dumps(_BenchmarkShard(items, rule)))
    return pa.table({"uri": [f"{folder}/{filename}"]})


def _load_shard(uri: str) -> _BenchmarkShard:
    fs, path = resolve_arrow_filesystem(uri)
    with fs.open_input_file(path) as file:
        return pickle.loads(file.read())


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[list[pa.RecordBatch]]:
    """Yield buffers of about ``size`` bytes, reusing one list so its batches are released before more are read."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= size:
            yield buffer
            buffer.clear()
    yield buffer


def _search_shards(
    batches: Iterator[pa.RecordBatch], shards: list[str]
) -> Iterator[pa.RecordBatch]:
    load_cached = lru_cache(maxsize=1)(_load_shard)
    for buffer in _buffer_batches(batches, PILE_BYTES if len(shards) > 1 else 0):
        # Reverse the shard order on each pass so the next buffer starts with the cached shard.
        for uri in (shards := shards[::-1]):
            for chunk in iter_chunks(buffer, "text"):
                yield pa.RecordBatch.from_pylist(
                    list(load_cached(uri).leaks(chunk)), _MATCH_SCHEMA
                )
