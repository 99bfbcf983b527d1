"""Deduplicate lines or paragraphs across a corpus, keeping the earliest occurrence of each.

Each unit (line or paragraph) is normalised to lowercase words and hashed to a 128-bit digest. Only digests and
positions are shuffled for grouping. Tasks resolve duplicates within each batch map-side, so even a line that appears
in every document contributes just one row per batch to its group.

A passage pasted into the middle of a line shares no complete line with its source. To detect such passages, word
windows can be added as extra units. They are selected by winnowing (Schleimer, Wilkerson and Aiken, 2003), which picks
the same windows in every copy of a passage regardless of offset. These seeds are then extended to cover the full
duplicate. Each seed stores a hash of its left and right context. If a context matches across all occurrences, it is
part of the duplicate. Otherwise, every window on that side is hashed and grouped, including in the earliest occurrence.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    nanvl,
    row_number,
    sort_array,
    struct,
)

from panelcast.functions.columns import alias_columns
from panelcast.llm.batches import (
    iter_chunks,
    concatenated,
    expand_ranges,
    list_array,
    parent_indices,
    run_starts,
    sorted_unique,
)
from panelcast.llm.frames import deduplicate_by_id, as_valid_text
from panelcast.llm.words import Words, span_hashes, split_words

SEPARATOR_LINE_FEEDS = {"line": 1, "paragraph": 2}

_UNIT_SCHEMA = (
    "high long, low long, rank double, id long, first int, words int, "
    "before long, after long, docs long, settled boolean"
)
_SIDES = ("before", "after")
# Context hash sentinels (real hashes are odd): the unit is not a seed, or its context differs within a batch.
_NO_SEED, _VARIES = 0, 2


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rank_col: str | None = None,
    unit: str = "line",
    min_words: int = 1,
    passage_words: int | None = None,
    window_words: int | None = None,
    common_docs: int | None = None,
) -> DataFrame:
    """Return each document's id, deduplicated ``text``, ``removed`` spans, ``removed_chars`` and ``reasons``.

    ``unit`` is ``line`` or ``paragraph`` (delimited by a blank line). Units are compared by their words, ignoring case
    and whitespace. The first occurrence is kept, ordered by the numeric ``rank_col`` (nulls last), then id, then
    position; this also applies within a document. Adjacent duplicates are merged into one span, which is removed if it
    has at least ``min_words`` words. A span's ``start`` and exclusive ``end`` are zero-based code point offsets into
    the original text. Spans include the whitespace on one side, so no line is left blank or joined to another.

    If ``common_docs`` is set, duplicates of a unit found in at least that many documents are removed regardless of
    length. ``reasons`` labels each span ``repeat`` if it meets ``min_words``, and ``boilerplate`` otherwise.

    If ``passage_words`` is set, every duplicate passage of at least that many words is also detected within lines and
    removed in full. Detection uses windows of ``window_words`` words (default: three fifths of ``passage_words``). A
    shorter passage containing such a window may also be detected, in which case it is matched in full too.

    Null texts are returned as empty strings. Blank lines are not units. Rows without an id are dropped, duplicate rows
    count once, and other columns are ignored.
    """
    if unit not in SEPARATOR_LINE_FEEDS:
        raise ValueError(f"unit must be one of {sorted(SEPARATOR_LINE_FEEDS)}")
    if not 1 <= min_words <= (min_words if passage_words is None else passage_words):
        raise ValueError("min_words must be at least 1, and no more than passage_words")
    if window_words is not None and not 1 <= window_words <= (passage_words or 0):
        raise ValueError(
            "window_words must be at least 1, and no more than passage_words"
        )
    if common_docs is not None and common_docs < 2:
        raise ValueError("common_docs must be at least 2")
    if passage_words and not window_words:
        window_words = -(-3 * passage_words // 5)
    rank = nanvl(col(rank_col).cast("double"), lit(None)) if rank_col else lit(0.0)
    ranked_df = deduplicate_by_id(docs, id_col, text_col).select(
        *alias_columns(
            id=col(id_col).cast("long"),
            rank=coalesce(rank, lit(float("inf"))),
            text=as_valid_text(text_col),
        )
    )
    texts_df = ranked_df.select("id", "text")
    sizes = {"window": window_words, "passage": passage_words}
    limits = {"min_words": min_words, "common_docs": common_docs}
    hash_fn = partial(
        _hash_units, line_feeds=SEPARATOR_LINE_FEEDS[unit], **limits, **sizes
    )
    units_df = ranked_df.mapInArrow(hash_fn, _UNIT_SCHEMA)
    if passage_words:
        units_df = texts_df.join(_find_matches(units_df), "id").mapInArrow(
            partial(_extend_seeds, **sizes), _UNIT_SCHEMA
        )
    cleaned_df = texts_df.join(_find_matches(units_df), "id", "left").mapInArrow(
        partial(_remove_duplicate_spans, **limits),
        "id long, text string, removed array<struct<start: long, end: long>>, removed_chars long, "
        "reasons array<string>",
    )
    return cleaned_df.withColumnRenamed("id", id_col)


def _find_matches(units_df: DataFrame) -> DataFrame:
    """Collect each document's units that are duplicates (``repeat``) or whose context differs (``before``, ``after``).

    ``docs`` is the unit's document frequency. For a ``settled`` unit, it covers only that unit's batch.
    """
    ordered_window = Window.partitionBy("high", "low").orderBy("rank", "id", "first")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def context_differs(side: str) -> Column:
        return (col(side) == _VARIES) | (
            F.min(side).over(full_window) != F.max(side).over(full_window)
        )

    match_cols = {side: context_differs(side) for side in _SIDES}
    match_cols["repeat"] = col("settled") | (row_number().over(ordered_window) > 1)
    match_cols["docs"] = F.sum("docs").over(full_window)
    matched_df = units_df.select(
        "id", "rank", "first", "words", *alias_columns(**match_cols)
    ).filter("repeat OR before OR after")
    sorted_matches = sort_array(collect_list(struct("first", "words", *match_cols)))
    return (
        matched_df.groupBy("id")
        .agg(*alias_columns(rank=F.min("rank"), matches=sorted_matches))
        .hint("merge")
    )


def _line_feeds_before(words: Words) -> np.ndarray:
    """Count the line feeds in the gap before each word, with a final entry for those after the last word."""
    positions = np.flatnonzero(words.codes == ord("\n"))
    return np.bincount(
        np.searchsorted(words.starts, positions), minlength=len(words.starts) + 1
    )


def _winnow(words: Words, hashes: np.ndarray, window: int, passage: int) -> np.ndarray:
    """Return the start indices of windows with the minimum hash in any ``passage``-word span of a document."""
    if len(hashes) < passage:
        return np.zeros(0, np.int64)
    starts = np.arange(len(hashes) - window + 1)
    candidates = sliding_window_view(
        span_hashes(hashes, starts, starts + window), passage - window + 1
    )
    selected_starts = candidates.argmin(axis=1) + starts[: len(candidates)]
    doc_indices = parent_indices(np.diff(words.bounds))
    return sorted_unique(
        selected_starts[doc_indices[: len(candidates)] == doc_indices[passage - 1 :]]
    )


def _spans_to_units(
    chunk: pa.RecordBatch,
    words: Words,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict[str, np.ndarray]:
    view = memoryview(hashes)
    spans = zip(starts.tolist(), ends.tolist())
    digests = np.frombuffer(
        b"".join([xxhash.xxh3_128_digest(view[start:end]) for start, end in spans]),
        np.int64,
    )
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    return {
        "high": digests[0::2],
        "low": digests[1::2],
        "rank": chunk["rank"].to_numpy()[doc_indices],
        "id": chunk["id"].to_numpy()[doc_indices],
        "first": (starts - words.bounds[doc_indices]).astype(np.int32),
        "words": (ends - starts).astype(np.int32),
        **{side: np.full(len(starts), _NO_SEED, np.int64) for side in _SIDES},
        "docs": np.zeros(len(starts), np.int64),
    }


def _context_bounds(
    words: Words, starts: np.ndarray, window: int, passage: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word range covered by the passages containing each window, clipped to its document."""
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    context_starts = starts + window - passage
    context_ends = starts + passage
    return np.maximum(context_starts, words.bounds[doc_indices]), np.minimum(
        context_ends, words.bounds[doc_indices + 1]
    )


def _extract_units(
    chunk: pa.RecordBatch, line_feeds: int, window: int, passage: int | None
) -> dict[str, np.ndarray]:
    words = split_words(chunk["text"])
    hashes = words.hashes()
    boundaries = sorted_unique(
        np.concatenate(
            [words.bounds, np.flatnonzero(_line_feeds_before(words) >= line_feeds)]
        )
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    if not passage:
        return _spans_to_units(chunk, words, hashes, starts, ends)
    window_starts = np.setdiff1d(
        _winnow(words, hashes, window, passage),
        starts[ends - starts == window],
        assume_unique=True,
    )
    starts = np.append(starts, window_starts)
    ends = np.append(ends, window_starts + window)
    units = _spans_to_units(chunk, words, hashes, starts, ends)
    is_seed = ends - starts == window
    context_starts, context_ends = _context_bounds(
        words, starts[is_seed], window, passage
    )
    context_hashes = span_hashes(
        hashes,
        np.stack([context_starts, ends[is_seed]]),
        np.stack([starts[is_seed], context_ends]),
    )
    units["before"][is_seed], units["after"][is_seed] = (
        context_hashes.view(np.int64) | 1
    )
    return units


def _hash_units(
    batches: Iterator[pa.RecordBatch],
    min_words: int,
    common_docs: int | None,
    **options,
) -> Iterator[pa.RecordBatch]:
    """Yield the digest and position of every unit in each batch."""
    for batch in filter(len, batches):
        units = concatenated(
            [_extract_units(chunk, **options) for chunk in iter_chunks([batch], "text")]
        )
        yield _resolve_local_duplicates(units, min_words, common_docs)


def _resolve_local_duplicates(
    units: dict[str, np.ndarray], min_words: int = 1, common_docs: int | None = None
) -> pa.RecordBatch:
    """Mark duplicates within a batch as ``settled``, unless they still need a global document frequency."""
    order = np.lexsort([units[name] for name in ("first", "id", "rank", "high")])
    group_starts = run_starts(units["high"][order], units["low"][order])
    group_ids = np.empty_like(order)
    group_ids[order] = parent_indices(np.diff(group_starts, append=len(order)))
    first_occurrence = order[group_starts][group_ids]
    for side in _SIDES:
        units[side][
            np.isin(group_ids, group_ids[units[side] != units[side][first_occurrence]])
        ] = _VARIES
    is_settled = is_duplicate = first_occurrence != np.arange(len(order))
    if common_docs:
        doc_counts = np.bincount(
            group_ids[order][run_starts(group_ids[order], units["id"][order])]
        )[group_ids]
        is_settled = is_duplicate & (
            (units["words"] >= min_words) | (doc_counts >= common_docs)
        )
        units["docs"] = np.where(is_duplicate & ~is_settled, 0, doc_counts)
    return _assign_shuffle_keys(units, is_settled)


def _assign_shuffle_keys(
    units: dict[str, np.ndarray], is_settled: np.ndarray
) -> pa.RecordBatch:
    """Key ``settled`` units by position instead of digest, so they are not shuffled into the digest's group."""
    position_keys = {
        "high": units["id"],
        "low": units["first"].astype(np.int64) << 32 | units["words"],
    }
    shuffle_keys = {
        name: np.where(is_settled, position_keys[name], units[name])
        for name in position_keys
    }
    return pa.record_batch({**units, **shuffle_keys, "settled": is_settled})


def _extract_extensions(
    chunk: pa.RecordBatch, window: int, passage: int
) -> tuple[dict[str, np.ndarray], ...]:
    words = split_words(chunk["text"])
    hashes = words.hashes()
    matches = chunk["matches"].flatten()
    match_starts, lengths, is_duplicate, doc_counts, left_differs, right_differs = (
        np.asarray(matches.field(name))
        for name in ("first", "words", "repeat", "docs", *_SIDES)
    )
    match_starts = (
        match_starts + words.bounds[chunk["matches"].value_parent_indices().to_numpy()]
    )
    context_starts, context_ends = _context_bounds(words, match_starts, window, passage)
    starts = np.where((lengths == window) & ~left_differs, context_starts, match_starts)
    ends = np.where(
        (lengths == window) & ~right_differs, context_ends, match_starts + lengths
    )
    # Several units can extend to the same span. Keep one so their document counts are not summed.
    dup_indices = np.lexsort([-doc_counts, ends, starts])
    dup_indices = dup_indices[is_duplicate[dup_indices]]
    dup_indices = dup_indices[run_starts(starts[dup_indices], ends[dup_indices])]
    duplicates = _spans_to_units(
        chunk, words, hashes, starts[dup_indices], ends[dup_indices]
    ) | {"docs": doc_counts[dup_indices]}

    left_starts = expand_ranges(
        context_starts[left_differs], (match_starts - context_starts)[left_differs]
    )
    right_starts = expand_ranges(
        match_starts[right_differs] + 1,
        (context_ends - window - match_starts)[right_differs],
    )
    window_starts = sorted_unique(np.append(left_starts, right_starts))
    return duplicates, _spans_to_units(
        chunk, words, hashes, window_starts, window_starts + window
    )


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], **sizes
) -> Iterator[pa.RecordBatch]:
    """Extend known duplicates over matching context, and emit every window on sides where the context differs."""
    for batch in filter(len, batches):
        extensions = [
            _extract_extensions(chunk, **sizes)
            for chunk in iter_chunks([batch], "text")
        ]
        duplicates, windows = map(concatenated, zip(*extensions))
        yield _assign_shuffle_keys(duplicates, np.ones(len(duplicates["id"]), bool))
        windows = _resolve_local_duplicates(windows)
        yield windows.filter(pc.invert(windows["settled"]))
        yield _merge_overlapping_windows(windows.filter(windows["settled"]))


def _merge_overlapping_windows(windows: pa.RecordBatch) -> pa.RecordBatch:
    """Merge overlapping windows before the shuffle. They must be sorted and ``settled`` (need no more comparison)."""
    units = {name: np.asarray(windows[name]) for name in windows.schema.names}
    starts = units["first"]
    ends = units["first"] + units["words"]
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (units["id"][1:] != units["id"][:-1]) | (starts[1:] > ends[:-1])
    spans = {name: column[is_span_start] for name, column in units.items()}
    return _assign_shuffle_keys(
        spans | {"words": ends[np.roll(is_span_start, -1)] - spans["first"]},
        spans["settled"],
    )


def _merged(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping sorted units. Return each span's document, start and end, and each unit's span."""
    max_ends = np.maximum.accumulate(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > max_ends[:-1]) | (
        doc_indices[1:] != doc_indices[:-1]
    )
    return (
        doc_indices[is_span_start],
        starts[is_span_start],
        max_ends[np.roll(is_span_start, -1)],
        np.cumsum(is_span_start) - 1,
    )


def _find_spans_to_remove(
    words: Words, duplicates: pa.ListArray, min_words: int, common_docs: int | None
) -> tuple[np.ndarray, ...]:
    """Merge each document's duplicates that meet ``common_docs`` or belong to a run of at least ``min_words`` words.

    Return each span's document index, start and end offsets, and whether it meets ``min_words``.
    """
    doc_indices = duplicates.value_parent_indices().to_numpy()
    units = duplicates.flatten()
    starts = units.field("first").to_numpy() + words.bounds[doc_indices]
    ends = starts + units.field("words").to_numpy()
    _, span_starts, span_ends, span_ids = _merged(doc_indices, starts, ends)
    should_remove = (span_ends - span_starts >= min_words)[span_ids]
    if common_docs:
        should_remove |= units.field("docs").to_numpy() >= common_docs
    doc_indices, starts, ends, _ = _merged(
        doc_indices[should_remove], starts[should_remove], ends[should_remove]
    )

    # Include the whitespace on the side with fewer line feeds, or on both sides at a document boundary.
    line_feed_counts = _line_feeds_before(words)
    at_start = starts == words.bounds[doc_indices]
    at_end = ends == words.bounds[doc_indices + 1]
    padded_starts = np.where(
        at_start, words.text_starts[doc_indices], words.ends[starts - 1]
    )
    padded_ends = np.where(
        at_end, words.text_starts[doc_indices + 1] - 1, np.append(words.starts, 0)[ends]
    )
    include_leading = line_feed_counts[starts] < line_feed_counts[ends]
    char_starts = np.where(
        include_leading | at_start | at_end, padded_starts, words.starts[starts]
    )
    char_ends = np.where(
        ~include_leading | at_start | at_end, padded_ends, words.ends[ends - 1]
    )
    return (
        doc_indices,
        char_starts - words.text_starts[doc_indices],
        char_ends - words.text_starts[doc_indices],
        ends - starts >= min_words,
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], **limits
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        matched_rows = np.flatnonzero(chunk["matches"].is_valid())
        words = split_words(chunk["text"].take(matched_rows))
        doc_indices, starts, ends, meets_min_words = _find_spans_to_remove(
            words, chunk["matches"].take(matched_rows), **limits
        )
        row_indices, texts = matched_rows[doc_indices], chunk["text"].to_pylist()
        span_counts = np.bincount(row_indices, minlength=len(chunk))
        for first_span in run_starts(row_indices):
            row = row_indices[first_span]
            row_spans = slice(first_span, first_span + span_counts[row])
            texts[row] = "".join(
                texts[row][start:end]
                for start, end in zip([0, *ends[row_spans]], [*starts[row_spans], None])
            )
        yield pa.record_batch(
            {
                "id": chunk["id"],
                "text": pa.array(texts, pa.string()),
                "removed": list_array(
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                    span_counts,
                ),
                "removed_chars": np.bincount(
                    row_indices, ends - starts, len(chunk)
                ).astype(np.int64),
                "reasons": list_array(
                    pc.if_else(meets_min_words, "repeat", "boilerplate"), span_counts
                ),
            }
        )
