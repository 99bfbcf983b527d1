"""Detect and collapse periodic runs (back-to-back repeats of a word sequence), as in spam and looping model output.

A suffix automaton is built one word at a time. Its suffix links form a tree, in which the path from the newest state
to the root represents all suffixes of the current prefix. Each state is labelled with the end position of its latest
occurrence. Appending a word relabels that path, which a link-cut tree does one equally labelled segment at a time, in
amortised logarithmic time. If the distance to a segment's previous end is at most the length of its longest string,
the two occurrences are adjacent or overlap: the text ends in a square (tandem repeat), and the distance is its smallest
period. The earlier occurrence starts where the periodicity begins, and the run extends until a word breaks the period.

Documents are processed independently, so the job is a single scan and no text is shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.batches import iter_chunks
from panelcast.llm.frames import prepare_documents

Run = tuple[int, int, int]  # start, length and period

_RUNS_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()})
)
_OUTPUT_SCHEMA = "id long, runs array<struct<start: long, length: long, period: long>>, text string, n_words long, n_kept long"


def collapse_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 6,
    min_repeats: float = 4,
) -> DataFrame:
    """Return one row per document with its id, ``runs``, collapsed ``text``, ``n_words`` and ``n_kept``.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``, a ``length`` and a
    smallest ``period``, and cannot be extended in either direction. It must span at least ``min_words`` words and
    ``min_repeats`` periods. Runs may overlap or nest, and are sorted by start, then period. Words after the first
    period of any run are removed, and the remaining ``n_kept`` words are joined by single spaces.

    Null, empty and blank texts have no words and no runs. Long texts are not truncated, and use about 300 bytes of
    memory per word. Rows with a null id are dropped, duplicate rows count once, and other columns are ignored. Empty
    input returns no rows.
    """
    if min_repeats < 2:
        raise ValueError("a run holds its period at least twice")
    collapse = partial(_collapse_batches, min_words=min_words, min_repeats=min_repeats)
    return (
        prepare_documents(docs, id_col, text_col)
        .mapInArrow(collapse, _OUTPUT_SCHEMA)
        .withColumnRenamed("id", id_col)
    )


def _collapse_batches(
    batches: Iterator[pa.RecordBatch], min_words: int, min_repeats: float
) -> Iterator[pa.RecordBatch]:
    def collapse_text(text: bytes) -> tuple[list[Run], bytes, int, int]:
        words = text.split()
        runs = [
            run
            for run in find_runs(words)
            if run[1] >= max(min_words, min_repeats * run[2])
        ]
        kept_words = _drop_repeated_words(words, runs)
        return (
            sorted(runs, key=lambda run: (run[0], run[2])),
            b" ".join(kept_words),
            len(words),
            len(kept_words),
        )

    for chunk in iter_chunks(batches, "text"):
        runs, texts, n_words, n_kept = zip(
            *map(collapse_text, chunk["text"].cast(pa.large_binary()).to_pylist())
        )
        columns = {
            "runs": pa.array(runs, _RUNS_TYPE),
            "text": pa.array(texts, pa.string()),
        }
        yield pa.record_batch(
            {"id": chunk["id"], **columns, "n_words": n_words, "n_kept": n_kept}
        )


def _drop_repeated_words(words: list[bytes], runs: Sequence[Run]) -> list[bytes]:
    kept_words, cursor = [], 0
    for drop_start, drop_end in sorted(
        (start + period, start + length) for start, length, period in runs
    ):
        kept_words += words[cursor:drop_start]
        cursor = max(cursor, drop_end)
    return kept_words + words[cursor:]


def _suffix_links(words: Sequence, lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Build the suffix automaton, yielding each new state's suffix link and the state that link was cloned from, or 0.

    State i represents the first i words. Its transition table is allocated lazily, once it needs more than the
    transition to i + 1. Clones are numbered after these states, and their lengths are appended to ``lengths``.
    """
    links = [-1] + [0] * len(words)
    transitions = [{word: 1 for word in words[:1]}] + [None] * len(words)
    for end, word in enumerate(words, 1):
        state = links[end - 1]
        while (
            state >= 0 and (target := transitions[state].setdefault(word, end)) == end
        ):
            state = links[state]
        if state < 0:
            yield 0, 0
        elif lengths[target] == lengths[state] + 1:
            transitions[target] = transitions[target] or {words[target]: target + 1}
            links[end] = target
            yield target, 0
        else:
            clone = len(lengths)
            lengths.append(lengths[state] + 1)
            transitions.append(
                transitions[target].copy()
                if transitions[target]
                else {words[target]: target + 1}
            )
            links.append(links[target])
            links[target] = links[end] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
            yield clone, target


def _splay(state: int, parents: list[int], left: list[int], right: list[int]) -> int:
    """Rotate a state to the root of its segment's splay tree, and return the previous root."""
    old_root = state
    while left[parent := parents[state]] == state or right[parent] == state:
        grandparent = parents[parent]
        if left[grandparent] == parent or right[grandparent] == parent:
            is_zig_zig = (left[grandparent] == parent) == (left[parent] == state)
            old_root = grandparent
            to_rotate = (parent if is_zig_zig else state, state)
        else:
            old_root, to_rotate = parent, (state,)
        for child in to_rotate:
            parent = parents[child]
            grandparent = parents[parent]
            if left[grandparent] == parent:
                left[grandparent] = child
            elif right[grandparent] == parent:
                right[grandparent] = child
            same_side, opposite_side = (
                (left, right) if left[parent] == child else (right, left)
            )
            same_side[parent] = inner_subtree = opposite_side[child]
            opposite_side[child] = parents[inner_subtree] = parent
            parents[parent], parents[child] = child, grandparent
    return old_root


def find_runs(words: Sequence) -> Iterator[Run]:
    """Yield every run of at least two periods, ordered by end position."""
    n_words = len(words)
    lengths = list(range(n_words + 1))
    # Each segment is a splay tree ordered by string length. Its root stores the latest end position and the
    # path-parent pointer. State 0, the empty string, belongs to no segment and serves as the null sentinel.
    parents, left, right, last_end = ([0] * (2 * n_words + 1) for _ in range(4))
    for end, (state, original) in enumerate(_suffix_links(words, lengths), 1):
        if original:
            # A clone shares its original's earlier occurrences, so insert it just before the original in that segment.
            last_end[state] = last_end[_splay(original, parents, left, right)]
            parents[state], left[state], right[state] = (
                parents[original],
                left[original],
                original,
            )
            parents[left[original]] = parents[original] = state
            left[original] = 0
        parents[end], child = state, end
        while state:
            parent = parents[state]
            is_root = left[parent] != state and right[parent] != state
            prev_end = last_end[
                state if is_root else _splay(state, parents, left, right)
            ]
            period = end - prev_end
            if period <= lengths[state] and (
                end == n_words or words[end] != words[prev_end]
            ):
                yield prev_end - lengths[state], lengths[state] + period, period
            last_end[right[state]] = prev_end
            right[state], child = child, state
            state = parents[state]
        last_end[child] = end
