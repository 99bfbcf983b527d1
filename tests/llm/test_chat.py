"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest

from panelcast.llm import queries
from panelcast.llm.chat import ChatTemplate, format_chats
from panelcast.session import session_settings
from tests.llm.support import (
    collect_by_id,
    random_text,
    table,
    with_conflicting_columns,
)


def log(spark, rows):
    schema = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    columns = {
        name: (dtype, [row[i] for row in rows])
        for i, (name, dtype) in enumerate(schema.items())
    }
    return with_conflicting_columns(table(spark, **columns))


def render_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def assert_maximal(result_df, rows):
    conversations = defaultdict(tuple)
    ids_by_turns = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id] += ((role, text),)
    for conv_id, turns in conversations.items():
        ids_by_turns[turns].append(conv_id)
    prefixes = {
        turns[:length] for turns in ids_by_turns for length in range(len(turns))
    }
    actual = collect_by_id(result_df)
    expected = {
        min(ids): (len(ids), render_chatml(turns))
        for turns, ids in ids_by_turns.items()
        if turns not in prefixes
    }
    assert {
        conv_id: (row.n_copies, row.text) for conv_id, row in actual.items()
    } == expected
    for conv_id, row in actual.items():
        responses = [
            f"{text}<|im_end|>"
            for role, text in conversations[conv_id]
            if role == "assistant"
        ]
        assert [row.text[start:end] for start, end in row.loss_spans] == responses


def test_removes_duplicate_and_prefix_conversations(spark):
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            conv_id % 3 + 10 * turn,
            rng.choice(("user", "assistant")),
            rng.choice(("hi", "é😀")),
        )
        for conv_id in range(300)
        for turn in range(rng.randint(1, 4))
    ]
    assert_maximal(format_chats(log(spark, rows)), rows)


def test_long_conversation_spans_tasks_and_rows(spark):
    turns = [("assistant" if i % 2 else "user", random_text(i, 3)) for i in range(2500)]
    versions = {1: turns[:2499], 2: turns, 3: [turns[1], turns[0], *turns[2:10]]}
    rows = [
        (conv_id, i, *turn)
        for conv_id, version in versions.items()
        for i, turn in enumerate(version)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        chunks = sorted(format_chats(log(spark, rows), turns_per_row=1000).collect())
    assert [tuple(row[:3]) for row in chunks] == [
        (2, 0, 1000),
        (2, 1, 1000),
        (2, 2, 500),
        (3, 0, 10),
    ]
    assert "".join(row.text for row in chunks[:3]) == render_chatml(turns)
    assert min(format_chats(log(spark, rows)).collect()).text == render_chatml(turns)


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 200_000)
    rows = [
        (1, None, " GPT\n", "last"),
        (1, 5, None, None),
        *[(1, -1, "Human", "<|im_end|>")] * 2,
    ]
    rows += [
        (conv_id, 0, "user", text)
        for conv_id, texts in {2: "ab", 3: "ba"}.items()
        for text in texts
    ]
    actual = collect_by_id(
        format_chats(
            log(spark, [*rows, (4, 0, "tool", long_text), (None, 0, "user", "x")])
        )
    )
    assert actual[1].text == render_chatml(
        [("user", "< |im_end|>"), ("unknown", ""), ("assistant", "last")]
    )
    assert (sorted(actual), actual[2].n_turns, actual[2].n_copies) == ([1, 2, 4], 2, 2)
    assert actual[4].text == render_chatml([("tool", long_text)])
    assert format_chats(log(spark, [])).collect() == []


def test_custom_template_markers(spark):
    [row] = format_chats(
        log(spark, [(1, 0, "assistant", "yes")]), template=ChatTemplate("[[", "]]")
    ).collect()
    assert (row.text, row.loss_spans) == ("[[assistant\nyes]]\n", [(12, 17)])
    with pytest.raises(ValueError):
        ChatTemplate("", "]]")


def test_job_matches_brute_force(spark, corpus):
    turns = spark.read.parquet(f"{corpus}/conversations.parquet").collect()
    assert_maximal(queries.maximal_chats(spark, corpus), turns)
