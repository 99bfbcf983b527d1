import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import frames
from panelcast.llm.batches import iter_chunks, groups
from panelcast.llm.components import connected_components
from panelcast.llm.words import split_words
from panelcast.session import session_settings
from tests.llm.support import (
    assert_retained_rows,
    collect_by_id,
    make_documents,
    collect_sorted,
)

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@settings(deadline=None)
@given(st.lists(st.text("aAbé✓😀 \n\t ", max_size=20), max_size=6))
def test_split_words_matches_str_split_with_position_independent_hashes(texts):
    actual = split_words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in text.lower().split()]
    assert np.diff(actual.bounds).tolist() == [len(text.split()) for text in texts]
    assert actual.hashes().tolist() == [
        split_words(pa.array([word])).hashes()[0] for word in expected
    ]
    assert len(set(actual.hashes())) == len(set(expected))


def test_thue_morse_word_hashes_do_not_collide():
    pair = [
        "".join(letters[i.bit_count() % 2] for i in range(2048))
        for letters in ("ab", "ba")
    ]
    assert len(set(split_words(pa.array(pair * 2)).hashes())) == 2


def test_groups_span_batches_and_chunks_preserve_all_rows():
    table = pa.table(
        {
            "key": [1, 1, 1, 2, 3, 3, 3],
            "text": ["abc", "", "x" * 50, "d", "ef", "", "g"],
        }
    )
    assert [
        group["key"].to_pylist() for group in groups(table.to_batches(2), ["key"])
    ] == [[1] * 3, [2], [3] * 3]
    assert pa.Table.from_batches(iter_chunks(table.to_batches(4), "text", 4)) == table


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs_df = make_documents(
        spark,
        [
            (1, "a"),
            (1, "a"),
            (2, "z"),
            (2, "longer"),
            (2, None),
            (None, "b"),
            (3, None),
        ],
    )
    deduplicated_df = frames.deduplicate_by_id(docs_df, "doc_id", "text")
    assert_retained_rows(deduplicated_df, docs_df, [1, 2, 3])
    assert collect_by_id(deduplicated_df)[2].text == "longer"


def test_broadcasts_only_when_measured_size_is_within_threshold(spark):
    def get_join_plan(excluded_count):
        filtered_df = frames.exclude_ids(
            spark.range(1000), "id", spark.range(excluded_count)
        )
        assert filtered_df.count() == 1000 - excluded_count
        return filtered_df._jdf.queryExecution().executedPlan().toString()

    with session_settings(spark, {frames.BROADCAST_SETTING: "80"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(11)


def test_connected_components_of_shuffled_chain_star_and_cycles(spark):
    chain = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (-7, 900),
        (900, -7),
        (950, 950),
    ]
    with session_settings(spark, NO_COALESCE_SETTINGS):
        roots = collect_sorted(
            connected_components(
                spark.createDataFrame(edges, "a long, b long").repartition(8)
            )
        )
    expected = [
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in [*range(101, 200), 500]),
        (900, -7),
    ]
    assert roots == expected
