"""Helpers for building small test corpora from a synthetic vocabulary."""

import random
from string import ascii_lowercase

import duckdb
import pyarrow as pa

from panelcast.llm.frames import BROADCAST_SETTING
from panelcast.session import session_settings

# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "size",
    "key",
    "count",
    "sender",
    "content",
    "digest",
    "kept",
    "pile",
    "tile",
    "a.b",
)

_letters = random.Random(0)
VOCABULARY = sorted(
    {
        "".join(_letters.choices(ascii_lowercase, k=_letters.randint(2, 9)))
        for _ in range(3000)
    }
)


def words(seed, count):
    return random.Random(seed).choices(VOCABULARY, k=count)


def random_text(seed, count):
    return " ".join(words(seed, count))


def table(spark, partitions=3, **columns):
    """Create a DataFrame with the given number of partitions from an (Arrow type, values) pair per column."""
    arrow_table = pa.table(
        {name: pa.array(values, dtype) for name, (dtype, values) in columns.items()}
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def make_documents(spark, rows, partitions=3):
    """Create a documents DataFrame from (id, text) pairs or an id-to-text dict."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    ids, texts = zip(*rows) if rows else ((), ())
    return with_conflicting_columns(
        table(spark, partitions, doc_id=(pa.int64(), ids), text=(pa.string(), texts))
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df):
    rows = df.collect()
    rows_by_id = {row[0]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def assert_retained_rows(result_df, input_df, expected_ids):
    """Assert that ``result_df`` has exactly one unchanged ``input_df`` row per expected ID and no other rows."""
    assert result_df.columns == input_df.columns
    rows_by_id = collect_by_id(result_df)
    assert sorted(rows_by_id) == sorted(expected_ids)
    assert set(rows_by_id.values()) <= set(input_df.collect())


def without_broadcasts(spark):
    return session_settings(
        spark, {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def run_duckdb_query(query, **dataframes):
    with duckdb.connect() as connection:
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return sorted(connection.sql(query).fetchall())


def collect_sorted(df):
    return sorted(map(tuple, df.collect()))
