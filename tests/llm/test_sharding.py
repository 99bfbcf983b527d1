import zlib

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit, octet_length

from panelcast.llm import queries, sharding
from tests.llm.support import CONFLICTING_COLUMNS, make_documents, random_text

ROWS = [
    (i - 1500, "hot" if i % 3 == 0 else random_text(i, 1 + i % 7)) for i in range(3000)
]


def shard_and_verify(docs, order_by, shards=5, tolerance=0.01):
    size = coalesce(octet_length("text"), lit(0)) + 20
    sharded = (
        sharding.shard(docs, shards, order_by, size, tolerance)
        .withColumn("bytes", size)
        .toPandas()
    )
    sharded = sharded.sort_values(["shard", "slot"], ignore_index=True)
    assert sharded.slot.tolist() == sharded.groupby("shard").cumcount().tolist()
    assert sharded.shard.between(0, shards - 1).all()
    return sharded


@pytest.mark.parametrize(
    "order", [["doc_id"], ["text", "doc_id"]], ids=["dense ids", "hot string"]
)
def test_shards_are_sorted_and_within_tolerance(spark, order):
    sharded = shard_and_verify(make_documents(spark, ROWS), order)
    assert sharded.equals(sharded.sort_values(order, ignore_index=True))
    assert sorted(zip(sharded.doc_id, sharded.text)) == ROWS
    assert sharded.groupby("shard").bytes.sum().tolist() == pytest.approx(
        [sharded.bytes.sum() / 5] * 5, rel=0.01
    )


def test_result_is_independent_of_partitioning_and_range_size(spark, monkeypatch):
    baseline = shard_and_verify(
        make_documents(spark, ROWS, partitions=1), ["text", "doc_id"]
    )
    monkeypatch.setattr(sharding, "RANGE_BYTES", 2000)
    assert baseline.equals(
        shard_and_verify(
            make_documents(spark, ROWS[::-1], partitions=7), ["text", "doc_id"]
        )
    )


def test_zero_tolerance_splits_equal_sized_rows_evenly(spark):
    sharded = sharding.shard(spark.range(1001), 7, ["id"], lit(1), tolerance=0)
    assert {
        (row.id // 143, row.id % 143) == (row.shard, row.slot)
        for row in sharded.collect()
    } == {True}
    assert (
        sharded._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
        .count("Exchange ")
        == 1
    )


def test_shard_boundaries_match_sort_and_cumulative_sum(spark):
    rng = np.random.default_rng(0)
    keys = rng.choice(10**9, 2000, replace=False) - 10**8
    sizes = rng.lognormal(6, 1.5, 2000).astype(int) + 1
    prefix_sums = np.append(0, sizes[keys.argsort()].cumsum())
    boundaries = [
        np.abs(prefix_sums - prefix_sums[-1] * i / 7).argmin() for i in range(1, 7)
    ]
    shards = enumerate(np.split(np.sort(keys), boundaries))
    expected = [
        (key, shard, slot)
        for shard, shard_keys in shards
        for slot, key in enumerate(shard_keys)
    ]
    df = spark.createDataFrame(
        zip(keys.tolist(), sizes.tolist()), "key long, size long"
    )
    assert (
        sorted(
            sharding.shard(df, 7, ["key"], "size", tolerance=0).drop("size").collect()
        )
        == expected
    )


def test_preserves_edge_case_rows(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "x" * 2_000_000),
        (5, "é"),
    ]
    sharded = shard_and_verify(
        make_documents(spark, rows).withColumns(
            {"shard": lit("old"), "slot": lit("old")}
        ),
        ["doc_id"],
    )
    assert sharded.text.tolist() == [text for _, text in rows]
    assert sharded[sharded.doc_id == 3].shard.nunique() == 1
    assert (sharded[list(CONFLICTING_COLUMNS)] == "other").all(axis=None)


def test_handles_empty_input_and_null_sizes(spark):
    assert shard_and_verify(make_documents(spark, []), ["doc_id"]).empty
    null_size_rows = sharding.shard(spark.range(3), 2, ["id"], lit(None)).collect()
    assert sorted(row.slot for row in null_size_rows) == [0, 1, 2]


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError):
        sharding.shard(spark.range(3), 0, ["id"], "id")
    with pytest.raises(TypeError):
        sharding.shard(spark.range(3), 2, [col("id") / 2], "id")


def test_job_reports_every_document_and_balances_shards(spark, corpus):
    texts = dict(
        spark.read.parquet(f"{corpus}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    sharded = queries.balanced_shards(spark, corpus).toPandas()
    expected = {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert set(zip(sharded.doc_id, sharded["size"], sharded.text_crc32)) == expected
    target_size = sharded["size"].sum() / 8
    shard_sizes = sharded.groupby("shard")["size"].sum()
    assert shard_sizes.index.tolist() == list(range(8))
    assert (shard_sizes - target_size).abs().max() <= sharded["size"].max()
