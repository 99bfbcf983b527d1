import pytest

import corpus_pipeline
from panelcast.llm import queries
from tests.llm.support import collect_sorted

SHUFFLING_JOBS = [
    queries.exact_duplicates,
    queries.balanced_shards,
    queries.repeated_passages,
    queries.archive_round_trip,
    queries.packed_sequences,
    queries.maximal_chats,
    queries.near_duplicate_classes,
    queries.main_texts,
    queries.benchmark_leaks,
    queries.aligned_tokens,
    queries.near_duplicate_components,
    queries.toxicity_scores,
]


def lose_shuffle_output(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_job_recovers_from_shuffle_output_loss(spark, corpus, job):
    result = job(spark, corpus)
    expected = collect_sorted(result)
    lose_shuffle_output(spark)
    assert collect_sorted(result) == expected


def test_pipeline_recovers_from_shuffle_output_loss_in_every_stage(
    spark, corpus, monkeypatch
):
    def with_shuffle_loss(stage):
        def wrapper(*args):
            stage_df = stage(*args)
            lose_shuffle_output(spark)
            return stage_df

        return wrapper

    expected = collect_sorted(corpus_pipeline.run(spark, corpus))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, with_shuffle_loss(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    assert collect_sorted(corpus_pipeline.run(spark, corpus)) == expected
