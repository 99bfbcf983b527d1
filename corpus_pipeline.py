"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except the
last preserves the input schema.

Null text is treated as empty. Empty texts are never flagged as toxic or contaminated; they are deduplicated to a single
document, which is packed as one end-of-text token. The first stage passes through duplicate rows and rows with a null
id; every later stage deduplicates by id and drops null ids. Ties are broken by the smallest id. Empty input produces
empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import decontamination, exact_dedup, jaccard_join, packing, toxicity
from panelcast.llm.queries import toxicity_model
from panelcast.session import build_session
from panelcast.sources.filesystem import FileSystem
from panelcast.sources.tables import read_with_inferred_schema
from panelcast.workspace import make_run_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the longest."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    benchmark = decontamination.Benchmark(
        read_with_inferred_schema(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table and return the packed sequences.

    Each stage's output is checkpointed as Parquet under the stage name and read back by the next stage. Output is
    committed by renaming a staging directory, so a rerun with the same ``output_dir`` skips completed stages.
    ``output_dir`` defaults to a new directory in the shared workspace.
    """
    run_dir = output_dir or make_run_path(spark, "corpus")
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    fs = FileSystem(spark, run_dir)
    for name, stage in STAGES:
        if not fs.exists(f"{run_dir}/{name}"):
            staging_path = f"{run_dir}/unfinished-{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            fs.rename(staging_path, f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a folder for the result of each stage")
    arguments = parser.parse_args()
    print(run(build_session(), arguments.tables, arguments.output).count(), "sequences")
