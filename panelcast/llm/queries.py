"""Predefined corpus jobs. Each takes a Spark session and a data directory, and applies one operator to all rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    when,
    xxhash64,
)

from panelcast.functions.columns import alias_columns
from panelcast.llm import (
    chat,
    decontamination,
    exact_dedup,
    html_extraction,
    jaccard_join,
    minhash_dedup,
    packing,
    sharding,
    substring_dedup,
    token_alignment,
    toxicity,
    warc,
)
from panelcast.llm.bit_signatures import BitMinHash
from panelcast.llm.frames import as_utf8_bytes
from panelcast.llm.sentence_svm import SentenceSvm
from panelcast.sources.tables import read_with_inferred_schema
from panelcast.workspace import make_run_path


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to classes by linking those whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return jaccard_join.find_similarity_classes(
        read_with_inferred_schema(spark, data_dir, "documents")
    )


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and flag the one to keep in each group."""
    return exact_dedup.find_duplicate_groups(
        read_with_inferred_schema(spark, data_dir, "documents")
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, ordered by content hash so identical texts are adjacent."""
    documents = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    content = as_utf8_bytes("text")
    size = length(content).cast("long") + 1
    return sharding.shard(
        documents, shards, [xxhash64(content), "doc_id"], size
    ).select(
        "doc_id",
        *alias_columns(size=size, text_crc32=crc32(content), law=lit("bytes")),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 50+ words, runs of duplicate lines of 30+ words, and boilerplate of any length.

    A line is boilerplate if it occurs in at least ten documents. Rarer short lines may repeat by chance and are kept.
    """
    documents = read_with_inferred_schema(spark, data_dir, "documents")
    return substring_dedup.remove_repeats(
        documents, min_words=30, passage_words=50, window_words=30, common_docs=10
    )


ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referring AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(first IS NULL, 'response', 'revisit') AS record_type,
       first AS refers_to
FROM referring
"""


def archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, read them back, and return each page's metadata from its assembled capture."""
    files = warc.write_archives(
        read_with_inferred_schema(spark, data_dir, "pages"),
        folder or make_run_path(spark, "archives"),
    )
    captures = warc.assemble_captures(warc.read_records(files, payloads=False))
    payload_record = coalesce("original.response", "response")
    return captures.select(
        *alias_columns(
            page_id=warc.metadata_field(col("metadata"), "page-id").cast("long"),
            payload_bytes=payload_record["payload_bytes"],
            payload_digest=payload_record["payload_sha256"],
            record_type=col("response.record_type"),
            refers_to=warc.metadata_field(col("original.metadata"), "page-id").cast(
                "long"
            ),
        )
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content from the HTML container chosen by consensus across its host's pages."""
    return html_extraction.extract_main_text(
        read_with_inferred_schema(spark, data_dir, "pages")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item it matches best."""
    benchmark = decontamination.Benchmark(
        read_with_inferred_schema(spark, data_dir, "benchmark")
    )
    return decontamination.contamination_report(
        read_with_inferred_schema(spark, data_dir, "documents"), benchmark
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 512 to 8,192 tokens."""
    return packing.pack_documents(
        read_with_inferred_schema(spark, data_dir, "documents"), vocabulary=vocabulary
    )


def held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> SentenceSvm:
    """Train the toxicity classifier on the labelled documents that are not held out."""
    labels = read_with_inferred_schema(spark, data_dir, "labels").filter(~held_out())
    return toxicity.train(
        read_with_inferred_schema(spark, data_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    scored = toxicity.score(
        read_with_inferred_schema(spark, data_dir, "documents"),
        toxicity_model(spark, data_dir),
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations that are not contained in a longer one, with the spans to train on."""
    return chat.format_chats(
        read_with_inferred_schema(spark, data_dir, "conversations")
    )


def aligned_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizers: tuple[str, str] = token_alignment.DEFAULT_TOKENIZERS,
) -> DataFrame:
    """Align two tokenizers' output for each document, and report the corpus frequency of its alignment links.

    ``groups_sha256`` is the hash of the groups' token ids, serialised as ``a1,a2|b1;a3|b2,b3``. It is an empty string
    for documents with no tokens.
    """
    digest = when(col("n_groups") > 0, sha2("notation", 256)).otherwise("")
    count_cols = ["n_a", "n_b", "n_groups", "n_links"]
    link_stats = token_alignment.link_support(
        read_with_inferred_schema(spark, data_dir, "documents"),
        tokenizers=tokenizers,
        keep=[*count_cols, digest.alias("digest")],
    )
    return link_stats.select(
        "doc_id",
        *count_cols,
        "n_best",
        "count_sum",
        col("digest").alias("groups_sha256"),
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_zip(words, words[2:])[:greatest(len(words) - 1, 1)]) AS shingle FROM split
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), members AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose two-word shingles have a Jaccard similarity of at least 0.8.

    The document with the smallest id in each connected component is marked ``kept``.
    """
    return minhash_dedup.find_duplicate_components(
        read_with_inferred_schema(spark, data_dir, "documents"),
        scheme=BitMinHash(ngram=2),
    )
