"""Toxicity scoring using a support vector machine with a subsequence string kernel and Nyström landmarks.

Spark draws a size-bounded training sample, and a single process fits the SVM on it (``svm_training``). The model is
a few hundred words with their weights. It is broadcast, and scores every sentence of every text without a shuffle.

Insults are still recognised with letters or punctuation inserted, spelt out with spaces, or split into several words.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    octet_length,
    xxhash64,
)

from panelcast.functions.columns import alias_columns
from panelcast.llm.batches import iter_chunks
from panelcast.llm.frames import (
    broadcast_with_code,
    prepare_documents,
    broadcast_if_small,
    as_valid_text,
    limit_arrow_batch_size,
)
from panelcast.llm.sentence_svm import KernelLimits, SentenceSvm
from panelcast.llm.svm_training import SENTENCES_PER_PASS, fit_svm
from panelcast.operators.long_series import running_sums
from panelcast.workspace import checkpoint

_ROW_OVERHEAD = (
    64  # bytes added per row, so the byte budget also caps the sample's row count
)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_bytes: int = 16 << 20,
    landmarks: int = 384,
    sample_sentences: int | None = SENTENCES_PER_PASS,
    limits: KernelLimits = KernelLimits(),
) -> SentenceSvm:
    """Train a classifier on the sentences, or longer texts, that ``labels`` marks as 1 (toxic) or 0.

    The SVM is fitted on a sample of whole, deduplicated texts totalling at most ``sample_bytes``, half for each class.
    Sampling is deterministic and depends only on the texts. Null labels are ignored, and a text with conflicting labels
    is treated as toxic. If either class has no examples, every text gets the same score: the smoothed fraction of toxic
    labels, which is 1/3 if there are no labels at all.

    ``sample_sentences`` is a second limit within that sample, independent of ``sample_bytes``. The final fit uses at
    most that many toxic sentences, as many obfuscated insults, and three times as many clean sentences. If None, it
    uses them all, at four bytes per sentence per landmark. Landmark selection and calibration use the whole sample.
    """
    if sample_bytes < 1 or landmarks < 1:
        raise ValueError("sample_bytes and landmarks must be positive")
    if sample_sentences is not None and sample_sentences < 1:
        raise ValueError("sample_sentences must be positive or None")
    if (
        min(limits) < 0
        or min(limits.sentence_words, limits.word_letters, limits.window_words) < 1
    ):
        raise ValueError(
            "sentences, words and windows cannot be empty, and no limit can be negative"
        )
    texts = prepare_documents(docs, id_col, text_col)
    valid_labels = labels.select(
        *alias_columns(
            id=col(id_col).cast("long"), toxic=col(label_col).cast("boolean")
        )
    ).dropna()
    digests = texts.select(
        "id",
        *alias_columns(
            digest=xxhash64("text"), size=octet_length("text") + _ROW_OVERHEAD
        )
    )
    deduplicated = checkpoint(
        digests.join(valid_labels, "id")
        .groupBy("digest", "size")
        .agg(*alias_columns(id=F.min("id"), toxic=F.max("toxic")))
    )
    n_toxic, n_labelled = deduplicated.agg(count_if("toxic"), count("*")).first()

    bytes_per_class = sample_bytes // 2
    cumulative_sizes = running_sums(
        deduplicated.filter(col("size") <= bytes_per_class),
        ["toxic"],
        ["digest"],
        {"so_far": col("size")},
    )
    sampled_ids = broadcast_if_small(
        cumulative_sizes.filter(col("so_far") <= bytes_per_class).select(
            "id", "digest", "toxic"
        ),
        24,
    )
    sample = texts.join(sampled_ids, "id").drop("id").toArrow().sort_by("digest")
    return fit_svm(
        sample, (n_toxic + 1) / (n_labelled + 3), landmarks, sample_sentences, limits
    )


def score(docs: DataFrame, model: SentenceSvm, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that each text is toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

    Every row is scored, including duplicates and rows with a null id. A null or empty text gets the same score as a
    text with no toxic words. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn("score", _toxicity_probability(docs, model, text_col))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SentenceSvm, text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_toxicity_probability(docs, model, text_col) < threshold)


def _toxicity_probability(docs: DataFrame, model: SentenceSvm, text_col: str) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_model = broadcast_with_code(docs.sparkSession, model)

    @arrow_udf("double")
    def toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(
            (pa.record_batch({"text": texts}) for texts in text_batches), "text"
        ):
            yield pa.array(broadcast_model.value.scores(chunk["text"]))

    # Round off floating-point noise, which depends on which words were evaluated in the same batch.
    return F.round(toxicity(as_valid_text(text_col)), 9)
