"""All insults, obfuscated variants and surrounding sentences in this module are synthetic test data."""

import copy
import random
import re
import zlib
from collections import Counter
from functools import cache
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from panelcast.llm import queries, string_kernel, svm_training, toxicity
from panelcast.llm.sentence_svm import split_sentences
from panelcast.llm.string_kernel import Landmarks
from tests.llm.support import (
    assert_retained_rows,
    collect_by_id,
    make_documents,
    random_text,
    table,
    words,
)
from tests.support import data_folder

INSULTS = ("nincompoop", "blockhead", "dimwit", "numbskull")


def sentence(seed, insult=None):
    tokens = words(seed, 9)
    if insult:
        tokens.insert(random.Random(seed).randrange(10), insult)
    return " ".join(tokens) + "."


def labels(spark, rows):
    ids, toxic_flags = zip(*rows) if rows else ((), ())
    return table(spark, doc_id=(pa.int64(), ids), toxic=(pa.int32(), toxic_flags))


@pytest.fixture(scope="module")
def training(spark):
    texts = {
        doc_id: sentence(doc_id, INSULTS[doc_id // 4 % 4] if doc_id % 4 == 0 else None)
        for doc_id in range(800)
    }
    label_rows = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in texts),
        (0, 0),
        (1, None),
        (None, 1),
        (900, 1),
        (901, 0),
        (999, 1),
    ]
    return make_documents(spark, {**texts, 900: None, 901: ""}), labels(
        spark, label_rows
    )


@pytest.fixture(scope="module")
def model(training):
    return toxicity.train(*training, landmarks=64)


@cache
def profile(word):
    padded, weights = f" {word} ", Counter()
    for positions in combinations(range(len(padded)), string_kernel.SUBSEQUENCE_LENGTH):
        skipped = positions[-1] - positions[0] + 1 - len(positions)
        if skipped <= string_kernel.MAX_SKIPS:
            weight = string_kernel.DECAY**skipped * string_kernel.FADE ** positions[0]
            weights[tuple(padded[pos] for pos in positions)] += weight
    return {
        key: weight / np.linalg.norm(list(weights.values()))
        for key, weight in weights.items()
    }


def test_scores_match_reference_implementation(model):
    @cache
    def compute_margin(word):
        cosines = [
            sum(w * profile(landmark).get(key, 0) for key, w in profile(word).items())
            for landmark in model.landmarks.words
        ]
        return np.array(cosines) ** string_kernel.DEGREE @ model.weights

    def compute_boost(window):
        letters = "".join(window)
        skip_counts = {
            word: len(letters) - len(word)
            for word in model.insults
            if re.fullmatch(".*".join(word), letters)
        }
        decayed_margins = [
            compute_margin(word) * string_kernel.DECAY**count
            for word, count in skip_counts.items()
            if count <= 2
        ]
        return max(
            [
                0,
                *(
                    margin - sum(map(compute_margin, window))
                    for margin in decayed_margins
                ),
            ]
        )

    def compute_score(text):
        sentences = [part.split() for part in text.split(".")[:-1]]
        boosts = [
            sum(
                max(compute_boost(tokens[i : i + n]) for n in (1, 2, 3))
                for i in range(len(tokens))
            )
            for tokens in sentences
        ]
        margins = (
            np.array([sum(map(compute_margin, set(tokens))) for tokens in sentences])
            + boosts
            + model.bias
        )
        total = np.clip(margins + 0.5, 0, 1).sum()
        word_count = sum(len(set(tokens)) for tokens in sentences)
        features = [
            1,
            np.clip(margins + 1, 0, 1.5).max() / 1.5,
            *np.log1p([total, 100 * total / (word_count + 100)]),
        ]
        return 1 / (1 + np.exp(-model.calibration @ features))

    variants = [
        None,
        "dimwit",
        "dqimzwit",
        "di mw it",
        "blo ckxhead",
        "dimwitted",
        "dxixmxwit",
        "numb. skull",
    ]
    texts = [
        f"{sentence(f'a{n}', variant)} {sentence(f'b{n}', variants[n - 3])}"
        for n, variant in enumerate(variants)
    ]
    np.testing.assert_allclose(
        model.scores(pa.array(texts)), list(map(compute_score, texts)), atol=1e-9
    )


def test_window_seen_in_clean_text_is_allowlisted(model):
    texts = pa.array([sentence("x", "di mw it"), sentence("x", "dim w it")])
    allowlist_model = copy.copy(model)
    allowlist_model.excuse(texts[:1])
    assert (allowlist_model.scores(texts) >= 0.5).tolist() == [False, True]


def test_detects_obfuscated_insults_in_held_out_documents(spark):
    data_dir = data_folder("sf0.1")
    rng = random.Random(0)
    trained_model = queries.toxicity_model(spark, data_dir)
    tables = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    held_out = (
        next(tables).join(next(tables), "doc_id").where(queries.held_out()).toPandas()
    )

    def compute_positive_rate(label, fillers):
        def obfuscate(match):
            word = match[0]
            if word.lower() not in trained_model.insults:
                return word
            first, second = sorted(rng.sample(range(1, len(word)), 2))
            return (
                word[:first]
                + rng.choice(fillers)
                + word[first:second]
                + rng.choice(fillers)
                + word[second:]
            )

        texts = [
            re.sub(r"\w+", obfuscate, text)
            for text in held_out.text[held_out.toxic == label]
        ]
        return (trained_model.scores(pa.array(texts)) >= 0.5).mean()

    assert (
        compute_positive_rate(1, [""]) >= 0.9 and compute_positive_rate(0, [""]) < 0.01
    )
    assert (
        compute_positive_rate(1, ascii_lowercase) >= 0.8
        and compute_positive_rate(1, " ") >= 0.8
    )


def test_kernel_matches_reference_implementation():
    landmark_words = ["dimwit", "banana", "é"]
    query_words = ["dimwit", "dimxwit", "ananas", "é", "a", "timid"]
    cosines = [
        [
            sum(w * profile(b).get(key, 0) for key, w in profile(a).items())
            for b in landmark_words
        ]
        for a in query_words
    ]
    [actual] = Landmarks(landmark_words).kernel(query_words)
    np.testing.assert_allclose(
        actual, np.array(cosines) ** string_kernel.DEGREE, atol=1e-12
    )


def test_nystrom_features_are_exact_on_landmarks():
    landmarks = Landmarks(["dimwit", "dimwits", "timid", "dimwit"])
    [kernel] = landmarks.kernel(landmarks.words)
    features = kernel @ landmarks.whitening()
    np.testing.assert_allclose(features @ features.T, kernel, atol=1e-9)


def test_splits_sentences_and_normalizes_words():
    unpunctuated_text = " ".join(map(str, range(10, 51)))
    sentences = split_sentences(
        pa.array(
            ["A b, c.d-E! x y z w\nNext next ... one", "", "?!", unpunctuated_text]
        )
    )
    sentence_tokens = np.split(
        np.array(sentences.spell(np.arange(len(sentences.hashes)))),
        sentences.firsts[1:],
    )
    assert [" ".join(tokens) for tokens in sentence_tokens[:4]] == [
        "a b cde",
        "xyzw",
        "next",
        "one",
    ]
    assert [len(tokens) for tokens in sentence_tokens[4:]] == [32, 9]
    assert sentences.texts.tolist() == [0, 0, 0, 0, 3, 3]


@pytest.mark.parametrize(
    "disguise",
    [
        str.upper,
        " ".join,
        ".".join,
        lambda word: f"{word[:3]} {word[3:]}",
        lambda word: f"{word[:3]}7{word[3:]}",
        lambda word: word[:2] + word[1:],
        lambda word: f"{word[0]}x{word[1:]}",
        lambda word: f"{word}ish",
        lambda word: f"{word[0]}q{word[1:3]}z{word[3:]}",
        lambda word: f"{word[:2]} {word[2:4]} {word[4:]}",
        lambda word: f"{word[:2]}x {word[2:4]} y{word[4:]}",
    ],
    ids="shouted spaced dotted split inserted doubled early inflected twice thirds both".split(),
)
def test_detects_obfuscated_insults_in_unseen_sentences(model, disguise):
    texts = [sentence(f"unseen {i}", disguise(INSULTS[i % 4])) for i in range(40)]
    assert (model.scores(pa.array(texts)) >= 0.5).mean() >= 0.95


def test_false_positive_rate_is_low_on_unseen_sentences(model):
    assert (
        model.scores(pa.array([sentence(f"clean {i}") for i in range(500)])) >= 0.5
    ).mean() <= 0.01


def test_handles_edge_case_rows_and_insult_at_end_of_long_text(spark, model):
    long_text = random_text("long", 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, f"{long_text} dimwit"),
        (6, "x" * 50_000),
        (None, "dimwit"),
    ]
    docs = make_documents(spark, rows).withColumn("score", lit("old"))
    scored = collect_by_id(toxicity.score(docs, model))
    assert {doc_id for doc_id, row in scored.items() if row.predicted} == {5, None}
    assert 0 <= scored[1].score == scored[2].score == scored[3].score < 0.5
    assert_retained_rows(toxicity.drop_toxic(docs, model), docs, [1, 2, 3, 4, 6])
    assert (
        toxicity.drop_toxic(make_documents(spark, [(1, "twice")] * 2), model).count()
        == 2
    )
    assert toxicity.score(make_documents(spark, []), model).collect() == []


def test_training_sample_respects_byte_limit(training, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "fit_svm",
        lambda sample, toxic_fraction, *args: (sample.to_pandas(), toxic_fraction),
    )
    sample, toxic_fraction = toxicity.train(*training, sample_bytes=4000)
    assert sample.groupby("toxic").text.sum().map(len).between(500, 2000).tolist() == [
        True,
        True,
    ]
    assert toxic_fraction == pytest.approx(0.25, abs=0.01)


def test_sentence_limit_can_be_set_or_disabled(training, monkeypatch):
    class_counts = []
    original_hinge = svm_training._squared_hinge
    monkeypatch.setattr(
        svm_training,
        "_squared_hinge",
        lambda signs: class_counts.append(Counter(signs)) or original_hinge(signs),
    )
    toxicity.train(*training, landmarks=64, sample_sentences=20)
    assert class_counts[-1][1] == 2 * 20 and 20 <= class_counts[-1][-1] <= 3 * 20
    toxicity.train(*training, landmarks=64, sample_sentences=None)
    assert class_counts[-1] == {
        1: 200 * (1 + svm_training.VARIANTS_PER_INSULT),
        -1: 600,
    }
    with pytest.raises(ValueError):
        toxicity.train(*training, sample_sentences=0)


@pytest.mark.parametrize(
    ("marks", "score"),
    [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 5), ([(1, 1), (2, 1)], 3 / 5)],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, marks, score):
    prior_model = toxicity.train(
        make_documents(spark, {1: "one", 2: "two"}), labels(spark, marks)
    )
    assert prior_model.scores(pa.array(["one", "", "other"])) == pytest.approx(
        [score] * 3
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(spark, tmp_path):
    data_dir = data_folder("sf0.01")
    true_labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    corrupted_label = when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    true_labels.withColumn("toxic", corrupted_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scored = (
        queries.toxicity_scores(spark, str(tmp_path))
        .join(true_labels, "doc_id")
        .toPandas()
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    assert (held_out.predicted == held_out.toxic).mean() >= 0.93
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.6
