"""Fit a ``SentenceSvm`` to a bounded sample of labelled texts.

A single-sentence text labels that sentence directly. In a longer clean text every sentence is clean, but a toxic label
only means that at least one sentence is toxic. As in MI-SVM (Andrews, Tsochantaridis and Hofmann, 2002), training
therefore alternates between selecting positive sentences and fitting the SVM. Each pass also mines hard negatives.
"""

from collections.abc import Callable, Sequence
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa

from panelcast.llm.batches import iter_chunks, slices_by_weight, sorted_unique
from panelcast.llm.sentence_svm import (
    KernelLimits,
    SentenceSvm,
    logistic,
    pool_sentence_margins,
    split_sentences,
)
from panelcast.llm.string_kernel import Landmarks
from panelcast.llm.words import span_hashes

PASSES = 2
SENTENCES_PER_PASS = 4000
VARIANTS_PER_INSULT = 4  # augmented examples per insult, subject to the per-pass limit
STEM_LENGTH = 5
SEED_LOG_ODDS = 1.5  # first-pass threshold: a sentence in a toxic text is positive if any word reaches these log odds
SVM_PENALTY = 1.0
CALIBRATION_PENALTY = 0.1


class _TrainingSample:
    """Sentences from the training texts, with words encoded as indices into ``vocabulary``.

    ``fresh`` marks the first occurrence of each sentence per label. Without this deduplication, near-duplicate texts
    would make all of their words look predictive.
    """

    def __init__(self, labelled: pa.Table, kernel_limits: KernelLimits):
        self.labels = labelled["toxic"].to_numpy()
        word_to_id: dict[str, int] = {}
        word_ids, lengths, text_indices = ([np.zeros(0, np.int32)] for _ in range(3))
        row_offset = 0
        for chunk in iter_chunks(labelled.to_batches(), "text"):
            sentences = split_sentences(chunk["text"], kernel_limits)
            _, first_indices, inverse = np.unique(
                sentences.hashes, return_index=True, return_inverse=True
            )
            unique_ids = [
                word_to_id.setdefault(word, len(word_to_id))
                for word in sentences.spell(first_indices)
            ]
            word_ids.append(np.array(unique_ids, np.int32)[inverse])
            lengths.append(np.diff(sentences.firsts, append=len(inverse)))
            text_indices.append(sentences.texts + row_offset)
            row_offset += len(chunk)
        self.vocabulary = np.array(list(word_to_id), object)
        self.words, self.lengths, self.texts = map(
            np.concatenate, (word_ids, lengths, text_indices)
        )
        self.firsts = np.cumsum(self.lengths) - self.lengths
        sentence_hashes = span_hashes(
            self.words.view(np.uint32), self.firsts, self.firsts + self.lengths
        )
        self.fresh = ~pd.Index(sentence_hashes + self.labels[self.texts]).duplicated()

    def toxic_odds(self, groups: np.ndarray) -> np.ndarray:
        """Return, for each word, a conservative log ratio of its group's frequency in toxic versus clean texts."""
        num_texts = len(self.labels)
        occurrences = groups[self.words] * num_texts + np.repeat(
            self.texts, self.lengths
        )
        group_ids, text_indices = np.divmod(
            sorted_unique(occurrences[np.repeat(self.fresh, self.lengths)]), num_texts
        )
        toxic_rate = self.labels.mean()
        toxic_counts = (
            np.bincount(group_ids, self.labels[text_indices]) + 2 * toxic_rate
        )
        clean_counts = np.bincount(group_ids, ~self.labels[text_indices]) + 2 * (
            1 - toxic_rate
        )
        return (
            np.log(toxic_counts / toxic_rate * (1 - toxic_rate) / clean_counts)
            - 2 / np.sqrt(toxic_counts)
        )[groups]

    def witnesses(self, scores: np.ndarray, threshold: float) -> np.ndarray:
        """Return the indices of positive sentences: each toxic text's top scorer and any that reach ``threshold``."""
        max_scores = np.full(len(self.labels), -np.inf)
        np.maximum.at(max_scores, self.texts, scores)
        return np.flatnonzero(
            self.fresh
            & self.labels[self.texts]
            & (scores >= max_scores.clip(max=threshold)[self.texts])
        )

    def sentence(self, index: int) -> np.ndarray:
        return self.words[self.firsts[index] : self.firsts[index] + self.lengths[index]]


def fit_svm(
    labelled: pa.Table,
    toxic_rate: float,
    n_landmarks: int,
    max_per_pass: int | None = SENTENCES_PER_PASS,
    kernel_limits: KernelLimits = KernelLimits(),
) -> SentenceSvm:
    """Train on the ``text`` and ``toxic`` columns, calibrating scores to a base rate of ``toxic_rate``.

    Each pass samples up to ``max_per_pass`` each of positives, augmented insults and hard negatives (None: no limit).
    """
    sample = _TrainingSample(labelled, kernel_limits)
    rng = np.random.default_rng(0)
    clean_indices = np.flatnonzero(sample.fresh & ~sample.labels[sample.texts])
    if len(clean_indices) in (0, sample.fresh.sum()):
        prior = np.log(toxic_rate / (1 - toxic_rate))
        return SentenceSvm(
            Landmarks(["-"]), np.zeros(1), -1.0, np.array([prior, 0, 0, 0])
        )

    # Choose landmarks from the words and stems most associated with toxic texts, since these drive the prediction.
    stem_ids = pd.factorize(
        np.array([word[:STEM_LENGTH] for word in sample.vocabulary], object)
    )[0]
    word_log_odds = sample.toxic_odds(np.arange(len(stem_ids)))
    word_scores = np.maximum(word_log_odds, sample.toxic_odds(stem_ids))
    landmarks = Landmarks(
        sample.vocabulary[np.lexsort([-word_log_odds, -word_scores])[:n_landmarks]],
        kernel_limits.skipped_letters,
    )
    whitening = landmarks.whitening()

    scores = np.maximum.reduceat(word_scores[sample.words], sample.firsts)
    threshold = SEED_LOG_ODDS
    negatives = rng.permutation(clean_indices)[:max_per_pass]
    for _ in range(PASSES):
        positives = rng.permutation(sample.witnesses(scores, threshold))[:max_per_pass]
        negatives = np.union1d(
            negatives,
            clean_indices[
                np.argsort(-scores[clean_indices], kind="stable")[:max_per_pass]
            ],
        )
        toxic_sentences = [sample.sentence(index) for index in positives]
        examples = [
            sample.vocabulary[word_ids]
            for word_ids in [*map(sample.sentence, negatives), *toxic_sentences]
        ]
        insults = [
            sample.vocabulary[word_ids[word_scores[word_ids].argmax()]]
            for word_ids in toxic_sentences
        ]
        examples += [
            [_insert_random_letter(insult, rng)]
            for insult in (insults * VARIANTS_PER_INSULT)[:max_per_pass]
        ]
        signs = np.where(np.arange(len(examples)) < len(negatives), -1.0, 1.0)
        coefs = _minimise(
            _features(examples, landmarks, whitening),
            _squared_hinge(signs),
            SVM_PENALTY,
        )
        model = SentenceSvm(
            landmarks, whitening @ coefs[1:], coefs[0], np.zeros(0), kernel_limits
        )
        word_scores = model.word_margins(sample.vocabulary)
        scores = np.add.reduceat(word_scores[sample.words], sample.firsts) + model.bias
        threshold = 0.0

    sample_toxic_rate = sample.labels.mean()
    weights = np.where(
        sample.labels,
        toxic_rate / sample_toxic_rate,
        (1 - toxic_rate) / (1 - sample_toxic_rate),
    )
    pooled_features = pool_sentence_margins(
        scores, sample.texts, sample.lengths, len(sample.labels)
    )
    model.calibration = _minimise(
        pooled_features, _log_loss(sample.labels, weights), CALIBRATION_PENALTY
    )
    for chunk in iter_chunks(labelled.filter(~sample.labels).to_batches(), "text"):
        model.excuse(chunk["text"])
    return model


def _insert_random_letter(word: str, rng: np.random.Generator) -> str:
    """Insert a random letter into ``word``. Used as a one-word example so the model generalises to obfuscations."""
    position = rng.integers(1, max(2, len(word)))
    return word[:position] + ascii_lowercase[rng.integers(26)] + word[position:]


def _features(
    sentences: Sequence[Sequence[str]], landmarks: Landmarks, whitening: np.ndarray
) -> np.ndarray:
    """Return an intercept column followed by the Nyström features of each sentence."""
    features = np.ones((len(sentences), 1 + whitening.shape[1]), np.float32)
    lengths = np.array([len(words) for words in sentences])
    for batch_slice in slices_by_weight(lengths, 8192):
        word_ids, unique_words = pd.factorize(
            np.array(
                [word for words in sentences[batch_slice] for word in words], object
            )
        )
        kernel_rows = np.vstack(list(landmarks.kernel(unique_words)), dtype=np.float32)
        sentence_sums = [
            kernel_rows[ids].sum(axis=0)
            for ids in np.split(word_ids, np.cumsum(lengths[batch_slice])[:-1])
        ]
        features[batch_slice, 1:] = np.array(sentence_sums) @ whitening
    return features


Loss = Callable[
    [np.ndarray], tuple[float, np.ndarray, np.ndarray]
]  # outputs -> (total loss, gradient, Hessian diagonal)


def _squared_hinge(signs: np.ndarray) -> Loss:
    def loss_fn(outputs: np.ndarray):
        hinge = np.maximum(1 - signs * outputs, 0)
        return hinge @ hinge / 2, -signs * hinge, (hinge > 0).astype(float)

    return loss_fn


def _log_loss(labels: np.ndarray, weights: np.ndarray) -> Loss:
    def loss_fn(outputs: np.ndarray):
        probs = logistic(outputs)
        total = weights @ (np.logaddexp(0, outputs) - labels * outputs)
        return total, weights * (probs - labels), weights * probs * (1 - probs)

    return loss_fn


def _minimise(features: np.ndarray, loss_fn: Loss, penalty: float) -> np.ndarray:
    """Minimise a convex loss with damped Newton steps. The ridge ``penalty`` excludes the intercept (first feature)."""
    ridge = np.append(1e-6, np.full(features.shape[1] - 1, penalty))

    def objective(coefs: np.ndarray) -> float:
        return (
            loss_fn(features @ coefs.astype(features.dtype))[0] + ridge @ coefs**2 / 2
        )

    next_coefs = np.zeros(len(ridge))
    while next_coefs is not None:
        coefs = next_coefs
        _, output_grad, hessian_diag = loss_fn(features @ coefs.astype(features.dtype))
        weighted_features = features[hessian_diag > 0]
        weighted_features *= np.sqrt(hessian_diag[hessian_diag > 0, None])
        gradient = output_grad.astype(features.dtype) @ features + ridge * coefs
        step = np.linalg.solve(
            weighted_features.T @ weighted_features + np.diag(ridge), gradient
        )
        candidates = (coefs - step / 2**num_halvings for num_halvings in range(20))
        target_objective = objective(coefs) * (1 - 1e-6)
        next_coefs = next(
            (
                candidate
                for candidate in candidates
                if objective(candidate) < target_objective
            ),
            None,
        )
    return coefs
