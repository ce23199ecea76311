"""A sentence-level SVM with a subsequence kernel, approximated using Nystroem landmarks.

The kernel of two sentences is the sum of the subsequence kernel over their words. A sentence's margin is therefore
also a sum over its words, and a batch needs only one kernel evaluation per distinct word.

Labels apply to whole texts, which may be single sentences. Every sentence of a clean text is clean, but a toxic text
may contain just one toxic sentence. Training therefore alternates between fitting the SVM and using it to select
those sentences, as in the multiple-instance SVMs of Andrews, Tsochantaridis and Hofmann (2002).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from snapledger.llm.batches import (
    offsets_to_segment_ids,
    concat_ranges,
    memoize_by_word,
    find_run_offsets,
)
from snapledger.llm.sentences import Sentences, split_sentences
from snapledger.llm.string_kernel import LandmarkIndex, SubsequenceKernel

_TRAINING_ROUNDS = 3
_SENTENCES_PER_TEXT = 3
_SENTENCES_PER_BLOCK = 400
_SLACK_COST = 2.0
# During landmark selection, a toxic text's weight is multiplied by this for each selected landmark it contains.
_COVERED_TEXT_WEIGHT = 0.5
# A sentence starts contributing to its text's score at this margin, and contributes fully one unit above it.
_BORDERLINE_MARGIN = -0.7
# Shorter texts are scored as if they had this many words.
_PASSAGE_WORDS = 50


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words and their weights, the sentence-level bias, and the logistic calibration coefficients."""

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = -1.0
    curve: tuple[float, ...] = ()

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that scores a column of texts. Every score is 0 if the model has no landmarks."""
        if not self.landmarks:
            return lambda texts: np.zeros(len(texts))
        index = LandmarkIndex(self.kernel, list(self.landmarks))
        weights = np.array(self.weights)
        score_words = memoize_by_word(
            lambda words: pa.array(index.weighted_sums(words, weights))
        )

        def score(texts: pa.Array) -> np.ndarray:
            sentences = split_sentences(texts)
            margins = _compute_margins(
                sentences, score_words(sentences.vocabulary).to_numpy(), self.bias
            )
            return _sigmoid(
                _build_calibration_features(sentences, margins) @ self.curve
            )

        return score


def fit_model(
    texts: pa.Array | pa.ChunkedArray,
    is_toxic: np.ndarray,
    kernel: SubsequenceKernel,
    max_landmarks: int,
) -> ToxicityModel:
    """Fit a model to labeled texts. The model has no landmarks unless some word is indicative of toxic texts.

    Up to half of the landmarks are such words. Each round adds hard negatives (the clean words closest to a false
    positive), labels each text's highest-margin sentences, and fits the SVM to those and to obfuscated insults.
    """
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(kernel)
    sentences = split_sentences(texts)
    word_scores = _select_discriminative_words(sentences, is_toxic, max_landmarks // 2)
    if not word_scores.any():
        return ToxicityModel(kernel)
    in_toxic_text = is_toxic[
        offsets_to_segment_ids(sentences.bounds[sentences.text_bounds])
    ]
    clean_counts = np.bincount(
        sentences.words[~in_toxic_text], minlength=len(word_scores)
    )
    toxic_counts = np.bincount(
        sentences.words[in_toxic_text], minlength=len(word_scores)
    )
    landmark_ids = np.flatnonzero(word_scores)
    bias = -word_scores.max()
    negatives = np.empty(0, np.int64)
    for rounds_left in range(_TRAINING_ROUNDS, 0, -1):
        landmark_ids = _add_hard_negative_words(
            landmark_ids,
            word_scores,
            clean_counts,
            (max_landmarks - len(landmark_ids)) // rounds_left,
        )
        landmarks = sentences.vocabulary.take(landmark_ids)
        index = LandmarkIndex(kernel, landmarks.to_pylist())

        hard_negatives, positives = _select_training_sentences(
            sentences, is_toxic, _compute_margins(sentences, word_scores, bias)
        )
        negatives = np.union1d(negatives, hard_negatives)
        insult_ids = landmark_ids[
            (word_scores[landmark_ids] + bias > 0) & (clean_counts[landmark_ids] == 0)
        ]
        obfuscated = _generate_obfuscated_insults(
            sentences.vocabulary.take(insult_ids),
            toxic_counts[insult_ids],
            len(positives) // 2,
        )
        blocks = chain(
            _iter_kernel_blocks(sentences, np.append(negatives, positives), index),
            [index.similarities(obfuscated)],
        )
        labels = np.repeat([-1, 1], [len(negatives), len(positives) + len(obfuscated)])

        projection = _nystroem_map(index, landmarks)
        svm_weights, bias = _fit_linear_svm(
            np.vstack([block @ projection for block in blocks]), labels
        )
        weights = projection @ svm_weights
        word_scores = index.weighted_sums(sentences.vocabulary, weights)
    platt_coefs = _fit_platt_scaling(
        _build_calibration_features(
            sentences, _compute_margins(sentences, word_scores, bias)
        ),
        is_toxic,
    )
    return ToxicityModel(
        kernel,
        tuple(landmarks.to_pylist()),
        tuple(weights.tolist()),
        bias,
        tuple(platt_coefs.tolist()),
    )


def _add_hard_negative_words(
    landmark_ids: np.ndarray,
    word_scores: np.ndarray,
    clean_counts: np.ndarray,
    max_words: int,
) -> np.ndarray:
    hardness = np.maximum(word_scores, 0) ** 2 * clean_counts
    hardness[landmark_ids] = 0
    hardest_ids = np.argsort(-hardness, kind="stable")[:max_words]
    return np.union1d(landmark_ids, hardest_ids[hardness[hardest_ids] > 0])


def _select_training_sentences(
    sentences: Sentences, is_toxic: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the negative and positive training sentences.

    Negatives are each clean text's top few sentences by margin. Positives are each toxic text's top sentence, plus
    the next few if their margin is positive.
    """
    text_ids = offsets_to_segment_ids(sentences.text_bounds)
    order = np.lexsort((-margins, text_ids))
    rank = np.arange(len(text_ids)) - sentences.text_bounds[text_ids]
    in_top_k = rank < _SENTENCES_PER_TEXT
    return (
        order[~is_toxic[text_ids] & in_top_k],
        order[is_toxic[text_ids] & in_top_k & ((rank == 0) | (margins[order] > 0))],
    )


def _generate_obfuscated_insults(
    insults: pa.Array, frequencies: np.ndarray, num_samples: int
) -> pa.Array:
    """Generate about ``num_samples`` one-word sentences: insults with ``*`` inserted, in proportion to frequency."""
    samples_per_word = frequencies * num_samples // max(frequencies.sum(), 1)
    insertions = (
        (word, 1 + i % len(word))
        for word, count in zip(insults.to_pylist(), samples_per_word)
        for i in range(count)
    )
    return pa.array(
        [f"{word[:pos]}*{word[pos:]}" for word, pos in insertions if pos < len(word)],
        pa.string(),
    )


def _nystroem_map(index: LandmarkIndex, landmarks: pa.Array) -> np.ndarray:
    """Return the projection from landmark kernel values to features whose dot product approximates the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        index.similarities(landmarks).astype(np.float64)
    )
    return (
        eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(eigenvalues[eigenvalues > 1e-4])
    ).astype(np.float32)


def _compute_margins(
    sentences: Sentences, word_scores: np.ndarray, bias: float
) -> np.ndarray:
    return np.add.reduceat(word_scores[sentences.words], sentences.bounds[:-1]) + bias


def _build_calibration_features(
    sentences: Sentences, margins: np.ndarray
) -> np.ndarray:
    """Return two features per text: an intercept and the square root of its toxic sentences per passage.

    Sentences near the decision boundary count fractionally.
    """
    num_texts = len(sentences.text_bounds) - 1
    toxic_counts = np.bincount(
        offsets_to_segment_ids(sentences.text_bounds),
        np.clip(margins - _BORDERLINE_MARGIN, 0, 1),
        num_texts,
    )
    passage_counts = np.maximum(
        np.diff(sentences.bounds[sentences.text_bounds]) / _PASSAGE_WORDS, 1
    )
    return np.stack(
        [np.ones(num_texts), np.sqrt(toxic_counts / passage_counts)], axis=1
    )


def _select_discriminative_words(
    sentences: Sentences, is_toxic: np.ndarray, max_words: int
) -> np.ndarray:
    """Return word scores: positive for up to ``max_words`` words that distinguish toxic from clean texts, else 0.

    Selection is greedy, and texts already covered by selected words are progressively down-weighted. Otherwise many
    near-duplicates of one toxic text would make all of its words look toxic.
    """
    vocab_size = len(sentences.vocabulary)
    text_word_keys = np.sort(
        offsets_to_segment_ids(sentences.bounds[sentences.text_bounds]) * vocab_size
        + sentences.words
    )
    text_ids, word_ids = np.divmod(
        text_word_keys[find_run_offsets(text_word_keys)[:-1]], vocab_size
    )
    toxic_freq, clean_freq = (
        np.bincount(word_ids[is_toxic[text_ids] == label], minlength=vocab_size)
        for label in (True, False)
    )
    expected_freq = (clean_freq + 0.5) * is_toxic.sum() / (~is_toxic).sum()
    purity = np.where(
        (toxic_freq > 1) & (toxic_freq > 4 * expected_freq),
        1 - 4 * expected_freq / np.maximum(toxic_freq, 1),
        0,
    )
    purity[pc.binary_length(sentences.vocabulary).to_numpy() == 0] = 0
    candidates = np.flatnonzero(purity)
    is_relevant = is_toxic[text_ids] & (purity[word_ids] > 0)
    text_ids, word_ids = text_ids[is_relevant], np.searchsorted(
        candidates, word_ids[is_relevant]
    )
    word_scores = np.zeros(vocab_size)
    text_weights = np.ones(len(is_toxic))
    for _ in range(min(max_words, len(candidates))):
        gains = (
            np.bincount(word_ids, text_weights[text_ids])
            * purity[candidates]
            * (word_scores[candidates] == 0)
        )
        best = np.argmax(gains)
        if gains[best] < 1:
            break
        word_scores[candidates[best]] = np.log1p(gains[best])
        text_weights[text_ids[word_ids == best]] *= _COVERED_TEXT_WEIGHT
    return word_scores


def _iter_kernel_blocks(
    sentences: Sentences, sentence_ids: np.ndarray, index: LandmarkIndex
) -> Iterator[np.ndarray]:
    """Yield the kernel matrix between the given sentences and the landmarks, in blocks of rows."""
    for block in _split_into_blocks(sentence_ids):
        lengths = sentences.bounds[block + 1] - sentences.bounds[block]
        word_ids, inverse = np.unique(
            sentences.words[concat_ranges(sentences.bounds[block], lengths)],
            return_inverse=True,
        )
        similarities = index.similarities(sentences.vocabulary.take(word_ids))
        yield np.add.reduceat(similarities[inverse], np.cumsum(lengths) - lengths)


def _split_into_blocks(sentence_ids: np.ndarray) -> list[np.ndarray]:
    return np.array_split(sentence_ids, len(sentence_ids) // _SENTENCES_PER_BLOCK + 1)


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize squared hinge loss, by Newton steps on the current support vectors."""
    l2_penalty = np.append(np.full(features.shape[1], 0.5 / _SLACK_COST), 1e-6)

    def compute_slack(params: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (features @ params[:-1].astype(np.float32) + params[-1]), 0
        )

    def compute_loss(params: np.ndarray) -> float:
        return l2_penalty @ params**2 + np.sum(compute_slack(params) ** 2)

    params = np.zeros(len(l2_penalty))
    while True:
        hessian = np.diag(l2_penalty)
        rhs = np.zeros(len(l2_penalty))
        for support_ids in _split_into_blocks(np.flatnonzero(compute_slack(params))):
            support_vectors = np.column_stack(
                [features[support_ids], np.ones(len(support_ids))]
            )
            hessian += support_vectors.T @ support_vectors
            rhs += support_vectors.T @ labels[support_ids]
        step = np.linalg.solve(hessian, rhs) - params
        next_params = min(
            (params + step / 2**halvings for halvings in range(5)), key=compute_loss
        )
        if compute_loss(next_params) >= compute_loss(params) * (1 - 1e-4):
            return params[:-1], float(params[-1])
        params = next_params


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_platt_scaling(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit Platt scaling coefficients. Label smoothing keeps them finite when the classes are perfectly separable."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    coefs = np.zeros(features.shape[1])
    ridge = 1e-3 * np.eye(features.shape[1])
    for _ in range(25):
        scores = _sigmoid(features @ coefs)
        hessian = features.T * (scores * (1 - scores)) @ features + ridge
        coefs -= np.linalg.solve(
            hessian, features.T @ (scores - targets) + ridge @ coefs
        )
    return coefs
