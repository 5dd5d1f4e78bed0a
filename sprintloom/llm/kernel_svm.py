"""Train a string-kernel SVM on a sample of sentences using the Nystroem approximation.

The kernel between two sentences is the sum of the subsequence kernel over their words. Landmarks
are single-word sentences: words that indicate toxicity, plus the clean words most similar to them.
Every sentence in a clean text is labelled clean. A toxic text propagates its label to its top-scoring
sentences (Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002).
"""

from typing import NamedTuple

import numpy as np

from sprintloom.llm.batches import (
    to_code_points,
    concat_ranges,
    release_memory,
    run_start_mask,
)
from sprintloom.llm.sentences import Sentences
from sprintloom.llm.shingles import HASH_MULTIPLIER, rolling_hash
from sprintloom.llm.string_kernel import SparseMatrix, LandmarkKernel

_TRAINING_PASSES = 3
_TOP_SENTENCES_PER_TEXT = 2
_CHAR_NGRAM_LENGTH = 5
_CHAR_NGRAM_HASH_BITS = 22
# Expected fraction of an insult's occurrences that fall in texts labelled toxic.
_INSULT_PURITY = 0.97
# Fraction of toxic texts that calibration assumes contain only a single, obfuscated insult.
_LONE_INSULT_SHARE = 0.01
# Block sizes for sentences and kernel entries, which bound the size of temporary arrays.
_SENTENCES_PER_BLOCK = 2**10
_ENTRIES_PER_BLOCK = 2**16


class FittedSvm(NamedTuple):
    """A trained SVM. A sentence's margin is `bias` plus the weighted sum of its landmark kernel values."""

    kernel: LandmarkKernel
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    @classmethod
    def harmless(cls) -> "FittedSvm":
        """Return a model that scores every text as 0."""
        return cls(LandmarkKernel([]), np.zeros(0), 0.0, np.array([0, 0, -np.inf]))

    def word_scores(self, words: list[str]) -> list[float]:
        """Return each word's contribution to a sentence's margin."""
        return _sparse_dot(
            self.kernel.entries(words), self.weights, len(words)
        ).tolist()

    def text_scores(self, sentences: Sentences, word_scores: np.ndarray) -> np.ndarray:
        """Return each text's toxicity probability, based on its two highest sentence margins."""
        return _sigmoid(
            _build_calibration_features(
                sentences.two_highest(sentences.sums(word_scores)) + self.bias
            )
            @ self.calibration
        )


def fit_svm(
    sentences: Sentences, is_toxic: np.ndarray, n_landmarks: int, cost: float, seed: int
) -> FittedSvm:
    """Fit an SVM to texts labelled by `is_toxic`. If no word separates the classes, the model always scores 0."""
    text_ids = sentences.texts()
    n_words = len(sentences.words)
    dedup_mask = _near_dedup_mask(sentences, is_toxic)[text_ids]
    toxic_mask = dedup_mask & is_toxic[text_ids]
    clean_mask = dedup_mask & ~is_toxic[text_ids]
    toxic_counts = _count_document_frequencies(sentences, toxic_mask)
    clean_counts = _count_document_frequencies(sentences, clean_mask)
    insult_ids = _find_likely_insults(sentences.words, toxic_counts, clean_counts)[
        : n_landmarks * 2 // 3
    ]
    if not len(insult_ids):
        return FittedSvm.harmless()
    kernel = _build_landmark_kernel(
        sentences.words,
        insult_ids,
        np.flatnonzero(clean_counts > toxic_counts),
        n_landmarks,
    )
    word_kernels = kernel.entries(sentences.words)
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(kernel.landmarks))
    whitening = (
        eigenvectors[:, eigenvalues > 1e-3] / np.sqrt(eigenvalues[eigenvalues > 1e-3])
    ).astype(np.float32)

    word_scores = np.zeros(n_words)
    bias = 0.0
    negatives = np.zeros(0, int)
    word_scores[insult_ids] = 1 + 1 / toxic_counts[insult_ids]
    for _ in range(_TRAINING_PASSES):
        release_memory()
        margins = sentences.sums(word_scores) + bias
        top_ids = _select_top_sentences(margins, text_ids, sentences.text_offsets)
        positives = top_ids[toxic_mask[top_ids] & (margins[top_ids] > 0)]
        negatives = np.union1d(negatives, top_ids[clean_mask[top_ids]])
        features = _compute_sentence_kernels(
            sentences,
            np.concatenate([positives, negatives]),
            word_kernels,
            len(whitening),
        )
        obfuscated = features[: len(positives)] + _compute_obfuscation_deltas(
            sentences, positives, word_scores, kernel, seed
        )
        labels = np.repeat(np.float32([1, -1]), [2 * len(positives), len(negatives)])
        features = features @ whitening
        coefficients, bias = _fit_squared_hinge_svm(
            np.vstack([obfuscated @ whitening, features]), labels, cost
        )
        weights = whitening @ coefficients
        word_scores = _sparse_dot(word_kernels, weights, n_words)

    top_scores = np.vstack(
        [
            sentences.two_highest(sentences.sums(word_scores)),
            np.outer(obfuscated @ weights, [1, 0]),
        ]
    )
    groups = np.concatenate([is_toxic, np.full(len(obfuscated), 2)])
    sample_weights = (
        np.array([1, 1, _LONE_INSULT_SHARE])[groups] / np.bincount(groups)[groups]
    )
    return FittedSvm(
        kernel,
        weights,
        bias,
        _fit_platt_scaling(
            _build_calibration_features(top_scores + bias), groups > 0, sample_weights
        ),
    )


def _near_dedup_mask(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Flag the first text per class and weighted sentence MinHash, so near-duplicates do not inflate word counts."""
    hashes = sentences.sums(
        np.random.default_rng(0).integers(
            2**64, size=len(sentences.words), dtype=np.uint64
        )
    )
    weighted_hashes = (hashes / 2.0**64) ** (1 / np.diff(sentences.offsets) ** 2)
    is_first = np.zeros(len(is_toxic), bool)
    is_first[
        np.unique(sentences.text_maxima(weighted_hashes) + is_toxic, return_index=True)[
            1
        ]
    ] = True
    return is_first


def _count_document_frequencies(
    sentences: Sentences, sentence_mask: np.ndarray
) -> np.ndarray:
    """Count the texts that contain each word, considering only the sentences in `sentence_mask`."""
    lengths = np.diff(sentences.offsets)
    pairs = np.sort(
        (np.repeat(sentences.texts(), lengths) << 32 | sentences.codes)[
            np.repeat(sentence_mask, lengths)
        ]
    )
    return np.bincount(
        pairs[run_start_mask(pairs)].astype(np.int32), minlength=len(sentences.words)
    )


def _find_likely_insults(
    words: list[str], toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Return the ids of words overrepresented in toxic texts, directly or through a character n-gram.

    Results are sorted by descending log-likelihood ratio.
    """
    if not toxic_counts.any() or not clean_counts.any():
        return np.zeros(0, int)
    base_rate = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    purity = max(_INSULT_PURITY, (1 + base_rate) / 2)
    log_ratios = toxic_counts * np.log(purity / base_rate) + clean_counts * np.log(
        (1 - purity) / (1 - base_rate)
    )
    char_word_ids = np.repeat(
        np.arange(len(words), dtype=np.int32), [len(word) + 2 for word in words]
    )
    is_within_word = (
        char_word_ids[: 1 - _CHAR_NGRAM_LENGTH]
        == char_word_ids[_CHAR_NGRAM_LENGTH - 1 :]
    )
    char_hashes = to_code_points("".join(f"^{word}$" for word in words)) * np.uint64(
        HASH_MULTIPLIER
    )
    ngram_buckets = (
        rolling_hash(char_hashes, _CHAR_NGRAM_LENGTH)[is_within_word]
        >> np.uint64(64 - _CHAR_NGRAM_HASH_BITS)
    ).astype(np.int32)
    ngram_word_ids = char_word_ids[_CHAR_NGRAM_LENGTH - 1 :][is_within_word]
    scores = log_ratios.copy()
    np.maximum.at(
        scores,
        ngram_word_ids,
        np.bincount(ngram_buckets, log_ratios[ngram_word_ids])[ngram_buckets],
    )
    threshold = min(np.log(np.count_nonzero(toxic_counts)) - 1, scores.max() * 0.75)
    insult_ids = np.flatnonzero((scores >= threshold) & (log_ratios > 0))
    return insult_ids[np.argsort(-log_ratios[insult_ids], kind="stable")]


def _build_landmark_kernel(
    words: list[str], insult_ids: np.ndarray, clean_ids: np.ndarray, n_landmarks: int
) -> LandmarkKernel:
    toxic_words, clean_words = (
        [words[word_id] for word_id in word_ids]
        for word_ids in (insult_ids, np.setdiff1d(clean_ids, insult_ids))
    )
    max_similarity = np.zeros(len(clean_words))
    word_kernels = LandmarkKernel(toxic_words).entries(clean_words)
    np.maximum.at(max_similarity, word_kernels.rows, word_kernels.values)
    most_similar = np.argsort(-max_similarity, kind="stable")[
        : n_landmarks - len(toxic_words)
    ]
    return LandmarkKernel(
        toxic_words
        + [clean_words[index] for index in most_similar if max_similarity[index] > 0]
    )


def _select_top_sentences(
    margins: np.ndarray, text_ids: np.ndarray, text_offsets: np.ndarray
) -> np.ndarray:
    order = np.lexsort((-margins, text_ids))
    return order[
        np.arange(len(order)) - text_offsets[text_ids] < _TOP_SENTENCES_PER_TEXT
    ]


def _compute_sentence_kernels(
    sentences: Sentences,
    sentence_ids: np.ndarray,
    word_kernels: SparseMatrix,
    n_landmarks: int,
) -> np.ndarray:
    """Compute the kernel matrix between the given sentences and the landmarks."""
    starts = sentences.offsets[sentence_ids]
    lengths = np.diff(sentences.offsets)[sentence_ids]
    word_offsets = np.searchsorted(
        word_kernels.rows,
        np.arange(len(sentences.words) + 1, dtype=word_kernels.rows.dtype),
    )
    entries_per_word = np.diff(word_offsets)
    kernel_matrix = np.zeros((len(sentence_ids), n_landmarks), np.float32)
    for block in _blocks(len(sentence_ids), _SENTENCES_PER_BLOCK):
        word_ids = sentences.codes[concat_ranges(starts[block], lengths[block])]
        entry_indices = concat_ranges(
            word_offsets[word_ids], entries_per_word[word_ids]
        )
        rows = np.repeat(
            np.repeat(np.arange(block.start, block.stop), lengths[block]),
            entries_per_word[word_ids],
        )
        np.add.at(
            kernel_matrix,
            (rows, word_kernels.columns[entry_indices]),
            word_kernels.values[entry_indices],
        )
    return kernel_matrix


def _compute_obfuscation_deltas(
    sentences: Sentences,
    sentence_ids: np.ndarray,
    word_scores: np.ndarray,
    kernel: LandmarkKernel,
    seed: int,
) -> np.ndarray:
    """Compute the change in each sentence's kernel values from inserting a random letter into its top-scoring word."""
    rng = np.random.default_rng(seed)
    original_words = []
    obfuscated_words = []
    for sentence_id, relative_position, char_code in zip(
        sentence_ids,
        rng.random(len(sentence_ids)),
        rng.integers(97, 123, len(sentence_ids)),
    ):
        word_ids = sentences.codes[
            sentences.offsets[sentence_id] : sentences.offsets[sentence_id + 1]
        ]
        word = sentences.words[word_ids[word_scores[word_ids].argmax()]]
        insert_at = 1 + int(relative_position * (len(word) - 1))
        original_words.append(word)
        obfuscated_words.append(word[:insert_at] + chr(char_code) + word[insert_at:])
    return kernel.matrix(obfuscated_words) - kernel.matrix(original_words)


def _fit_squared_hinge_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by primal Newton's method (Chapelle, 2007), solving least squares on the margin violators."""
    features = np.pad(features, [(0, 0), (0, 1)], constant_values=1.0)

    def objective(candidate: np.ndarray) -> float:
        return (
            candidate @ candidate
            + cost * (np.maximum(1 - labels * (features @ candidate), 0) ** 2).sum()
        )

    coefficients = np.zeros(features.shape[1], np.float32)
    ridge = np.eye(features.shape[1], dtype=np.float32) / cost
    for _ in range(50):
        violates_margin = labels * (features @ coefficients) < 1
        support_vectors = features[violates_margin]
        step = (
            np.linalg.solve(
                support_vectors.T @ support_vectors + ridge,
                support_vectors.T @ labels[violates_margin],
            )
            - coefficients
        )
        previous_loss = objective(coefficients)
        while objective(coefficients + step) > previous_loss:
            step /= 2
        coefficients += step
        if objective(coefficients) > previous_loss * (1 - 1e-4):
            break
    return coefficients[:-1], float(coefficients[-1])


def _build_calibration_features(margins: np.ndarray) -> np.ndarray:
    """Squash margins to (0, 1), so one extreme word cannot count as two, and append an intercept column."""
    return np.pad(_sigmoid(3 * margins), [(0, 0), (0, 1)], constant_values=1.0)


def _fit_platt_scaling(
    features: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression by Newton's method, using Platt's smoothed targets."""
    class_sizes = np.where(is_positive, is_positive.sum(), (~is_positive).sum())
    targets = np.where(is_positive, class_sizes + 1, 1) / (class_sizes + 2)
    coefficients = np.zeros(features.shape[1])
    ridge = 1e-6 * np.eye(features.shape[1])
    for _ in range(50):
        probabilities = _sigmoid(features @ coefficients)
        hessian = (
            features.T
            @ (
                features
                * (probabilities * (1 - probabilities) * sample_weights)[:, None]
            )
            + ridge
        )
        step = np.linalg.solve(
            hessian,
            features.T @ ((probabilities - targets) * sample_weights)
            + ridge @ coefficients,
        )
        coefficients -= step / max(np.abs(step).max() / 2, 1)
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _sparse_dot(matrix: SparseMatrix, weights: np.ndarray, n_rows: int) -> np.ndarray:
    products = np.zeros(n_rows)
    weights = weights.astype(float)
    for block in _blocks(len(matrix.rows), _ENTRIES_PER_BLOCK):
        np.add.at(
            products,
            matrix.rows[block],
            matrix.values[block] * weights[matrix.columns[block]],
        )
    return products


def _blocks(count: int, block_size: int) -> list[slice]:
    return [
        slice(start, min(start + block_size, count))
        for start in range(0, count, block_size)
    ]
