"""A gap-weighted subsequence kernel between words.

See Lodhi et al., "Text Classification using String Kernels" (2002). Two words are similar if they
share many three-character subsequences, including word boundary markers, so the kernel tolerates
an inserted or deleted letter. Limiting the gap size keeps the cost linear in word length.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from sprintloom.llm.batches import (
    chunk_ranges_by_size,
    to_code_points,
    concat_ranges,
    run_start_mask,
)
from sprintloom.llm.shingles import HASH_MULTIPLIER

MAX_SKIPPED_CHARS = 3
GAP_DECAY = 0.7
# The normalised kernel is raised to this power so that many weak matches do not add up to a high toxicity score.
KERNEL_DEGREE = 3
# Values below this threshold are treated as 0 to keep the kernel matrix sparse.
MIN_KERNEL_VALUE = 2e-3

_KEY_BITS = 44
_CHARS_PER_BLOCK = 2**13


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class LandmarkKernel:
    """Computes the kernel between arbitrary words and a fixed list of landmark words."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        features = _build_subsequence_features(self.landmarks)
        order = np.argsort(features.columns, kind="stable")
        self._holders = features.rows[order]
        self._weights = features.values[order]
        self._keys, self._firsts, self._counts = np.unique(
            features.columns[order], True, return_counts=True
        )
        self._may_hold = np.zeros(2**20, bool)
        self._may_hold[self._keys >> _KEY_BITS - 20] = True

    def entries(self, words: Sequence[str]) -> SparseMatrix:
        """Return the sparse kernel matrix, with one row per word and one column per landmark."""
        num_columns = max(len(self.landmarks), 1)
        column_dtype = np.min_scalar_type(num_columns)
        blocks = [
            SparseMatrix(
                np.zeros(0, np.int32),
                np.zeros(0, column_dtype),
                np.zeros(0, np.float32),
            )
        ]
        for start, stop in chunk_ranges_by_size(
            np.fromiter(map(len, words), int, len(words)) + 2, _CHARS_PER_BLOCK
        ):
            rows, keys, weights = _build_subsequence_features(words[start:stop])
            candidates = np.flatnonzero(self._may_hold[keys >> _KEY_BITS - 20])
            key_indices = np.searchsorted(self._keys, keys[candidates]).clip(
                max=len(self._keys) - 1
            )
            match_counts = self._counts[key_indices] * (
                self._keys[key_indices] == keys[candidates]
            )
            word_entries = np.repeat(candidates, match_counts)
            landmark_entries = concat_ranges(self._firsts[key_indices], match_counts)
            cosines = np.bincount(
                rows[word_entries] * num_columns + self._holders[landmark_entries],
                weights[word_entries] * self._weights[landmark_entries],
            )
            flat_indices = np.flatnonzero(
                cosines >= MIN_KERNEL_VALUE ** (1 / KERNEL_DEGREE)
            ).astype(np.int32)
            values = (cosines[flat_indices] ** KERNEL_DEGREE).astype(np.float32)
            blocks.append(
                SparseMatrix(
                    start + flat_indices // num_columns,
                    (flat_indices % num_columns).astype(column_dtype),
                    values,
                )
            )
        return SparseMatrix(*map(np.concatenate, zip(*blocks)))

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the result of `entries` as a dense matrix."""
        rows, columns, values = self.entries(words)
        dense = np.zeros((len(words), len(self.landmarks)), np.float32)
        dense[rows, columns] = values
        return dense


def _build_subsequence_features(words: Sequence[str]) -> SparseMatrix:
    """Return each word's hashed subsequences and their summed weights, L2-normalised per word."""
    code_points = to_code_points("".join(f"^{word}$" for word in words)).astype(
        np.uint64
    )
    word_indices = np.repeat(
        np.arange(len(words), dtype=np.uint64), [len(word) + 2 for word in words]
    )
    # Pack the word index, hash and skip count into one integer, so a single sort groups a word's equal subsequences.
    packed_arrays = []
    for second_offset, third_offset in combinations(range(1, MAX_SKIPPED_CHARS + 3), 2):
        subsequences = (
            code_points[:-third_offset] << np.uint64(42)
            | code_points[second_offset : second_offset - third_offset] << np.uint64(21)
            | code_points[third_offset:]
        )
        keys = subsequences * np.uint64(HASH_MULTIPLIER) >> np.uint64(64 - _KEY_BITS)
        packed = (
            word_indices[third_offset:] << np.uint64(_KEY_BITS) | keys
        ) << np.uint64(2) | np.uint64(third_offset - 2)
        packed_arrays.append(
            packed[word_indices[:-third_offset] == word_indices[third_offset:]]
        )
    packed = np.sort(np.concatenate(packed_arrays)).view(np.int64)
    is_first = run_start_mask(packed >> 2)
    weights = np.bincount(
        np.cumsum(is_first) - 1,
        (GAP_DECAY ** np.arange(MAX_SKIPPED_CHARS + 1))[packed & 3],
    )
    distinct_features = packed[is_first] >> 2
    rows = distinct_features >> _KEY_BITS
    return SparseMatrix(
        rows,
        distinct_features & 2**_KEY_BITS - 1,
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )
