"""Vectorised 64-bit hashing of words and shingles (word n-grams) for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sprintloom.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
)

# Fibonacci hashing constant (2**64 / golden ratio). Multiplying by it mixes any input change into the high bits.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Bytes of text to hash at a time. The resulting words and shingles need about 20 times as much memory.
HASH_CHUNK_BYTES = 2**20


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ASCII-lowercased words and the word offsets of each text."""
    words = split_words(pc.ascii_lower(texts))
    distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[words.codes],
        words.offsets,
    )


def rolling_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the polynomial hash of each sliding window of `window_size` values."""
    if window_size == 1:
        return values
    half_size = window_size // 2
    half_hashes = rolling_hash(values, half_size)
    hashes = (
        half_hashes[:-half_size] * np.uint64(pow(HASH_MULTIPLIER, half_size, 2**64))
        + half_hashes[half_size:]
    )
    return (
        hashes[:-1] * np.uint64(HASH_MULTIPLIER) + values[window_size - 1 :]
        if window_size % 2
        else hashes
    )


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def build_shingle_sets(
    texts: pa.Array, shingle_words: int, min_words: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the offsets of each text's set.

    A text with fewer than `shingle_words` words yields a single shingle, but any text with fewer than
    `min_words` words yields an empty set.
    """
    word_hashes, word_offsets = hash_words(texts)
    starts = word_offsets[:-1]
    word_counts = np.diff(word_offsets)
    shingle_counts = np.where(
        word_counts >= max(min_words, 1),
        np.maximum(word_counts - shingle_words + 1, 1),
        0,
    )
    hashes = np.concatenate(
        [rolling_hash(word_hashes, shingle_words), np.zeros(shingle_words, np.uint64)]
    )
    for short_index in np.flatnonzero(
        (shingle_counts > 0) & (word_counts < shingle_words)
    ):
        hashes[starts[short_index]] = rolling_hash(
            word_hashes[starts[short_index] : word_offsets[short_index + 1]],
            int(word_counts[short_index]),
        )[0]
    shingles = hashes[concat_ranges(starts, shingle_counts)]
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = run_start_mask(shingles)
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]
