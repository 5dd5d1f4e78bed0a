"""NumPy and Arrow utilities for processing text batches within a Spark task."""

import ctypes
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2**22
MAX_CACHED_KEYS = 2**19


class Pieces(NamedTuple):
    """Dictionary-encoded text pieces: text `i` is `distinct[code]` for each of `codes[offsets[i]:offsets[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, offsets: np.ndarray) -> "Pieces":
        """Dictionary-encode the flattened pieces of consecutive texts."""
        encoded = pieces.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)


class BatchCache:
    """Per-key cache for a batch function. The whole cache is cleared once it exceeds `capacity` keys."""

    def __init__(
        self, compute: Callable[[list], Iterable], capacity: int = MAX_CACHED_KEYS
    ):
        self._compute = compute
        self._capacity = capacity
        self._known = {}

    def __call__(self, keys: Sequence) -> list:
        """Return the value for each of the distinct `keys`, computing cache misses in one batch."""
        if len(self._known) > self._capacity:
            self._known.clear()
        values = list(map(self._known.get, keys))
        misses = [index for index, value in enumerate(values) if value is None]
        if misses:
            for index, value in zip(
                misses, self._compute([keys[index] for index in misses]), strict=True
            ):
                values[index] = self._known[keys[index]] = value
        return values


def release_memory() -> None:
    """Return freed memory to the OS. Otherwise a worker stays at its peak memory usage, even while idle."""
    pa.default_memory_pool().release_unused()
    # Only glibc retains freed memory until it is explicitly trimmed.
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(ctypes.c_size_t(0))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def chunk_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield index ranges whose total size is at most `max_size` plus the size of one item."""
    if len(sizes):
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // max_size)) + 1
        )
        yield from pairwise([0, *boundaries.tolist(), len(sizes)])


def iter_text_chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about `chunk_bytes` to bound task memory. Nulls become empty strings."""
    for batch in batches:
        texts = pc.fill_null(batch, "")
        for start, stop in chunk_ranges_by_size(
            pc.binary_length(texts).to_numpy(), chunk_bytes
        ):
            yield texts[start:stop]


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield rows in batches with about `chunk_bytes` in the `text` column, which must not contain nulls."""
    for batch in batches:
        for start, stop in chunk_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[start:stop]


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def split_words(texts: pa.Array) -> Pieces:
    """Split texts on ASCII whitespace, dropping empty strings."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    non_empty = pc.binary_length(words).to_numpy() > 0
    if not non_empty.all():
        words = words.filter(non_empty)
        offsets = lengths_to_offsets(non_empty)[offsets]
    return Pieces.of(words, offsets)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat `values` and their `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
