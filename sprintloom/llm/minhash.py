"""MinHash signatures, recall-tuned LSH banding, and per-task verification of candidate pairs."""

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from sprintloom.llm.batches import (
    chunk_ranges_by_size,
    to_list_array,
    lengths_to_offsets,
    iter_row_chunks,
    iter_text_chunks,
)
from sprintloom.llm.shingles import HASH_CHUNK_BYTES, build_shingle_sets

SKETCH_TYPE = "struct<n_shingles: bigint, digest: binary, bands: array<bigint>>"

# Number of shingles hashed per chunk; small enough to fit in the CPU cache.
_SHINGLE_CACHE_SIZE = 2**15


class _BucketMember(NamedTuple):
    tile: tuple[int, int, int]
    block: int
    part: int
    shingles: np.ndarray
    signature: np.ndarray


def tune_bands(similarity: float, max_miss: float, max_hashes: int) -> tuple[int, int]:
    """Return the most selective (bands, rows per band) with a false negative rate of at most `max_miss` at `similarity`."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if (1 - similarity**rows) ** bands <= max_miss:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes are too few to find pairs of similarity {similarity} that reliably."
    )


class MinHash:
    """Match texts whose word shingle sets have a Jaccard similarity of at least `min_percent` percent.

    Banding and signature verification each have a false negative rate of at most `max_miss` at the
    threshold, and a much lower rate for more similar pairs. Every match is verified on the full shingle sets.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        min_percent: int = 80,
        min_words: int = 1,
        max_hashes: int = 256,
        max_miss: float = 1e-6,
        seed: int = 0,
    ):
        self.shingle_words = shingle_words
        self.min_percent = min_percent
        self.min_words = min_words
        threshold = min_percent / 100
        self.bands, self.rows = tune_bands(threshold, max_miss, max_hashes)
        n_hashes = self.bands * self.rows
        binomial_pmf = (
            math.comb(n_hashes, k) * threshold**k * (1 - threshold) ** (n_hashes - k)
            for k in range(n_hashes)
        )
        self.min_agreement = sum(
            cumulative_probability <= max_miss
            for cumulative_probability in accumulate(binomial_pmf)
        )
        hash_params = np.random.default_rng(seed).integers(
            2**64, size=(3, n_hashes), dtype=np.uint64
        )
        self._factors, self._summands, self._band_factors = hash_params

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each non-empty shingle set using multiply-add-shift hashing."""
        keys = shingles >> np.uint64(32)
        min_hashes = np.empty((len(self._factors), len(offsets) - 1), np.uint64)
        for start, stop in chunk_ranges_by_size(np.diff(offsets), _SHINGLE_CACHE_SIZE):
            chunk_keys = keys[offsets[start] : offsets[stop]]
            chunk_offsets = offsets[start:stop] - offsets[start]
            hashes = np.empty_like(chunk_keys)
            for multiplier, increment, chunk_min_hashes in zip(
                self._factors, self._summands, min_hashes[:, start:stop]
            ):
                np.multiply(chunk_keys, multiplier, out=hashes)
                hashes += increment
                np.minimum.reduceat(hashes, chunk_offsets, out=chunk_min_hashes)
        return (min_hashes >> np.uint64(32)).T.astype(np.uint32, order="C")

    def sketch(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Yield each text's shingle count, 128-bit set digest and LSH bucket per band. Empty sets get only a count."""
        for texts in iter_text_chunks(batches, HASH_CHUNK_BYTES):
            shingles, offsets = build_shingle_sets(
                texts, self.shingle_words, self.min_words
            )
            sizes = np.diff(offsets)
            digests = [
                xxhash.xxh3_128_digest(shingles[start:stop]) if start < stop else None
                for start, stop in pairwise(offsets.tolist())
            ]
            weighted_signatures = (
                self.signatures(shingles, lengths_to_offsets(sizes[sizes > 0]))
                * self._band_factors
            )
            buckets = (
                weighted_signatures.reshape(-1, self.rows).sum(axis=1).view(np.int64)
            )
            bands = to_list_array(buckets, lengths_to_offsets(sizes > 0) * self.bands)
            fields = {
                "n_shingles": pa.array(sizes),
                "digest": pa.array(digests, pa.binary()),
                "bands": bands,
            }
            yield pa.record_batch(fields).to_struct_array()

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare texts within each tile and yield one edge per merged component. A tile's rows must be contiguous."""
        edges = []
        for _, members in groupby(self._members(batches), attrgetter("tile")):
            edges.extend(self._join_parts(list(members)))
            if len(edges) >= 2**16:
                yield _to_edge_batch(edges)
                edges = []
        yield _to_edge_batch(edges)

    def _members(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_BucketMember]:
        for chunk in iter_row_chunks(batches, HASH_CHUNK_BYTES):
            shingles, offsets = build_shingle_sets(chunk["text"], self.shingle_words)
            tiles = zip(
                *(chunk[name].to_numpy().tolist() for name in ("hub", "left", "right"))
            )
            blocks = chunk["block"].to_numpy().tolist()
            component_ids = chunk["part"].to_numpy().tolist()
            shingle_sets = (
                shingles[start:stop] for start, stop in pairwise(offsets.tolist())
            )
            yield from map(
                _BucketMember,
                tiles,
                blocks,
                component_ids,
                shingle_sets,
                self.signatures(shingles, offsets),
            )

    def _join_parts(self, members: list[_BucketMember]) -> set[tuple[int, int]]:
        """Merge the components of similar members. Connected pairs are skipped, so a tile of near-duplicates takes one pass."""
        _, left_block, right_block = members[0].tile
        blocks = np.array([member.block for member in members])
        labels = np.array([member.part for member in members])
        signatures = np.array([member.signature for member in members])
        for next_index, member in enumerate(members[:-1], start=1):
            is_disconnected = labels[next_index:] != labels[next_index - 1]
            candidates = next_index + np.flatnonzero(
                is_disconnected
                if left_block == right_block
                else is_disconnected & (blocks[next_index:] != member.block)
            )
            if len(candidates):
                candidates = candidates[
                    np.count_nonzero(signatures[candidates] == member.signature, axis=1)
                    >= self.min_agreement
                ]
            if len(candidates):
                matches = candidates[
                    self._confirm(
                        member.shingles,
                        [members[index].shingles for index in candidates],
                    )
                ]
                labels_to_merge = labels[[next_index - 1, *matches]]
                labels[(labels[:, None] == labels_to_merge).any(axis=1)] = (
                    labels_to_merge.min()
                )
        return {
            (member.part, label)
            for member, label in zip(members, labels.tolist())
            if member.part != label
        }

    def _confirm(
        self, shingles: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        sizes = np.array([len(candidate) for candidate in candidate_sets])
        candidate_shingles = np.concatenate(candidate_sets)
        in_intersection = (
            shingles.take(np.searchsorted(shingles, candidate_shingles), mode="clip")
            == candidate_shingles
        )
        intersection_sizes = np.add.reduceat(
            in_intersection, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection_sizes >= self.min_percent * (
            len(shingles) + sizes - intersection_sizes
        )


def _to_edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.record_batch({"left": endpoints[:, 0], "right": endpoints[:, 1]})
