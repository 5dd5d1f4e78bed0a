"""Detect word sequences that appear verbatim in an earlier document, at any offset.

Each sliding window of `min_words` words has an anchor (minimizer): the minimum hash of its shorter
n-grams. Identical windows have the same anchor, and adjacent windows usually share one, so a text
yields about one segment of consecutive windows per `min_words / 3` words. Only segments whose
anchor occurs in multiple documents are candidates. A segment that also occurs in an earlier
document is a duplicate in full. The remaining segments are compared window by window, unless their
anchor has only one distinct segment.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, inline, lit, struct

from sprintloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    iter_row_chunks,
    run_start_mask,
    iter_text_chunks,
)
from sprintloom.llm.frames import (
    make_batch_udf,
    map_batches,
    aggregate_by_key,
    split_by_bloom_filter,
    materialize,
)
from sprintloom.llm.shingles import (
    HASH_CHUNK_BYTES,
    rolling_hash,
    rolling_min,
    hash_words,
)

_SEGMENTS_TYPE = (
    "array<struct<anchor: bigint, content: bigint, start: int, count: int>>"
)


def find_repeated_windows(texts: DataFrame, min_words: int) -> DataFrame:
    """Find windows of `min_words` words that also occur in a document with a smaller id.

    `texts` must have the columns `document` (a `document_key` with an integer id) and `text`.
    Each output row `(document, start, count)` covers `count` consecutive windows from word `start`.
    """
    segments_udf = make_batch_udf(
        partial(_extract_segments, min_words=min_words), _SEGMENTS_TYPE
    )
    doc_segments = materialize(
        texts.select("document", segments_udf("text").alias("stretches"))
    )
    segments = doc_segments.select("document", _owner_id(), inline("stretches"))
    anchor_stats = segments.groupBy("anchor").agg(
        F.min("owner").alias("first"),
        F.max("owner").alias("last"),
        (F.min("content") == F.max("content")).alias("uniform"),
    )
    shared_anchors = materialize(
        anchor_stats.filter("first < last").select("anchor", "uniform")
    )
    candidates = materialize(
        split_by_bloom_filter(segments, shared_anchors, "anchor")[0]
        .join(shared_anchors, "anchor")
        .drop("anchor")
    )
    with_first_owner = materialize(
        candidates.join(
            aggregate_by_key(candidates, "content", first=F.min("owner")), "content"
        ).drop("content")
    )

    unresolved = with_first_owner.filter("owner = first AND NOT uniform")
    unresolved_by_doc = unresolved.groupBy("document").agg(
        collect_set(struct("start", "count")).alias("stretches")
    )
    candidate_texts = split_by_bloom_filter(
        texts.select("document", "text"), unresolved, "document"
    )[0].dropDuplicates(["document"])
    schema = f"document {texts.schema['document'].dataType.simpleString()}, start int, content bigint"
    window_hashes = map_batches(
        candidate_texts.join(unresolved_by_doc, "document"),
        partial(_hash_windows, min_words=min_words),
        schema,
    )
    windows = materialize(window_hashes).select("*", _owner_id())
    shared_hashes = aggregate_by_key(
        windows, "content", first=F.min("owner"), last=F.max("owner")
    ).filter("first < last")
    duplicate_windows = (
        windows.join(shared_hashes, "content")
        .filter("owner > first")
        .select("document", "start", lit(1))
    )
    return (
        with_first_owner.filter("owner > first")
        .select("document", "start", "count")
        .union(duplicate_windows)
    )


def _owner_id() -> Column:
    return coalesce(col("document.id").cast("long"), lit(2**63 - 1)).alias("owner")


def _extract_segments(
    batches: Iterator[pa.Array], min_words: int
) -> Iterator[pa.Array]:
    anchor_words = max(min_words // 3, 1)
    for texts in iter_text_chunks(batches, HASH_CHUNK_BYTES):
        word_hashes, word_offsets = hash_words(texts)
        window_counts = np.maximum(np.diff(word_offsets) - min_words + 1, 0)
        positions = concat_ranges(word_offsets[:-1], window_counts)
        window_offsets = lengths_to_offsets(window_counts)
        anchors = rolling_min(
            rolling_hash(word_hashes, anchor_words), min_words - anchor_words + 1
        )[positions]
        is_segment_start = run_start_mask(anchors)
        is_segment_start[window_offsets[:-1][window_counts > 0]] = True
        segment_starts = np.flatnonzero(is_segment_start)
        segment_offsets = np.searchsorted(segment_starts, window_offsets)
        fields = {
            "anchor": anchors[segment_starts].view(np.int64),
            "content": np.add.reduceat(
                rolling_hash(word_hashes, min_words)[positions], segment_starts
            ).view(np.int64),
            "start": (
                positions[segment_starts]
                - np.repeat(word_offsets[:-1], np.diff(segment_offsets))
            ).astype(np.int32),
            "count": np.diff(segment_starts, append=len(positions)).astype(np.int32),
        }
        yield to_list_array(pa.record_batch(fields).to_struct_array(), segment_offsets)


def _hash_windows(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_row_chunks(batches, HASH_CHUNK_BYTES):
        word_hashes, word_offsets = hash_words(chunk["text"])
        segment_starts, window_counts = (
            field.to_numpy() for field in chunk["stretches"].flatten().flatten()
        )
        segment_rows = np.repeat(
            np.arange(chunk.num_rows),
            pc.list_value_length(chunk["stretches"]).to_numpy(),
        )
        window_rows = np.repeat(segment_rows, window_counts)
        window_starts = concat_ranges(segment_starts, window_counts)
        window_hashes = rolling_hash(word_hashes, min_words)[
            word_offsets[window_rows] + window_starts
        ].view(np.int64)
        documents = chunk["document"].take(window_rows)
        yield pa.record_batch(
            {
                "document": documents,
                "start": window_starts.astype(np.int32),
                "content": window_hashes,
            }
        )
