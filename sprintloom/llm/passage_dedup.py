"""Deduplicate passages across documents with paragraph-level MinHash LSH.

Paragraphs that collide in a band are verified by exact Jaccard similarity and clustered by connected
components. Each cluster is kept only in its first document. A passage pasted into the middle of a
paragraph does not make that paragraph similar to its source, so `verbatim` detects those cases.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    octet_length,
    posexplode,
    split,
    struct,
    when,
)

from sprintloom.functions.names import named
from sprintloom.llm.batches import to_code_points, concat_ranges
from sprintloom.llm.frames import (
    make_batch_udf,
    document_key,
    split_by_bloom_filter,
    materialize,
    unpack_row,
    pack_row,
)
from sprintloom.llm.minhash import MinHash
from sprintloom.llm.near_dedup import cluster_similar_texts
from sprintloom.llm.verbatim import find_repeated_windows

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
_CLEANED_TEXT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 50,
    shingle_words: int = 5,
    min_percent: int = 80,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns the `carry` columns (all by default) plus `clean_text`, `n_chars_removed` and `removed_spans`.

    A paragraph (the text between line feeds) of at least `min_words` words is removed if its cluster
    includes a paragraph from a document with a smaller id. So is any run of `min_words` words found in
    such a document, ignoring whitespace and ASCII case. The rest of the text is unchanged, regardless
    of length. Spans are code point ranges in the original text.

    Ids must be integers. Rows with equal ids, including nulls, are not deduplicated against each other,
    and null ids sort last. Every row is returned once, with null and empty texts unchanged. Empty
    input returns no rows.
    """
    doc_key = document_key(id_column, text_column)
    text = named(text_column).cast("string")
    keyed_docs = docs.select(
        doc_key.alias("document"), text.alias("text"), pack_row(docs, carry)
    )
    minhash = MinHash(
        shingle_words, min_percent, min_words, max_hashes=96, max_miss=1e-4
    )
    duplicates = _find_duplicate_paragraphs(keyed_docs, minhash).unionByName(
        find_repeated_windows(keyed_docs, min_words), allowMissingColumns=True
    )
    window_run = when(col("start").isNotNull(), struct("start", "count"))
    removal_aggs = collect_set("paragraph").alias("paragraphs"), collect_set(
        window_run
    ).alias("windows")
    removals = materialize(duplicates.groupBy("document").agg(*removal_aggs))

    candidate_docs, unchanged_docs = split_by_bloom_filter(
        keyed_docs, removals, "document"
    )
    remove_passages_udf = make_batch_udf(
        partial(_remove_passages_from_batches, min_words=min_words),
        f"struct<text: string, spans: {_SPANS_TYPE}>",
    )
    with_removals = candidate_docs.join(removals, "document", "left")
    cleaned_docs = unpack_row(
        with_removals.withColumn(
            "cut", remove_passages_udf(struct("text", "paragraphs", "windows"))
        ),
        clean_text=col("cut.text"),
        n_chars_removed=coalesce(length("text") - length("cut.text"), lit(0)).cast(
            "long"
        ),
        removed_spans=col("cut.spans"),
    )
    default_columns = {
        "n_chars_removed": lit(0).cast("long"),
        "removed_spans": array().cast(_SPANS_TYPE),
    }
    return cleaned_docs.union(
        unpack_row(unchanged_docs, clean_text=col("text"), **default_columns)
    )


def _find_duplicate_paragraphs(keyed_docs: DataFrame, minhash: MinHash) -> DataFrame:
    paragraphs = keyed_docs.select(
        "document", posexplode(split("text", "\n")).alias("paragraph", "text")
    )
    long_paragraphs = paragraphs.filter(
        octet_length("text") >= 2 * minhash.min_words - 1
    )
    clusters = cluster_similar_texts(
        long_paragraphs.select(struct("document", "paragraph").alias("unit"), "text"),
        minhash,
    )
    in_first_doc = col("unit.document.id").eqNullSafe(col("leader.document.id"))
    return clusters.filter((col("n_shingles") > 0) & ~in_first_doc).select("unit.*")


def _remove_passages_from_batches(
    batches: Iterator[pa.Array], min_words: int
) -> Iterator[pa.Array]:
    for batch in batches:
        results = []
        for text, paragraphs, windows in zip(*batch.flatten()):
            text, spans = text.as_py(), []
            if windows.is_valid:
                window_starts, window_counts = (
                    field.to_numpy() for field in windows.values.flatten()
                )
                spans = _compute_removal_spans(
                    text,
                    paragraphs.values.to_numpy(),
                    concat_ranges(window_starts, window_counts + min_words - 1),
                )
                boundaries = [
                    0,
                    *(boundary for span in spans for boundary in span),
                    len(text),
                ]
                text = "".join(
                    text[start:stop]
                    for start, stop in zip(boundaries[::2], boundaries[1::2])
                )
            results.append((text, spans))
        yield pa.array(results, _CLEANED_TEXT_TYPE)


def _compute_removal_spans(
    text: str, paragraph_indices: np.ndarray, word_indices: np.ndarray
) -> list[tuple[int, int]]:
    """Return the character spans of the given paragraphs and words.

    Each span includes the whitespace on one side, or on both sides at the start or end of the text.
    """
    code_points = to_code_points(text)
    is_word_char = (code_points != 0x20) & ((code_points < 0x09) | (code_points > 0x0D))
    word_starts, word_stops = _find_true_runs(is_word_char)
    is_removed = np.isin(
        np.searchsorted(np.flatnonzero(code_points == 0x0A), word_starts),
        paragraph_indices,
    )
    is_removed[word_indices] = True
    gap_starts = [0, *word_stops.tolist()]
    gap_stops = [*word_starts.tolist(), len(text)]
    spans = []
    for start, stop in zip(*_find_true_runs(is_removed)):
        ends_line = "\n" in text[gap_starts[stop] : gap_stops[stop]]
        if start == 0 or stop == len(word_starts):
            spans.append((gap_starts[start], gap_stops[stop]))
        else:
            spans.append(
                (gap_starts[start], gap_starts[stop])
                if ends_line
                else (gap_stops[start], gap_stops[stop])
            )
    return spans


def _find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
