"""Count the terms in a corpus, exactly or with fixed-size sketches.

`terms` is always an expression that returns a document's terms as an array. Counts are partially
aggregated within each task before the shuffle, so frequent terms do not cause skew.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    desc,
    get,
    hll_sketch_agg,
    posexplode_outer,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sprintloom.operators.ranking import top_k_rows

_MAX_TRACKED_TERMS = 20_000

# `seen` counts a term's occurrences since tracking began; `credit` is its Misra-Gries counter, decremented on evictions.
_SUMMARY_SCHEMA = pa.schema(
    {"term": pa.string(), "seen": pa.int64(), "credit": pa.int64()}
)

# 2^14 registers keep the standard error of distinct counts below 1%.
_HLL_LG_CONFIG_K = 14


def count_terms(
    documents: DataFrame, terms: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the term frequency (`n_occurrences`) and document frequency (`n_documents`) per group and `term`."""
    # Sorting makes a term's first occurrence in a document easy to detect, which avoids shuffling document ids.
    grouped = _explode_terms(
        documents.withColumn("_terms", sort_array(terms)), col("_terms")
    ).groupBy(*group_by, "term")
    is_first_occurrence = ~get("_terms", col("_place") - 1).eqNullSafe(col("term"))
    return grouped.agg(
        count("*").alias("n_occurrences"),
        count_if(is_first_occurrence).alias("n_documents"),
    )


def count_occurrences(
    documents: DataFrame, terms: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return only `n_occurrences` per group and `term`, which is cheaper than `count_terms`."""
    return (
        _explode_terms(documents, terms)
        .groupBy(*group_by, "term")
        .agg(count("*").alias("n_occurrences"))
    )


def frequency_sort_order() -> list[Column]:
    """Return the sort order for term counts: descending frequency, with ties broken in code point order."""
    return [desc("n_occurrences"), asc("term")]


def top_k_terms(counts: DataFrame, k: int) -> DataFrame:
    """Return the `k` most frequent terms in `counts`, numbered from 1 in `term_rank`."""
    return top_k_rows(counts, frequency_sort_order(), k, "term_rank")


def approx_top_k_terms(
    documents: DataFrame, terms: Column, k: int, tracked: int = _MAX_TRACKED_TERMS
) -> DataFrame:
    """Approximate `top_k_terms` in one scan, emitting at most `max(tracked, k)` terms per task for any vocabulary size.

    Each task keeps a Misra-Gries summary. Estimates are positive, never overcount, and undercount
    by at most `1 / tracked` of the total number of occurrences.
    """
    capacity = max(tracked, k)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = _SUMMARY_SCHEMA.empty_table()
        for batch in batches:
            distinct_terms, counts = (
                batch["terms"].flatten().drop_null().value_counts().flatten()
            )
            summary = _merge_summaries(
                summary,
                pa.table([distinct_terms, counts, counts], schema=_SUMMARY_SCHEMA),
                capacity,
            )
        yield from summary.to_batches()

    summaries = documents.select(terms.alias("terms")).mapInArrow(
        summarize_partition, from_arrow_schema(_SUMMARY_SCHEMA)
    )
    return top_k_terms(
        summaries.groupBy("term").agg(F.sum("seen").alias("n_occurrences")), k
    )


def sketch_distinct_terms(
    documents: DataFrame, terms: Column, group_by: Sequence[str]
) -> DataFrame:
    """Return the exact `n_occurrences` and a mergeable HyperLogLog `sketch` of distinct terms per group."""
    sketch = hll_sketch_agg("term", _HLL_LG_CONFIG_K)
    return (
        _explode_terms(documents, terms)
        .groupBy(*group_by)
        .agg(count("*").alias("n_occurrences"), sketch.alias("sketch"))
    )


def _merge_summaries(left: pa.Table, right: pa.Table, capacity: int) -> pa.Table:
    grouped = pa.concat_tables([left, right]).group_by("term", use_threads=False)
    merged = grouped.aggregate([("seen", "sum"), ("credit", "sum")]).rename_columns(
        _SUMMARY_SCHEMA.names
    )
    if merged.num_rows <= capacity:
        return merged
    terms, seen_counts, counters = merged.sort_by(
        [("credit", "descending"), ("term", "ascending")]
    ).columns
    return pa.table(
        [terms, seen_counts, pc.subtract(counters, counters[capacity])],
        schema=_SUMMARY_SCHEMA,
    )[:capacity]


def _explode_terms(documents: DataFrame, terms: Column) -> DataFrame:
    """Return one row per `term` occurrence, with its position in the document as `_place`.

    Uses an outer explode because Spark adds an empty-array filter before an inner one, which would evaluate `terms` twice.
    """
    occurrences = documents.select("*", posexplode_outer(terms).alias("_place", "term"))
    return occurrences.where(col("term").isNotNull())
