"""Exact deduplication by progressive refinement, using only built-in DataFrame functions.

Duplicate candidates are narrowed down by text length, then by a prefix hash, and only then by a hash
of the full text. The first two stages shuffle three numbers per document. Documents that they prove
unique are never fully hashed, checkpointed or shuffled.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from sprintloom.functions.names import named
from sprintloom.llm.frames import (
    aggregate_by_key,
    split_by_bloom_filter,
    text_or_empty,
    unpack_row,
    pack_row,
)
from sprintloom.session import checkpoint_to_parquet

ASCII_WHITESPACE = "\t\n\v\f\r "


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit("")), ASCII_WHITESPACE, text
    )


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalize: Callable[[Column], Column] = without_white_space,
    prefix_chars: int = 256,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `carry` columns (all by default) with each duplicate group's `keep_id`, `group_size` and a `kept` flag.

    Texts are duplicates if they are identical after `normalize`. Null is treated as empty, and texts may
    be of any length. Each group keeps the row with the most characters before normalization, with ties
    broken by smallest id, nulls last. Identical rows are all counted and returned, and exactly one row
    per group is marked as kept. Empty input produces no rows.
    """
    text = text_or_empty(text_column)
    normalized = docs.select(
        pack_row(docs, carry),
        named(id_column).alias("id"),
        length(text).alias("n_chars"),
        normalize(text).alias("content"),
    )
    prefix_hash = xxhash64(substring("content", 1, prefix_chars))
    fingerprints = checkpoint_to_parquet(
        normalized.select(
            "id", octet_length("content").alias("length"), prefix_hash.alias("prefix")
        )
    )
    same_length = _filter_duplicate_keys(fingerprints, "length").select(
        "id", xxhash64("length", "prefix").alias("opening")
    )
    candidates, unique = split_by_bloom_filter(
        normalized,
        checkpoint_to_parquet(
            _filter_duplicate_keys(same_length, "opening").select("id")
        ),
        "id",
    )

    # The generated row id breaks ties between identical rows; it is stable once checkpointed.
    sort_key = struct(
        (-col("n_chars")).alias("shortness"),
        col("id").isNull().alias("lacks_id"),
        "id",
        monotonically_increasing_id().alias("number"),
    )
    hashed = checkpoint_to_parquet(
        candidates.select(
            "row", sort_key.alias("order"), unhex(sha2("content", 256)).alias("digest")
        )
    )
    grouped = hashed.join(
        aggregate_by_key(hashed, "digest", first=F.min("order"), size=count("*")),
        "digest",
    )
    marked = unpack_row(
        grouped,
        keep_id=col("first.id"),
        group_size=col("size"),
        kept=col("order") == col("first"),
    )
    return marked.union(
        unpack_row(
            unique, keep_id=col("id"), group_size=lit(1).cast("long"), kept=lit(True)
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows kept by `mark_exact_duplicates`, preserving all input columns regardless of their names."""
    packed = docs.select(
        named(id_column).alias("doc_id"),
        named(text_column).alias("text"),
        pack_row(docs),
    )
    return unpack_row(mark_exact_duplicates(packed, carry=["row"]).filter("kept"))


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.join(
        aggregate_by_key(df, key, size=count("*")).filter("size > 1"), key, "left_semi"
    )
