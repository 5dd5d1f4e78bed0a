"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from sprintloom.functions.names import named
from sprintloom.llm.batches import CHUNK_BYTES, release_memory
from sprintloom.session import checkpoint_to_parquet, temporary_setting

# The Bloom filter stores one 64-bit word per slot, so at most this many rows are broadcast.
SCREEN_SLOTS = 2**20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing nulls with the empty string."""
    return coalesce(named(name).cast("string"), lit(""))


def make_batch_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], return_type: str
) -> Callable:
    """Create a UDF that streams a task's Arrow batches through `func`.

    The UDF is marked nondeterministic so that the optimizer never copies it into a filter and it runs once per row.
    """
    return arrow_udf(
        _with_bounded_memory(SparkSession.active(), func), return_type
    ).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition."""
    return df.mapInArrow(_with_bounded_memory(df.sparkSession, func), schema)


def pack_row(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Pack `columns` (all by default) into a `row` struct to avoid name collisions with intermediate columns."""
    return struct(*map(named, columns or df.columns)).alias("row")


def unpack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the `row` struct into columns and append `extra_columns`, which replace fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in fields),
        *(value.alias(name) for name, value in extra_columns.items())
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that also supports null and duplicate ids. It sorts by id, nulls last."""
    doc_id = named(id_column)
    content_hash = xxhash64(text_or_empty(text_column))
    return struct(
        doc_id.isNull().alias("lacks_id"),
        doc_id.alias("id"),
        content_hash.alias("content"),
    )


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to Parquet in the shared directory and clean up shuffle files that are no longer needed."""
    with temporary_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return checkpoint_to_parquet(df)


def aggregate_by_key(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Compute `aggregates` per key, for joining back to rows that may be skewed on that key.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join.
    The redundant grouping column prevents the join from reusing the aggregate's partitioning.
    """
    grouped = df.groupBy(key, F.hash(key).alias("_spread"))
    return grouped.agg(*(value.alias(name) for name, value in aggregates.items())).drop(
        "_spread"
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `keys_df` and rows whose key is definitely not.

    Uses a blocked Bloom filter of bounded size. Beyond roughly ten million keys the filter saturates and
    more false positives end up in the first DataFrame, which adds work but never affects correctness.
    """
    key_hash = xxhash64(key)
    slot = pmod(shiftrightunsigned(key_hash, 24), lit(SCREEN_SLOTS))
    mask = lit(0).cast("long")
    for shift in range(0, 24, 6):
        bit = shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
    bloom_filter = keys_df.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))
    probed = df.join(broadcast(bloom_filter), slot == col("_slot"), "left")
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(might_contain).drop("_slot", "_bits"), probed.filter(
        ~might_contain
    ).drop("_slot", "_bits")


def _with_bounded_memory(spark: SparkSession, func: Callable) -> Callable:
    """Limit the Arrow batch size and wrap `func` to release unused memory when it finishes.

    Each batch is copied several times off-heap and holds up to 64 MB by default. Plans execute lazily,
    so the lower limit remains set on the session. An explicitly configured limit is left unchanged.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)
        release_memory()

    return run
