"""Pack tokenised documents into training sequences with best-fit decreasing bin packing.

Each document is split into full-length chunks and one remainder. The chunks are hash-partitioned
into shards of a fixed expected size and sorted by descending length within each shard. They then
stream through a segment tree over remaining capacities, which finds the best-fitting open sequence.
This needs one shuffle, and the result is independent of the input partitioning.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    lit,
    pmod,
    posexplode_outer,
    rpad,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from sprintloom.functions.names import named
from sprintloom.llm.frames import (
    make_batch_udf,
    map_batches,
    text_or_empty,
    unpack_row,
    pack_row,
)
from sprintloom.llm.tokens import ID_TYPE, count_ids, build_text_encoder

# Large enough to pack densely, small enough to sort in a single task.
DOCUMENTS_PER_SHARD = 10_000


class OpenSequences:
    """The open sequences of one shard, indexed by a segment tree with one leaf per remaining capacity."""

    def __init__(self, seq_len: int):
        self._window, self._count = seq_len, 0
        self._leaves = 1 << seq_len.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._by_room = [[] for _ in range(seq_len)]

    def place(self, length: int) -> tuple[int, int]:
        """Add a chunk to the fullest sequence it fits in, or to a new one. Return the sequence index and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"A piece of {length} tokens does not fit a window of {self._window}."
            )
        if self._most_room[1] < length:
            sequence_index = self._count
            capacity = self._window
            self._count += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._most_room[2 * node] < length)
            capacity = node - self._leaves
            sequence_index = self._by_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._by_room[capacity - length].append(sequence_index)
            self._refresh(capacity - length)
        return sequence_index, self._window - capacity

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        self._most_room[node] = capacity if self._by_room[capacity] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def tokenize_and_chunk(
    docs: DataFrame,
    definition: str,
    seq_len: int,
    eos_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append `eos_id` and split the result into chunks of at most `seq_len` tokens.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` for each chunk. Other columns are dropped.
    A null or empty text yields one chunk containing only `eos_id`, and long texts are never truncated.
    Every row is treated as a document, including duplicates and rows with a null id.
    """
    # Re-encoding a cache miss is cheap here, so use less memory than the defaults.
    encode = build_text_encoder(definition, chunk_bytes=2**20, cached_pieces=2**18)
    eos_bytes = _token_id_to_bytes(eos_id)
    stride = seq_len * ID_TYPE.itemsize

    def encode_and_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoded_batch in encode(batches):
            ids_with_eos = (ids + eos_bytes for ids in encoded_batch.to_pylist())
            doc_chunks = [
                [ids[start : start + stride] for start in range(0, len(ids), stride)]
                for ids in ids_with_eos
            ]
            yield pa.array(doc_chunks, pa.list_(pa.binary()))

    chunk_array = make_batch_udf(encode_and_chunk, "array<binary>")(
        text_or_empty(text_column)
    )
    encoded = docs.select(
        named(id_column).alias("doc_id"), chunk_array.alias("windows")
    )
    doc_tokens = (size("windows") - 1).cast("long") * seq_len + count_ids(
        element_at("windows", -1)
    )
    chunks = encoded.withColumn("doc_tokens", doc_tokens).select(
        "doc_id", "doc_tokens", posexplode_outer("windows").alias("number", "ids")
    )
    start = col("number").cast("long") * seq_len
    return chunks.select(
        "doc_id",
        start.alias("start"),
        count_ids(col("ids")).alias("length"),
        "doc_tokens",
        "ids",
    )


def compute_num_shards(
    docs: DataFrame, documents_per_shard: int = DOCUMENTS_PER_SHARD
) -> int:
    """Return the number of shards to use for packing. Counting the documents does not scan the text column."""
    return max(1, math.ceil(docs.count() / documents_per_shard))


def pack_best_fit(chunks: DataFrame, seq_len: int, shards: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`. Only the `length` column is required.

    Sequences are filled contiguously from offset 0. Sequence ids are unique but not consecutive.
    Ties in length are broken by a hash of all columns, and duplicate chunks are placed separately.
    Empty input returns no rows.
    """
    row_hash = xxhash64(*map(named, chunks.columns))
    shard = pmod(row_hash, lit(shards))
    sharded = chunks.select(
        pack_row(chunks), shard.alias("shard"), "length", row_hash.alias("draw")
    )
    sorted_chunks = sharded.repartition("shard").sortWithinPartitions(
        "shard", desc("length"), "draw"
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, sequences = None, None
        for batch in batches:
            placements = np.empty((2, batch.num_rows), np.int64)
            for row_index, (shard_id, length) in enumerate(
                zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            ):
                if shard_id != current_shard:
                    current_shard = shard_id
                    sequences = OpenSequences(seq_len)
                sequence_index, offset = sequences.place(length)
                placements[:, row_index] = sequence_index * shards + shard_id, offset
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "sequence_id": placements[0],
                    "offset": placements[1],
                }
            )

    schema = (
        StructType([sharded.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return unpack_row(
        map_batches(sorted_chunks, pack_partition, schema),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )


def assemble_sequences(
    packed_chunks: DataFrame, seq_len: int, pad_id: int
) -> DataFrame:
    """Concatenate packed chunks into one row per sequence: `sequence_id`, `n_tokens`, `doc_ids`, `offsets` and `ids`.

    `ids` is padded to `seq_len` unless the token count is a power of two, since those sequences
    can be batched by length without padding.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    concatenated_ids = aggregate(
        "parts", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"])
    )
    padded_ids = rpad(
        concatenated_ids, seq_len * ID_TYPE.itemsize, lit(_token_id_to_bytes(pad_id))
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        when(bit_count("n_tokens") == 1, concatenated_ids)
        .otherwise(padded_ids)
        .alias("ids"),
    )


def _token_id_to_bytes(token_id: int) -> bytes:
    return np.array([token_id], ID_TYPE).tobytes()
