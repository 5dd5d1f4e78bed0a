import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from sprintloom.llm.packing import (
    OpenSequences,
    assemble_sequences,
    tokenize_and_chunk,
    pack_best_fit,
    compute_num_shards,
)
from sprintloom.llm.queries import BYTE_TOKENIZER, packed_pieces
from sprintloom.llm.tokens import ID_TYPE, read_tokenizer
from sprintloom.session import checkpoint_to_parquet
from tests.llm.corpora import make_documents_df, generate_fuzz_texts, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def definition():
    return read_tokenizer(BYTE_TOKENIZER)


def reference_chunks(tokenizer_json, rows, context_length):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        for start in range(0, len(ids), context_length):
            yield doc_id, start, len(ids[start : start + context_length]), len(
                ids
            ), ids[start : start + context_length].tobytes()


def assemble_contiguous_sequences(chunks, context_length):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and total_length <= context_length
    return sequences


@pytest.mark.parametrize("window", [1, 7, 64])
def test_assigns_each_chunk_to_best_fit_sequence(window):
    rng = random.Random(window)
    sequences = OpenSequences(window)
    remaining_capacity = {}
    for length in (rng.randint(1, window) for _ in range(1_000)):
        best_fit_capacity = min(
            (
                capacity
                for capacity in remaining_capacity.values()
                if capacity >= length
            ),
            default=window,
        )
        sequence_id, offset = sequences.place(length)
        assert (
            remaining_capacity.get(sequence_id, window)
            == window - offset
            == best_fit_capacity
        )
        remaining_capacity[sequence_id] = best_fit_capacity - length
    with pytest.raises(ValueError, match="does not fit"):
        sequences.place(window + 1)


def test_packs_every_token_exactly_once_for_edge_cases(spark, definition):
    edge_cases = [
        (None, None),
        (None, ""),
        (-1, "twice"),
        (-1, "twice"),
        (-2, " a" * 23),
        (-3, generate_text(0, 5_000)),
    ]
    rows = [*enumerate(generate_fuzz_texts(500)), *edge_cases]
    packed_df = checkpoint_to_parquet(
        pack_best_fit(
            tokenize_and_chunk(make_documents_df(spark, rows), definition, 24, 0),
            24,
            shards=3,
        )
    )
    chunks = packed_df.collect()
    assert Counter(chunk[:5] for chunk in chunks) == Counter(
        reference_chunks(definition, rows, 24)
    )

    sequences = assemble_contiguous_sequences(chunks, 24)
    for sequence in assemble_sequences(packed_df, 24, pad_id=9).collect():
        n_padding = 0 if sequence.n_tokens.bit_count() == 1 else 24 - sequence.n_tokens
        token_bytes = b"".join(
            chunk.ids for chunk in sequences.pop(sequence.sequence_id)
        )
        assert sequence.ids == token_bytes + b"\x09\0\0\0" * n_padding
    assert not sequences


def test_chunks_very_long_word_or_whitespace_run(spark, definition):
    rows = [(1, "a" * 300_000), (2, " " * 300_000 + "b")]
    chunks_df = tokenize_and_chunk(make_documents_df(spark, rows), definition, 1024, 0)
    assert collect_sorted_rows(chunks_df) == list(
        reference_chunks(definition, rows, 1024)
    )


def test_packing_is_independent_of_input_partitioning(spark):
    chunks_df = spark.range(500).selectExpr(
        "id", "pmod(hash(id), 9) + 1 AS length", "'extra' AS shard", "0 AS offset"
    )
    assert collect_sorted_rows(pack_best_fit(chunks_df, 10, 4)) == collect_sorted_rows(
        pack_best_fit(chunks_df.repartition(5), 10, 4)
    )


def test_handles_empty_input(spark, definition):
    docs_df = make_documents_df(spark, [])
    assert (
        pack_best_fit(
            tokenize_and_chunk(docs_df, definition, 8, 0),
            8,
            compute_num_shards(docs_df),
        ).count()
        == 0
    )


def test_query_packs_all_documents_with_low_padding_overhead(
    spark, small_dir, sample_rows, definition
):
    chunks = packed_pieces(spark, small_dir).collect()
    expected_chunks = reference_chunks(
        definition,
        ((row["doc_id"], row["text"]) for row in sample_rows("documents")),
        1024,
    )
    expected = [
        (*span, zlib.crc32(ids), doc_tokens)
        for *span, doc_tokens, ids in expected_chunks
    ]
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert sum(chunk.length for chunk in chunks) > 0.98 * 1024 * len(
        assemble_contiguous_sequences(chunks, 1024)
    )
