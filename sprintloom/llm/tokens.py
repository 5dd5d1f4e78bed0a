"""Tokenise texts, encoding each distinct word only once.

Token ids are stored as one binary value per text, in little-endian unsigned 32-bit integers. Trainers
read this layout directly, and Spark can slice, hash and shuffle it without processing individual ids.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from sprintloom.llm.batches import (
    MAX_CACHED_KEYS,
    CHUNK_BYTES,
    BatchCache,
    Pieces,
    to_list_array,
    release_memory,
    iter_text_chunks,
)

ID_TYPE = np.dtype("<u4")

PieceEncoder = Callable[[list[str]], Iterable[bytes]]
TextEncoder = Callable[[Iterator[pa.Array]], Iterator[pa.Array]]

# Bytes that cannot start UTF-8 whitespace or a special token. Whitespace before a special token counts as trailing.
_IS_WORD_START_BYTE = np.arange(256) > 0x20
_IS_WORD_START_BYTE[[0xC2, 0xE1, 0xE2, 0xE3, *b"<["]] = False

# The regex that the ByteLevel pre-tokenizer uses to split text.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's runtime can be quadratic in the length of a piece.
_MAX_RANKED_PIECE_LENGTH = 256

_PROBE_TEXT = "It's  a\n probe,\t\t1 2   3.\n\nThe end.\nOr not.so "


def read_tokenizer(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Read a tokenizer's JSON definition from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


def build_library_encoder(definition: str) -> PieceEncoder:
    """Build an encoder backed by the `tokenizers` library that does not add special tokens, truncate or pad."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Parsing the definition allocates far more memory than the tokenizer retains.
    release_memory()

    def encode(pieces: list[str]) -> list[bytes]:
        return [
            array("I", tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
            for piece in pieces
        ]

    return encode


def fastest_encoder(definition: str) -> PieceEncoder:
    """Build an encoder equivalent to `build_library_encoder`, with a tiktoken fast path where possible.

    A byte-level vocabulary whose ids follow merge order is a valid tiktoken rank table, and tiktoken is
    several times faster. It only handles short Latin-script pieces. The two libraries may support
    different Unicode versions, so all other pieces fall back to `tokenizers`.
    """
    config = json.loads(definition)
    library_encoder = build_library_encoder(definition)
    if not _is_ranked_byte_level(config):
        return library_encoder
    added_tokens = [token["content"] for token in config["added_tokens"]]
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)).difference(printable_bytes)), start=256)
    )
    ranks = {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
    }
    tiktoken_encoding = tiktoken.Encoding(
        "ranks", pat_str=_BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    needs_fallback = re.compile(
        "|".join([r"[^\x00-\u024f]", *map(re.escape, added_tokens)])
    ).search

    def encode(pieces: list[str]) -> Iterator[bytes]:
        for piece in pieces:
            if len(piece) > _MAX_RANKED_PIECE_LENGTH or needs_fallback(piece):
                yield from library_encoder([piece])
            else:
                yield array("I", tiktoken_encoding.encode_ordinary(piece)).tobytes()

    return encode


def build_text_encoder(
    definition: str,
    encoder_factory: Callable[[str], PieceEncoder] = fastest_encoder,
    chunk_bytes: int = CHUNK_BYTES,
    cached_pieces: int = MAX_CACHED_KEYS,
) -> TextEncoder:
    """Build an executor-side function that maps batches of texts to token ids. Null and empty texts yield no ids.

    Texts are split into pieces at word boundaries, and each task caches the ids of distinct pieces.
    Raises ValueError if the tokenizer's tokens span those boundaries. The definition is broadcast, so
    executors need no tokenizer file. `chunk_bytes` and `cached_pieces` trade task memory for speed
    and never affect the output.
    """
    library_encoder = build_library_encoder(definition)
    probe_texts = [
        _PROBE_TEXT,
        *(
            f"a\n\n{token['content']} b"
            for token in json.loads(definition)["added_tokens"]
        ),
    ]
    if _encode_texts(
        pa.array(probe_texts), BatchCache(library_encoder)
    ).to_pylist() != list(library_encoder(probe_texts)):
        raise ValueError(
            "This tokenizer does not encode words independently of each other."
        )
    broadcast_definition = SparkSession.active().sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_encoder = None
        for texts in iter_text_chunks(batches, chunk_bytes):
            cached_encoder = cached_encoder or BatchCache(
                encoder_factory(broadcast_definition.value), cached_pieces
            )
            yield _encode_texts(texts, cached_encoder)

    return encode


def count_ids(ids: Column) -> Column:
    """Return the number of token ids in each value of a binary column."""
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


def _is_ranked_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items() <= pre_tokenizer.items()
    if (
        not is_standard_byte_level
        or config["normalizer"]
        or model["type"] != "BPE"
        or model.get("end_of_word_suffix")
    ):
        return False
    merge_ids = [
        model["vocab"].get("".join(merge).replace(" ", "")) for merge in model["merges"]
    ]
    return merge_ids == list(range(256, 256 + len(merge_ids)))


def _encode_texts(texts: pa.Array, cached_encoder: BatchCache) -> pa.Array:
    pieces = _split_at_word_boundaries(texts)
    ids = pa.array(
        cached_encoder(pieces.distinct.to_numpy(zero_copy_only=False).tolist()),
        pa.binary(),
    )
    return pc.binary_join(to_list_array(ids.take(pieces.codes), pieces.offsets), b"")


def _split_at_word_boundaries(texts: pa.Array) -> Pieces:
    """Split before a space or around a line feed that precedes a word, and between a-z and a full stop or comma."""
    texts = pa.concat_arrays([texts]).cast(pa.large_string())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_boundary = is_text_start.copy()
    for separator, shifts in ((" ", [0]), ("\n", [0, 1])):
        positions = np.flatnonzero(data[:-1] == ord(separator))
        is_boundary[
            np.add.outer(
                shifts,
                positions[
                    _IS_WORD_START_BYTE[data[positions + 1]]
                    & ~is_text_start[positions + 1]
                ],
            )
        ] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[
        before_punctuation[
            (data[before_punctuation] >= ord("a"))
            & (data[before_punctuation] <= ord("z"))
        ]
        + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return Pieces.of(pieces, np.searchsorted(boundaries, offsets))
