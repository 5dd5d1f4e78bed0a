"""Trie-based byte-pair encoding (BPE) and decoding.

Dropping the last token from a word's encoding gives the encoding of the remaining prefix. Storing the
last token of each prefix is therefore enough to reconstruct every encoding. Each task inserts its
distinct words into a trie and traverses it depth first, so a prefix is processed once for all words
that share it. No shuffle is required.
"""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from sprintloom.llm.batches import (
    BatchCache,
    to_list_array,
    lengths_to_offsets,
    iter_text_chunks,
)
from sprintloom.llm.frames import make_batch_udf
from sprintloom.llm.tokens import ID_TYPE, PieceEncoder, TextEncoder, build_text_encoder

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_MAX_CACHED_STEPS = 2**18
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_LATIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_LETTERS}]+")
_NO_MERGE_RANK = float("inf")


def bpe_encode(text: Column, definition: str) -> Column:
    """Encode each text to the same token ids as the tokenizers library, packed as little-endian uint32.

    `definition` is the JSON of a byte-level BPE tokenizer, with or without an end-of-word suffix. No
    special tokens are added, but any that appear in the text are mapped to their ids. Null and empty
    texts produce no ids, and texts and words may be of any length. Rows are encoded independently,
    including duplicates. No other column is read, and empty input produces no rows.
    """
    return make_batch_udf(_build_validated_encoder(definition), "binary")(
        text.cast("string")
    )


def bpe_decode(ids: Column, definition: str) -> Column:
    """Decode token ids to the same text as the tokenizers library, keeping special tokens.

    Null and empty ids decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    definition_bc = SparkSession.active().sparkContext.broadcast(definition)
    return make_batch_udf(
        lambda batches: map(
            _build_decoder(definition_bc.value), iter_text_chunks(batches)
        ),
        "string",
    )(ids)


def bpe_encode_and_decode(text: Column, definition: str) -> Column:
    """Return a struct of each text's `ids` and their `decoded` text, using one Python worker per core instead of two."""
    encode = _build_validated_encoder(definition)
    definition_bc = SparkSession.active().sparkContext.broadcast(definition)

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = _build_decoder(definition_bc.value)
        for ids in encode(batches):
            yield pa.record_batch(
                {"ids": ids, "decoded": decode(ids)}
            ).to_struct_array()

    return make_batch_udf(round_trip, "struct<ids: binary, decoded: string>")(
        text.cast("string")
    )


def _build_validated_encoder(definition: str) -> TextEncoder:
    config = json.loads(definition)
    unsupported = [
        name for name in _UNSUPPORTED_MODEL_OPTIONS if config["model"].get(name)
    ]
    unsupported += [
        name
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[name] for token in config["added_tokens"])
    ]
    if (
        config["model"]["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or unsupported
    ):
        raise ValueError(
            f"A plain BPE tokenizer over bytes is needed. Unsupported options: {unsupported}"
        )
    return build_text_encoder(definition, trie_encoder)


def _build_decoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(definition)
    vocabulary = pa.array(
        map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
    )

    def decode(ids: pa.Array) -> pa.Array:
        flat_ids = np.frombuffer(b"".join(ids.to_pylist()), ID_TYPE)
        in_vocab = flat_ids < len(vocabulary)
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(pc.binary_length(ids).to_numpy() // ID_TYPE.itemsize)
        ]
        tokens = to_list_array(vocabulary.take(flat_ids[in_vocab]), offsets)
        if tokenizer.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [tokenizer.decoder.decode(row.as_py()) for row in tokens], pa.string()
        )

    return decode


def trie_encoder(definition: str) -> PieceEncoder:
    """Build an encoder that applies the tokenizer's normalizer and pre-tokenizer, then `WordTrieEncoder`."""
    config = json.loads(definition)
    tokenizer = Tokenizer.from_str(definition)
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    special_ids = {
        token["content"]: array("I", [token["id"]]).tobytes()
        for token in config["added_tokens"]
    }
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_ids, key=len, reverse=True))) or '(?!)'})"
    )
    encode_words = BatchCache(WordTrieEncoder(config["model"]).encode, capacity=2**18)

    def split_into_words(segment: str) -> list[str]:
        return [word for word, _ in pre_tokenize(normalize(segment))]

    char_map = _infer_latin_char_map(split_into_words)

    def split_piece(piece: str) -> list[str | bytes]:
        """Split a piece into words, interleaved with the already encoded ids of its special tokens."""
        if piece in special_ids:
            return [special_ids[piece]]
        if special_pattern.search(piece):
            return [
                part
                for segment in special_pattern.split(piece)
                for part in split_piece(segment)
            ]
        return (
            [piece.translate(char_map)]
            if char_map and _LATIN_WORD_PATTERN.fullmatch(piece)
            else split_into_words(piece)
        )

    def encode(pieces: list[str]) -> list[bytes]:
        parts_per_piece = list(map(split_piece, pieces))
        words = sorted(
            set(chain.from_iterable(parts_per_piece)).difference(special_ids.values())
        )
        ids_by_word = dict(zip(words, encode_words(words)))
        return [
            b"".join(map(ids_by_word.get, parts, parts)) for parts in parts_per_piece
        ]

    return encode


def _infer_latin_char_map(
    split_into_words: Callable[[str], list[str]],
) -> dict[int, str] | None:
    """Infer the tokenizer's character mapping for plain Latin words, or return None if it does more than map them."""
    char_map = {
        ord(letter): "".join(split_into_words(letter)) for letter in _LATIN_LETTERS
    }
    char_map[ord(" ")] = "".join(split_into_words(" a")).removesuffix("a")
    samples = (_LATIN_LETTERS, " " + _LATIN_LETTERS[::-1])
    return (
        char_map
        if all(
            split_into_words(sample) == [sample.translate(char_map)]
            for sample in samples
        )
        else None
    )


class WordTrieEncoder:
    """Applies the merges of a BPE model to a batch of words."""

    def __init__(self, model: dict):
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._merges = {}
        self._origins = {}
        self._steps = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (self._ids[left], self._ids[right])
            merged = self._ids[left + right]
            self._merges[pair] = rank
            self._origins[merged] = (rank, *pair)
        # A token can end an encoding only if it is reachable, i.e. its own text encodes to that token.
        self._reachable = set(self._ids.values()).difference(self._origins)
        for merged, (rank, left, right) in self._origins.items():
            if (
                left in self._reachable
                and right in self._reachable
                and self._stay_apart(left, right, rank)
            ):
                self._reachable.add(merged)
        self._endings = {
            token[start:]: None for token in self._ids for start in range(1, len(token))
        }
        self._endings.update(
            {
                token: token_id if token_id in self._reachable else None
                for token, token_id in self._ids.items()
            }
        )

    def encode(self, words: list[str]) -> list[bytes]:
        """Return the packed token ids of each word. Words must be distinct and non-empty."""
        trie = {}
        for word_index, word in enumerate(words):
            node = trie
            for symbol in word[:-1]:
                node = node.get(symbol) or node.setdefault(symbol, {})
            node.setdefault(word[-1] + self._word_end, {})[""] = word_index

        encodings = [b""] * len(words)
        # Track the last symbol, last token and that token's start offset for each prefix on the current path.
        buffer_size = max(map(len, words)) + 1
        symbols = [""] * buffer_size
        last_tokens = [None] * buffer_size
        starts = [0] * buffer_size
        stack = [(1, *edge) for edge in trie.items()]
        while stack:
            depth, symbol, node = stack.pop()
            if symbol:
                symbols[depth] = symbol
                last_tokens[depth], starts[depth] = self._last_token(
                    symbols, last_tokens, depth
                )
                for next_symbol, child in node.items():
                    stack.append((depth + 1, next_symbol, child))
            else:
                ids, end = array("I"), depth - 1
                while end:
                    ids.append(last_tokens[end])
                    end = starts[end]
                encodings[node] = ids[::-1].tobytes()
        if len(self._steps) > _MAX_CACHED_STEPS:
            self._steps.clear()
        return encodings

    def _last_token(
        self, symbols: list[str], last_tokens: list, depth: int
    ) -> tuple[int, int]:
        """Return the unique token that ends the prefix and can follow the preceding token, and its start offset."""
        suffix, pair_cache = "", self._steps
        for start in range(depth - 1, 0, -1):
            suffix = symbols[start + 1] + suffix
            token = self._endings[suffix]
            if token is not None:
                pair = (last_tokens[start], token)
                is_compatible = pair_cache.get(pair)
                if is_compatible is None:
                    is_compatible = pair_cache[pair] = self._stay_apart(*pair)
                if is_compatible:
                    return token, start
        return self._endings[symbols[1] + suffix], 0

    def _stay_apart(
        self, left: int, right: int, rank_limit: float = _NO_MERGE_RANK
    ) -> bool:
        """Return whether no merge ranked below `rank_limit` crosses the boundary of two tokens as they are built.

        The tokens' merges are undone in reverse order. Among merges of equal rank, the leftmost applies first.
        """
        while self._merges.get((left, right), _NO_MERGE_RANK) >= rank_limit:
            left_origin = self._origins.get(left)
            right_origin = self._origins.get(right)
            if left_origin and (not right_origin or left_origin[0] > right_origin[0]):
                rank_limit, left = left_origin[0], left_origin[2]
            elif right_origin:
                rank_limit = right_origin[0] + 1
                right = right_origin[1]
            else:
                return True
        return False
