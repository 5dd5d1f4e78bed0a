"""Split texts into sentences represented as word sets, normalising common word obfuscations."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sprintloom.llm.batches import lengths_to_offsets, run_start_mask, split_words

MAX_SENTENCE_WORDS = 24

_MIN_SPACED_LETTERS = 4


class Sentences(NamedTuple):
    """Dictionary-encoded sentences for a batch of texts.

    The distinct words of sentence `i` are `codes[offsets[i]:offsets[i + 1]]`.
    `text_offsets` delimits the sentences of each text.
    """

    words: list[str]
    codes: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values` over the words of each sentence."""
        return np.add.reduceat(word_values[self.codes], self.offsets[:-1])

    def text_maxima(self, sentence_values: np.ndarray) -> np.ndarray:
        """Return the maximum sentence value for each text, or 0 for texts without sentences."""
        maxima = np.zeros(len(self.text_offsets) - 1)
        has_sentences = np.diff(self.text_offsets) > 0
        maxima[has_sentences] = np.maximum.reduceat(
            sentence_values, self.text_offsets[:-1][has_sentences]
        )
        return maxima

    def two_highest(self, sentence_values: np.ndarray) -> np.ndarray:
        """Return the two highest sentence values for each text, clipped to a minimum of 0."""
        values = np.maximum(sentence_values, 0)
        text_indices = self.texts()
        maxima = self.text_maxima(values)
        max_indices = np.flatnonzero(values == maxima[text_indices])
        values[max_indices[run_start_mask(text_indices[max_indices])]] = 0
        return np.column_stack([maxima, self.text_maxima(values)])

    def texts(self) -> np.ndarray:
        """Return the index of the text that each sentence belongs to."""
        return np.repeat(
            np.arange(len(self.text_offsets) - 1), np.diff(self.text_offsets)
        )


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences after each word ending in `.`, `!` or `?`, or after `MAX_SENTENCE_WORDS` words.

    Words are lowercased and stripped of non-letters. Spaced-out letters such as "w o r d" also count as one word.
    """
    tokens = split_words(texts)
    ends_sentence = pc.match_substring_regex(tokens.distinct, r"[.!?]$").to_numpy(
        zero_copy_only=False
    )
    starts_sentence = np.concatenate([[True], ends_sentence[tokens.codes]])
    starts_sentence[tokens.offsets] = True
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), r"[^\pL\pM]+", ""
    ).dictionary_encode()
    words = normalized.dictionary.to_numpy(zero_copy_only=False).tolist()
    codes = normalized.indices.to_numpy()[tokens.codes]

    single_letter_indices = np.flatnonzero(
        (pc.utf8_length(normalized.dictionary).to_numpy() == 1)[codes]
    )
    run_starts = np.flatnonzero(
        run_start_mask(single_letter_indices - np.arange(len(single_letter_indices)))
        | np.isin(single_letter_indices, tokens.offsets)
    )
    run_lengths = np.diff(run_starts, append=len(single_letter_indices))
    is_spaced_word = run_lengths >= _MIN_SPACED_LETTERS
    for start, length in zip(
        single_letter_indices[run_starts[is_spaced_word]], run_lengths[is_spaced_word]
    ):
        words.append("".join(words[code] for code in codes[start : start + length]))
        codes[start] = len(words) - 1

    boundaries = np.flatnonzero(starts_sentence)
    for long_index in np.flatnonzero(np.diff(boundaries) > MAX_SENTENCE_WORDS):
        starts_sentence[
            boundaries[long_index] : boundaries[long_index + 1] : MAX_SENTENCE_WORDS
        ] = True
    sentence_ids = np.cumsum(starts_sentence) - 1
    packed_pairs = np.sort(sentence_ids[:-1] << 32 | codes)
    packed_pairs = packed_pairs[run_start_mask(packed_pairs)]
    return Sentences(
        words,
        packed_pairs.astype(np.int32),
        lengths_to_offsets(np.bincount(packed_pairs >> 32)),
        sentence_ids[tokens.offsets],
    )
