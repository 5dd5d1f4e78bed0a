"""Column expressions for concatenating, normalizing and splitting free text."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# ASCII whitespace, including the separators U+001C to U+001F that Java's \s does not match.
WHITESPACE = string.whitespace + "\x1c\x1d\x1e\x1f"
WORD_CHARACTERS = string.ascii_letters + string.digits + "_'$"

# Meaningful symbols, mapped to replacements that survive punctuation stripping.
SYMBOL_REPLACEMENTS = {"&": " and ", "£": "$ "}


def concat_with_labels(fields: Mapping[str, Column], separator: str = "\n") -> Column:
    """Concatenate fields as 'name: value' pairs, treating null values as empty strings."""
    parts = (
        concat(lit(f"{name}: "), coalesce(value, lit("")))
        for name, value in fields.items()
    )
    return concat_ws(separator, *parts)


def replace_symbols(
    text: Column, spellings: Mapping[str, str] = SYMBOL_REPLACEMENTS
) -> Column:
    """Replace each symbol with its value in `spellings`, in the order given."""
    for symbol, replacement in spellings.items():
        text = replace(text, lit(symbol), lit(replacement))
    return text


def collapse_spaces_and_dots(text: Column) -> Column:
    """Replace each run of two or more spaces, or of two or more dots, with a single space."""
    return regexp_replace(text, r"([ .])\1++", " ")


def strip_punctuation(text: Column) -> Column:
    """Keep only ASCII letters, digits, underscores, apostrophes, dollar signs and whitespace.

    Other characters are removed, not replaced: 'e-mail' gives 'email' and 'café' gives 'caf'.
    """
    return regexp_replace(
        text, f"[^{_escape_regex_chars(WORD_CHARACTERS + WHITESPACE)}]", ""
    )


def normalize(
    text: Column, spellings: Mapping[str, str] = SYMBOL_REPLACEMENTS
) -> Column:
    """Lowercase the text, replace symbols, collapse repeated spaces and dots, and strip punctuation."""
    return strip_punctuation(
        collapse_spaces_and_dots(replace_symbols(lower(text), spellings))
    )


def split_words(text: Column) -> Column:
    """Split the text on whitespace, dropping empty strings."""
    return array_remove(split(text, f"[{_escape_regex_chars(WHITESPACE)}]"), "")


def split_at_spaces(text: Column) -> Column:
    """Split the text on spaces; a faster `split_words` for text with no other whitespace."""
    return array_remove(split(text, " "), "")


def split_on(text: Column, separator: str) -> Column:
    """Split the text on a literal separator, keeping empty strings."""
    return split(text, _escape_regex_chars(separator))


def join_words(words: Column) -> Column:
    """Join the words with single spaces."""
    return array_join(words, " ")


def extract_raw_words(text: Column) -> Column:
    """Extract words in any script from raw text, preserving case and inner apostrophes."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}_][\p{L}\p{N}_']*"), 0)


def strip_possessive(word: Column) -> Column:
    """Remove one trailing "'s" from the word."""
    is_possessive = word.endswith("'s") | word.endswith("'S")
    return when(is_possessive, left(word, length(word) - 2)).otherwise(word)


def is_digits(word: Column) -> Column:
    """Check that the word contains only the digits 0-9."""
    return word.rlike(r"\A[0-9]+\z")


def _escape_regex_chars(characters: str) -> str:
    """Escape each character individually for use in a Java regex.

    Java matches a character class of single characters with one table lookup, which is many times
    faster than the chain of checks it builds for the same class written as ranges.
    """
    return "".join(rf"\x{{{ord(character):x}}}" for character in characters)
