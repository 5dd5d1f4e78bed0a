"""English (Porter2) stemmer, following the published Snowball version 2 rules.

Spark has no built-in stemmer, so this is the only text preprocessing step that runs outside the JVM.
Arrow splits and dictionary-encodes each batch of texts, so Python only processes distinct words.
"""

import functools
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_STEM_CACHE_SIZE = 200_000

# Words whose stems the suffix rules would get wrong.
_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT_WORDS = {"sky", "news", "howe", "atlas", "cosmos", "bias", "andes"}
_INVARIANT_SINGULARS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}

# Steps 2, 3 and 4 of the algorithm, as suffix:replacement; a bare suffix is deleted.
_SUFFIX_RULES = (
    """tional:tion enci:ence anci:ance abli:able entli:ent izer:ize ization:ize ational:ate ation:ate
    ator:ate alism:al aliti:al alli:al fulness:ful ousli:ous ousness:ous iveness:ive iviti:ive
    biliti:ble bli:ble ogi:og fulli:ful lessli:less li""",
    "tional:tion ational:ate alize:al icate:ic iciti:ic ical:ic ful ness ative",
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion",
)
_STEP_2, _STEP_3, _STEP_4 = (
    dict(rule.partition(":")[::2] for rule in step.split()) for step in _SUFFIX_RULES
)

# Suffixes whose rule applies only when preceded by one of these letters.
_REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

# During stemming, a y that acts as a consonant is marked as Y.
_CONSONANT_Y = re.compile("(^|[aeiouy])y")
_SYLLABLE = "[^aeiouy]*[aeiouy]+[^aeiouy]"
_REGIONS = re.compile(f"(gener|commun|arsen|{_SYLLABLE}|.*)({_SYLLABLE}|.*)")
_SHORT_SYLLABLE_ENDING = re.compile(
    "(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$"
)
_VOWEL = re.compile("[aeiouy]")


def stem_text(text: Column) -> Column:
    """Replace each space-separated, lowercase word with its stem; empty stems are dropped."""

    @arrow_udf("string")
    def stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_stem = functools.lru_cache(_STEM_CACHE_SIZE)(stem_word)
        for texts in batches:
            yield _replace_words(texts, cached_stem)

    return stem_batches(text)


def stem_word(word: str) -> str:
    """Return the stem of a lowercase word."""
    if len(word) <= 2 or word in _INVARIANT_WORDS or word in _IRREGULAR_STEMS:
        return _IRREGULAR_STEMS.get(word, word)
    word = _CONSONANT_Y.sub(r"\1Y", word.removeprefix("'"))
    r1, r2 = _REGIONS.match(word).span(2)
    word = _strip_plural_suffix(re.sub("'(?:s'?)?$", "", word))
    if word in _INVARIANT_SINGULARS:
        return word
    word = re.sub("(?<=.[^aeiouy])[yY]$", "i", _strip_verb_suffix(word, r1))
    word = _replace_suffix(word, _STEP_2, r1)
    word = _replace_suffix(word, _STEP_3, r2 if word.endswith("ative") else r1)
    word = _replace_suffix(word, _STEP_4, r2)
    return _strip_final_e_or_l(word, r1, r2).replace("Y", "y")


def _replace_words(texts: pa.Array, replace_fn: Callable[[str], str]) -> pa.Array:
    words = pc.split_pattern(texts, " ")
    encoded = words.values.dictionary_encode()
    replacements = (replace_fn(word) for word in encoded.dictionary.to_pylist())
    padded = pa.array([word and word + " " for word in replacements], pa.string())
    replaced = pa.ListArray.from_arrays(
        words.offsets, padded.take(encoded.indices), mask=words.is_null()
    )
    return pc.ascii_rtrim(pc.binary_join(replaced, ""), " ")


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_verb_suffix(word: str, r1: int) -> str:
    suffix_match = re.search("(eed|ed|ing)(?:ly)?$", word)
    if not suffix_match:
        return word
    base = word[: suffix_match.start()]
    if suffix_match[1] == "eed":
        return base + "ee" if len(base) >= r1 else word
    if not _VOWEL.search(base):
        return word
    if re.search(r"([bdfgmnprt])\1$", base):
        return base[:-1]
    if base.endswith(("at", "bl", "iz")) or (
        len(base) == r1 and _SHORT_SYLLABLE_ENDING.search(base)
    ):
        return base + "e"
    return base


def _replace_suffix(word: str, rules: dict[str, str], region_start: int) -> str:
    """Apply the rule for the longest matching suffix, provided that it starts within the region."""
    suffix = max(filter(word.endswith, rules), key=len, default="")
    base = word.removesuffix(suffix)
    if (
        not suffix
        or len(base) < region_start
        or base[-1] not in _REQUIRED_PRECEDING_LETTERS.get(suffix, base[-1])
    ):
        return word
    return base + rules[suffix]


def _strip_final_e_or_l(word: str, r1: int, r2: int) -> str:
    base = word[:-1]
    if word.endswith(("e", "ll")) and len(base) >= r2:
        return base
    if (
        word.endswith("e")
        and len(base) >= r1
        and not _SHORT_SYLLABLE_ENDING.search(base)
    ):
        return base
    return word
