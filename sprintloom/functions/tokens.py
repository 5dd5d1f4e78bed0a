"""Rule-based tokenization of preprocessed text (lowercase ASCII words separated by spaces)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, greatest, lit, regexp_replace, size, zip_with

from sprintloom.functions.text import split_at_spaces

# Suffixes of English contractions and possessives.
CLITICS = ("'s", "n't", "'ll", "'re", "'ve", "'d", "'m")

# Units of length, weight, volume, speed, data and time that are written directly after a number.
UNITS = """
    nm mm cm dm m km in ft yd mi ha mg g kg t oz lb ml l kmh kph mph
    kb mb gb tb pb ms sec min h hr hrs am pm k
""".split()

# Words to split into two tokens, as (prefixes, suffix). Spellings that are also standalone words,
# such as "ill", "id", "its", "shed", "well" and "were", are excluded. So are those that stemming
# has already altered at this point, such as "youve" and "gimme".
FUSED_WORDS = (
    (
        "ai are ca could did do does had has have is might must need sha should was were wo would",
        "nt",
    ),
    ("i we who", "ve"),
    ("it that they what who you", "ll"),
    ("he it that they who you", "d"),
    ("he she who", "s"),
    ("i", "m"),
    ("can", "not"),
    ("gon wan", "na"),
    ("got", "ta"),
)

# Matches a dollar sign, or each leading or trailing apostrophe of a segment delimited by spaces or
# dollar signs. \G continues the match through consecutive apostrophes.
_STANDALONE_SYMBOL_PATTERN = r"(?=[$'])(?:\$|\G'|(?<![^ $])'|(?<!')'(?='*+(?![^ $])))"
_CLITIC_PATTERN = rf"(?=[n'])(?<=[^ ])(?:{'|'.join(CLITICS)})(?![^ ])"
_NUMBER_BEFORE_UNIT_PATTERN = rf"[0-9]++(?=(?:{'|'.join(UNITS)})(?![^ ]))"
_FUSED_PREFIX_PATTERNS = (
    rf"(?:{'|'.join(prefixes.split())})(?={suffix}(?![^ ]))"
    for prefixes, suffix in FUSED_WORDS
)
_EXCEPTION_PREFIX_PATTERN = (
    rf"(?<![^ ])(?:{_NUMBER_BEFORE_UNIT_PATTERN}|{'|'.join(_FUSED_PREFIX_PATTERNS)})"
)


def tokenize(text: Column) -> Column:
    """Tokenize the text, splitting off dollar signs, single quotes and one contraction suffix per word.

    No character is dropped: "$40 'couldn't'" gives $, 40, ', could, n't and '.
    """
    return split_at_spaces(_separate_affixes(text))


def tokenize_with_exceptions(text: Column) -> Column:
    """Tokenize like `tokenize`, but also separate units from numbers and split fused words.

    "cannot ship 10gb" gives can, not, ship, 10 and gb; "dont" gives do and nt.
    """
    return split_at_spaces(
        regexp_replace(_separate_affixes(text), _EXCEPTION_PREFIX_PATTERN, "$0 ")
    )


def token_pairs(tokens: Column) -> Column:
    """Return the bigrams: each pair of adjacent tokens, joined by a space."""
    n_pairs = greatest(size(tokens) - 1, lit(0))
    left_tokens = F.slice(tokens, 1, n_pairs)
    right_tokens = F.slice(tokens, 2, n_pairs)
    return zip_with(
        left_tokens, right_tokens, lambda left, right: concat(left, lit(" "), right)
    )


def append_bigrams(tokens: Column) -> Column:
    """Return the unigrams followed by the bigrams."""
    return concat(tokens, token_pairs(tokens))


def _separate_affixes(text: Column) -> Column:
    return regexp_replace(
        regexp_replace(text, _STANDALONE_SYMBOL_PATTERN, " $0 "), _CLITIC_PATTERN, " $0"
    )
