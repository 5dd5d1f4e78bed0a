"""Tests for text preprocessing. All text is synthetic."""

import itertools
import random
import re

from pyspark.sql.functions import array_join, col

from sprintloom.functions.stemming import stem_text, stem_word
from sprintloom.functions.text import (
    SYMBOL_REPLACEMENTS,
    concat_with_labels,
    normalize,
    split_on,
)
from sprintloom.functions.tokens import (
    CLITICS,
    FUSED_WORDS,
    UNITS,
    token_pairs,
    tokenize,
    tokenize_with_exceptions,
)
from sprintloom.operators.corpus import with_content_words
from sprintloom.plans import corpus
from sprintloom.plans.inputs import read_documents
from sprintloom.sources.tables import create_literal_df
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    evaluate_column_function,
    collect_sorted_rows,
    write_input,
)

KNOWN_STEMS = """
    running:run hoping:hope hopping:hop caresses:caress ponies:poni ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi
    agreed:agre feed:feed luxuriating:luxuri cry:cri by:by say:say yearly:year saying:say generously:generous
    generated:generat communication:communic arsenal:arsenal features:featur business:busi consolations:consol
    conspiracy:conspiraci knightly:knight relational:relat analogies:analog hopefulness:hope adoption:adopt
    opinion:opinion controlling:control formative:format user's:user users':user 'tis:tis skies:sky dying:die
    news:news proceeds:proceed innings:inning altsolutions:altsolut added:ad universal:univers v2s:v2s 's:'s
"""


def test_concat_with_labels_prefixes_each_field_and_keeps_null_fields(spark):
    df = create_literal_df(spark, [("x", None)], "first string, second string")
    cols_by_label = {name: col(name) for name in df.columns}
    row = df.select(
        concat_with_labels(cols_by_label), concat_with_labels(cols_by_label, " | ")
    ).first()
    assert tuple(row) == ("first: x\nsecond: ", "first: x | second: ")


def test_normalize(spark):
    expected = {
        "R&D costs £50...OK": "r and d costs $ 50 ok",
        "Import/Export e-mail": "importexport email",
        "Café naïve user_id v1.2": "caf nave user_id v12",
        "don’t  stop .. it's\n": "dont stop   it's\n",
        None: None,
    }
    assert evaluate_column_function(spark, normalize, expected) == expected


def test_normalize_accepts_custom_replacements(spark):
    replacements = {**SYMBOL_REPLACEMENTS, "/": " or "}
    assert evaluate_column_function(
        spark, lambda text: normalize(text, replacements), ["in/out"]
    ) == {"in/out": "in or out"}


def test_split_on_treats_separator_as_literal(spark):
    expected = {"a.|b.|": ["a", "b", ""], "a|b": ["a|b"], "": [""], None: None}
    assert (
        evaluate_column_function(spark, lambda text: split_on(text, ".|"), expected)
        == expected
    )


def test_known_stems():
    expected = dict(pair.split(":") for pair in KNOWN_STEMS.split())
    assert {word: stem_word(word) for word in expected} == expected


def test_stem_text_drops_empty_stems_and_keeps_nulls(spark):
    expected = {"mapping ''s policies ''s": "map polici", "''s": "", "": "", None: None}
    assert evaluate_column_function(spark, stem_text, expected) == expected


def test_stems_of_generated_words_match_sql_definition(spark, tmp_path):
    roots = """
        ' a y ay sy b hop hopp fizz trouble gener commun arsen ration control sensi analog conflat ow ex 4 $
    """.split()
    suffixes = """
        e s 's s' y ly ed ing eed ies sses us at bl iz l er ion tional ation ator al alism aliti enci anci abli entli
        izer ful ness ous ive iviti biliti ogi less ic ate iciti ical ative ance ement ent ism ize able ant
    """.split()
    rng = random.Random(3)
    words = [
        rng.choice(roots) + "".join(rng.choices(suffixes, k=rng.randint(0, 3)))
        for _ in range(30_000)
    ]
    requests = (
        {"bbid": n, "altsolutions": " ".join(words[n::3_000])} for n in range(3_000)
    )
    write_input(tmp_path, "feature_requests", requests)
    write_input(tmp_path, "stop_words", [])
    assert_same_rows(
        corpus.prepare_text(spark, str(tmp_path)),
        run_sql_definition(tmp_path, "prepare_text"),
    )


def reference_tokenize(text):
    for chunk in re.findall(r"\$|[^ $]+", text):
        word = chunk.strip("'")
        n_leading_quotes = len(chunk) - len(chunk.lstrip("'"))
        suffix = next(
            (clitic for clitic in CLITICS if word.endswith(clitic) and word != clitic),
            "",
        )
        yield from "'" * n_leading_quotes
        yield from filter(None, (word.removesuffix(suffix), suffix))
        yield from "'" * (len(chunk) - n_leading_quotes - len(word))


def test_tokenize_matches_reference_on_special_character_combinations(spark):
    combos = (
        itertools.product(["'", "$", " ", "a", "s", "n't", "'ll"], repeat=length)
        for length in range(6)
    )
    texts = {"".join(combo) for combo in itertools.chain(*combos)}
    assert evaluate_column_function(spark, tokenize, texts) == {
        text: list(reference_tokenize(text)) for text in texts
    }


def test_tokenize_handles_long_apostrophe_runs(spark):
    text = "a" + "'" * 200_000 + "b " + "'" * 50_000
    assert evaluate_column_function(spark, tokenize, [text])[text] == list(
        reference_tokenize(text)
    )


def test_tokenize_with_exceptions_splits_units_and_fused_words(spark):
    expected = {
        "cannot ship 10gb": "can not ship 10 gb",
        "dont wont im gonna 'weve'": "do nt wo nt i m gon na ' we ve '",
        "$5k couldn't 250ms": "$ 5 k could n't 250 ms",
        "well were want ant 3rd v2m 10gbs gb": "well were want ant 3rd v2m 10gbs gb",
    }
    assert (
        evaluate_column_function(
            spark,
            lambda text: array_join(tokenize_with_exceptions(text), " "),
            expected,
        )
        == expected
    )


def test_all_fused_words_and_units_are_split_after_stemming(spark, tmp_path):
    pairs = [
        (prefix, suffix)
        for prefixes, suffix in FUSED_WORDS
        for prefix in prefixes.split()
    ]
    pairs += [("10", unit) for unit in UNITS]
    requests = (
        {"bbid": n, "altsolutions": prefix + suffix}
        for n, (prefix, suffix) in enumerate(pairs)
    )
    write_input(tmp_path, "feature_requests", requests)
    write_input(tmp_path, "stop_words", [{"word": "the"}])
    assert [
        tuple(tokens[-2:])
        for _, tokens in collect_sorted_rows(
            corpus.tokenize_with_exceptions(spark, str(tmp_path))
        )
    ] == pairs


def test_tokenize_with_exceptions_only_adds_token_boundaries(spark, tiny_dir):
    base_tokens = {
        row["bbid"]: row["tokens"]
        for row in run_sql_definition(tiny_dir, "tokenize_corpus").to_pylist()
    }
    refined_tokens = dict(corpus.tokenize_with_exceptions(spark, tiny_dir).collect())
    assert refined_tokens.keys() == base_tokens.keys() and refined_tokens != base_tokens
    for bbid, tokens in refined_tokens.items():
        assert "".join(tokens) == "".join(base_tokens[bbid])
        assert set(itertools.accumulate(map(len, tokens))) >= set(
            itertools.accumulate(map(len, base_tokens[bbid]))
        )


def test_token_pairs(spark):
    expected = {"a b a b": ["a b", "b a", "a b"], "a": [], "": []}
    assert (
        evaluate_column_function(
            spark, lambda text: token_pairs(tokenize(text)), expected
        )
        == expected
    )


def test_stop_words_default_to_english_when_table_is_missing(spark, tmp_path):
    write_input(
        tmp_path,
        "feature_requests",
        [{"bbid": 1, "altsolutions": "It's the user's report"}],
    )
    (document,) = corpus.remove_stop_words(spark, str(tmp_path)).collect()
    assert document.words == [
        "featureexplanation",
        "businesspurpose",
        "altsolutions",
        "user's",
        "report",
    ]


def test_stop_word_join_fallback_matches_inline_filter(spark, awkward_dir, stop_words):
    documents_df = read_documents(spark, awkward_dir)
    joined_df = with_content_words(documents_df, stop_words, max_inline=2)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        with_content_words(documents_df, stop_words)
    )
