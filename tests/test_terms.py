"""Check sketch-based term counts and word-cloud phrases against exact counts. All text is synthetic."""

import itertools
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from sprintloom.operators.terms import approx_top_k_terms
from sprintloom.plans import terms
from tests.support import run_sql_definition, measuring, collect_sorted_rows, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_top_word_estimates_are_within_error_bound(spark, data_dir):
    counts = Counter(
        itertools.chain(
            *run_sql_definition(data_dir, "remove_stop_words")["words"].to_pylist()
        )
    )
    max_error = math.ceil(counts.total() / 10_000)
    ranks, words, estimates = zip(
        *collect_sorted_rows(terms.approx_top_words(spark, data_dir))
    )
    assert ranks == tuple(range(1, min(200, len(counts)) + 1))
    assert list(estimates) == sorted(estimates, reverse=True)
    assert all(
        abs(counts[word] - estimate) <= max_error
        for word, estimate in zip(words, estimates)
    )
    omitted_counts = (counts[word] for word in counts.keys() - set(words))
    assert (
        max(omitted_counts, default=0)
        <= min(counts[word] for word in words) + 2 * max_error
    )


def test_saturated_sketch_finds_heavy_hitters(spark):
    documents_df = spark.range(400_000, numPartitions=4).selectExpr(
        "array(string(id), concat('hot', id % 4)) AS words"
    )
    top_terms = collect_sorted_rows(
        approx_top_k_terms(documents_df, col("words"), 4), "term", "n_occurrences"
    )
    assert top_terms == [(f"hot{n}", pytest.approx(100_000, abs=80)) for n in range(4)]


def test_top_k_is_padded_with_rare_terms_when_too_few_heavy_hitters(spark):
    documents_df = spark.range(5_000).selectExpr("array(string(id), 'hot') AS words")
    top_terms_df = approx_top_k_terms(documents_df, col("words"), 3, tracked=48)
    assert collect_sorted_rows(top_terms_df, "term_rank", "term", "n_occurrences") == [
        (1, "hot", 5_000),
        (2, "0", 1),
        (3, "1", 1),
    ]


def test_large_uniform_vocabulary_uses_single_scan_and_bounded_shuffle(spark):
    documents_df = spark.range(1_200_000, numPartitions=2).selectExpr(
        "array(string(id % 400000)) AS words"
    )
    with measuring(spark) as metrics:
        top_terms = collect_sorted_rows(
            approx_top_k_terms(documents_df, col("words"), 200), "term", "n_occurrences"
        )
    assert len(dict(top_terms)) == 200 and all(
        1 <= estimate <= 3 for _, estimate in top_terms
    )
    assert metrics["rows_read"] == 1_200_000 and metrics["rows_shuffled"] < 45_000


def test_vocabulary_size_estimates_are_within_five_percent(spark, data_dir):
    labels = {
        row["bbid"]: row["label"]
        for row in run_sql_definition(data_dir, "labeled_corpus").to_pylist()
    }
    ngrams_by_group = defaultdict(list)
    for row in run_sql_definition(data_dir, "remove_stop_words").to_pylist():
        for subset in (
            "all",
            {1: "followup", 0: "non_followup", None: "unlabeled"}[labels[row["bbid"]]],
        ):
            ngrams_by_group[subset, 1] += row["words"]
            ngrams_by_group[subset, 2] += itertools.pairwise(row["words"])
    expected = [
        (*key, len(ngrams), pytest.approx(len(set(ngrams)), rel=0.05))
        for key, ngrams in sorted(ngrams_by_group.items())
    ]
    assert (
        collect_sorted_rows(terms.approx_vocabulary_size(spark, data_dir)) == expected
    )


def sort_by_count(counts):
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def reference_word_cloud(texts, stop_words):
    def tokenize(text):
        words = (re.sub("'[sS]$", "", word) for word in re.findall(r"\w[\w']*", text))
        return [
            None if word.lower() in stop_words else word
            for word in words
            if not re.fullmatch("[0-9]+", word)
        ]

    documents = [tokenize(text) for text in texts]
    vocabulary = {word.lower() for words in documents for word in words if word}

    def singularize(word):
        return (
            word[:-1]
            if word
            and re.search("[^sS][sS]$", word)
            and word.lower()[:-1] in vocabulary
            else word
        )

    case_variants = defaultdict(Counter)
    for words in documents:
        words = list(map(singularize, words))
        for term in (
            *filter(None, words),
            *(" ".join(bigram) for bigram in itertools.pairwise(words) if all(bigram)),
        ):
            case_variants[term.lower()][term] += 1
    unigram_counts = {
        term: variants.total()
        for term, variants in case_variants.items()
        if " " not in term
    }
    counts = Counter(unigram_counts)
    total = sum(unigram_counts.values())
    for bigram in case_variants.keys() - unigram_counts.keys():
        n_bigram, (n_first, n_second) = case_variants[bigram].total(), (
            unigram_counts[word] for word in bigram.split()
        )
        observed = (
            n_bigram,
            n_first - n_bigram,
            n_second - n_bigram,
            total - n_first - n_second + n_bigram,
        )
        expected = [
            row_sum * col_sum / total
            for row_sum in (n_first, total - n_first)
            for col_sum in (n_second, total - n_second)
        ]
        if (
            n_bigram > expected[0]
            and 2
            * sum(n * math.log(n / e) for n, e in zip(observed, expected) if n > 0)
            > 30
        ):
            counts[bigram] = n_bigram
            for word in bigram.split():
                counts[word] -= n_bigram
    top_terms = sort_by_count(
        {
            sort_by_count(case_variants[term])[0][0]: n
            for term, n in counts.items()
            if n > 0
        }
    )[:200]
    return [(term, len(term.split()), n, n / top_terms[0][1]) for term, n in top_terms]


def test_phrase_weights_match_reference(spark, data_dir):
    documents = run_sql_definition(data_dir, "labeled_corpus").to_pylist()
    stop_words = set(run_sql(data_dir, "FROM stop_words")["word"].to_pylist())
    expected = [
        (label, *entry)
        for label in (0, 1)
        for entry in reference_word_cloud(
            (row["doc_text"] for row in documents if row["label"] == label), stop_words
        )
    ]
    assert collect_sorted_rows(terms.class_phrase_weights(spark, data_dir)) == sorted(
        expected
    )
