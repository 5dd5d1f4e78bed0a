from dataclasses import replace

import numpy as np
import pytest
from sprintloom.learning.vectors import BIGRAMS, COUNTS, TFIDF, Vectorizer
from sprintloom.sources.tables import create_literal_df


@pytest.fixture(scope="module")
def documents(spark):
    return create_literal_df(
        spark, [("a a b",), ("a c",), ("a b d",), ("",)], "text_processed string"
    )


def matrix(vectorizer, documents_df):
    return np.array(
        [row.features.toArray() for row in vectorizer.transform(documents_df).collect()]
    )


def test_count_vectorizer_breaks_ties_at_vocabulary_limit_by_term(documents):
    vectorizer = Vectorizer.fit(replace(COUNTS, n_terms=3), documents)
    assert vectorizer.terms == ["a", "b", "c"]
    assert matrix(vectorizer, documents).tolist() == [
        [2, 1, 0],
        [1, 0, 1],
        [1, 1, 0],
        [0, 0, 0],
    ]


def test_tfidf_vectors_and_save_load_round_trip(spark, documents, tmp_path):
    vectorizer = Vectorizer.fit(replace(TFIDF, n_terms=3), documents)
    assert vectorizer.idf == pytest.approx([1.223144, 1.510826, 1.916291])
    expected = [
        [0.850816, 0.525464, 0],
        [0.538029, 0, 0.842926],
        [0.629228, 0.777221, 0],
        [0, 0, 0],
    ]
    np.testing.assert_allclose(matrix(vectorizer, documents), expected, atol=1e-6)
    vectorizer.save(spark, str(tmp_path))
    assert Vectorizer.load(spark, vectorizer.feature_set, str(tmp_path)) == vectorizer


def test_bigrams_and_unigrams_share_vocabulary_limit(documents):
    vectorizer = Vectorizer.fit(replace(BIGRAMS, n_terms=4), documents)
    assert vectorizer.terms == ["a", "a a", "a b", "b"]
    assert matrix(vectorizer, documents)[0].tolist() == [2, 1, 1, 1]
