import math

import numpy as np
import pytest

from sprintloom.llm.knn_join import VoronoiJoin
from sprintloom.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tests.llm.corpora import make_documents_df, run_duckdb_query
from tests.support import assert_same_rows, measuring, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"
SMALL_TILE_JOIN = VoronoiJoin(k=5, tile_queries=8, tile_numbers=400)


def clusters(rng):
    return np.repeat(
        np.vstack([np.eye(8), -np.eye(8)]) * 1_000, 100, axis=0
    ) + rng.integers(-9, 9, (1_600, 8))


VECTOR_DISTRIBUTIONS = {
    "clusters": clusters,
    "many ties and zero vectors": lambda rng: rng.integers(-1, 2, (300, 3)),
    "a third are copies": lambda rng: np.vstack(
        [np.full((150, 4), 50), rng.integers(-99, 99, (300, 4))]
    ),
    "very different lengths": lambda rng: rng.integers(-9, 9, (300, 4))
    * 10 ** rng.integers(0, 5, (300, 1)),
    "fewer rows than neighbours": lambda rng: np.arange(3)[:, None],
}


def reference_top_k(queries, candidates):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:5], 1)
        )


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_join_matches_brute_force_with_small_tiles(spark, shape):
    rng = np.random.default_rng(1)
    vectors = VECTOR_DISTRIBUTIONS[shape](rng).astype(float).tolist()
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    neighbors_df = SMALL_TILE_JOIN.top_k(
        make_documents_df(spark, rows[::7], SCHEMA),
        make_documents_df(spark, rows, SCHEMA),
    )
    assert collect_sorted_rows(neighbors_df) == sorted(reference_top_k(rows[::7], rows))


def test_clustered_vectors_are_shuffled_only_to_nearby_queries(spark):
    rows = list(enumerate(clusters(np.random.default_rng(2)).tolist()))
    neighbors_df = VoronoiJoin(tile_queries=2).top_k(
        make_documents_df(spark, rows[::50], SCHEMA),
        make_documents_df(spark, rows, SCHEMA),
    )
    with measuring(spark) as metrics:
        assert len(neighbors_df.collect()) == 5 * 32
    assert metrics["rows_shuffled"] < 3 * len(rows)


def test_handles_invalid_short_and_duplicate_vectors(spark):
    valid_rows = [(1, [1.0, 2.0])] * 7 + [
        (2, [3.0]),
        (3, []),
        (4, [-1.0, 0.0, 5.0]),
        (2, [3.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    df = make_documents_df(spark, valid_rows + invalid_rows, SCHEMA)
    assert collect_sorted_rows(SMALL_TILE_JOIN.top_k(df, df)) == sorted(
        reference_top_k(valid_rows, valid_rows)
    )


def test_returns_no_rows_for_empty_side_or_self_match(spark):
    single_row_df = make_documents_df(spark, [(1, [1.0])], SCHEMA)
    empty_df = make_documents_df(spark, [], SCHEMA)
    assert [
        SMALL_TILE_JOIN.top_k(*sides).count()
        for sides in [
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        ]
    ] == [0, 0, 0]


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        nearest_embeddings(spark, small_dir),
        run_duckdb_query(small_dir, "embeddings", NEAREST_EMBEDDINGS_SQL),
    )
