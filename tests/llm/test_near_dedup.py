import random

import numpy as np
import pyarrow as pa
import pytest

from sprintloom.llm.components import connected_components
from sprintloom.llm.minhash import MinHash, tune_bands
from sprintloom.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from sprintloom.llm.queries import near_duplicates
from sprintloom.llm.shingles import build_shingle_sets
from sprintloom.sources.tables import create_literal_df
from tests.llm.corpora import (
    reference_duplicate_clusters,
    reference_connected_components,
    make_documents_df,
    replace_words,
    generate_text,
    make_shingles,
)
from tests.support import sort_rows, measuring, collect_sorted_rows

MINHASH = MinHash(shingle_words=3, min_percent=85)
LONG = generate_text(0, 100_000)
BASE = generate_text(1, 102)
# Input columns followed by the expected n_shingles and component_id.
CASES = [
    (1, None, 0, 1),
    (2, " \n", 0, 2),
    (3, "", 0, 3),
    (3, "", 0, 3),
    (4, "Two words", 1, 4),
    (5, "two\tWORDS ", 1, 4),
    (6, "É", 1, 6),
    (7, "é", 1, 7),
    (8, LONG, 99_998, 8),
    (None, replace_words(LONG, 5, 99_000), 99_998, 8),
    # Documents 11 and 12 share 85 and 84 of document 10's 100 shingles, respectively.
    (10, BASE, 100, 10),
    (11, " ".join(BASE.split()[:87]), 85, 10),
    (12, " ".join(BASE.split()[-86:]), 84, 12),
    (13, "a a a a a", 1, 13),
    (13, "a a a a a", 1, 13),
]


def test_handles_edge_cases_and_similarity_threshold_boundary(
    spark, without_broadcasts
):
    marked_df = mark_near_duplicates(
        make_documents_df(spark, (case[:2] for case in CASES)), MINHASH
    )
    expected = sort_rows(
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, _, n_shingles, component_id in CASES
    )
    assert (
        collect_sorted_rows(marked_df, "doc_id", "n_shingles", "component_id", "kept")
        == expected
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, (case[:2] for case in CASES)), MINHASH
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        make_documents_df(spark, {case[:2] for case in CASES if case[0] == case[-1]})
    )


def test_preserves_components_when_buckets_span_many_blocks(spark):
    rng = random.Random(3)
    texts = {
        n: replace_words(BASE, *rng.sample(range(5, 100, 6), 3)) for n in range(70)
    }
    expected = reference_duplicate_clusters(texts, 3, 85)
    assert 1 < len(set(expected.values())) < 60
    marked_df = mark_near_duplicates(
        make_documents_df(spark, texts.items()), MINHASH, block_texts=2
    )
    assert dict(collect_sorted_rows(marked_df, "doc_id", "component_id")) == expected


def test_large_duplicate_cluster_avoids_quadratic_shuffle(spark):
    docs_df = make_documents_df(spark, ((n, f"{BASE} copy{n}") for n in range(3_000)))
    with measuring(spark) as metrics:
        assert set(
            collect_sorted_rows(
                mark_near_duplicates(docs_df, MINHASH), "component_id", "component_size"
            )
        ) == {(0, 3_000)}
    assert metrics["rows_shuffled"] < 100 * 3_000


def test_handles_empty_input(spark):
    assert mark_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_reference(spark, small_dir, sample_rows):
    texts = {row["doc_id"]: row["text"] for row in sample_rows("documents")}
    component_ids = reference_duplicate_clusters(texts, 3, 85)
    expected = [
        (
            doc_id,
            len(make_shingles(texts[doc_id], 3)),
            component_id,
            doc_id == component_id,
        )
        for doc_id, component_id in sorted(component_ids.items())
    ]
    assert (
        collect_sorted_rows(
            near_duplicates(spark, small_dir),
            "doc_id",
            "n_shingles",
            "component_id",
            "kept",
        )
        == expected
    )


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(1).sample(range(-40, 40), 80)
    edges = [
        *zip(chain, chain[1:]),
        *((500, n) for n in range(100, 300)),
        (700, 701),
        (701, 700),
    ]
    edges_df = create_literal_df(
        spark, [*edges, (800, 800), (None, 801)], "left bigint, right bigint"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert collect_sorted_rows(connected_components(edges_df)) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.85, 1.0])
def test_tuned_bands_meet_target_recall(similarity):
    bands, rows_per_band = tune_bands(similarity, 1e-6, 256)
    assert (
        bands * rows_per_band <= 256
        and (1 - similarity**rows_per_band) ** bands <= 1e-6
    )


def test_signature_agreement_estimates_jaccard_similarity():
    word_lists = [generate_text(n, 102).split() for n in range(300)]
    texts = pa.array(
        " ".join(variant) for words in word_lists for variant in (words, words[:87])
    )
    signatures = MINHASH.signatures(*build_shingle_sets(texts, 3))
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.85, abs=0.01)
    assert agreement.std() == pytest.approx(
        np.sqrt(0.85 * 0.15 / signatures.shape[1]), rel=0.2
    )
