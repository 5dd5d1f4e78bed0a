"""Tests for toxicity scoring. The insulting sentences are synthetic test data."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from sprintloom.llm.queries import toxicity_scores
from sprintloom.llm.string_kernel import (
    KERNEL_DEGREE,
    MIN_KERNEL_VALUE,
    GAP_DECAY,
    MAX_SKIPPED_CHARS,
    LandmarkKernel,
)
from sprintloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    fit_toxicity_model,
    toxicity_score,
)
from tests.llm.corpora import make_documents_df
from tests.support import evaluate_column_function, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, toxic int"
NON_TOXIC_WORDS = "you are a what nice idea student this morning report we like the studio garden music and so".split()
INSULTS = ["idiot", "stupid", "moron"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            " ".join(rng.sample(NON_TOXIC_WORDS, 6) + [rng.choice(INSULTS)] * (n % 2)),
            n % 2,
        )
        for n in range(600)
    ]
    training_df = make_documents_df(
        spark,
        [
            *rows,
            rows[0],
            (None, "no id", 1),
            (-1, None, 1),
            (-2, "x", None),
            (-3, "y", 7),
        ],
        SCHEMA,
    )
    return fit_toxicity_model(training_df, training_df)


def reference_kernel(left, right):
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for i, j, k in itertools.combinations(range(len(padded)), 3):
            if k - i - 2 <= MAX_SKIPPED_CHARS:
                weights[padded[i] + padded[j] + padded[k]] += GAP_DECAY ** (k - i - 2)
        return {
            trigram: weight / np.linalg.norm(list(weights.values()))
            for trigram, weight in weights.items()
        }

    similarity = (
        sum(
            weight * extract_features(right).get(trigram, 0)
            for trigram, weight in extract_features(left).items()
        )
        ** KERNEL_DEGREE
    )
    return similarity if similarity >= MIN_KERNEL_VALUE else 0


def test_kernel_sums_over_all_gapped_subsequences():
    words = ["idiot", "idixot", "idiom", "banana", "ananas", "a", "", "дурак", "дуррак"]
    expected = [
        [reference_kernel(word, landmark) for landmark in words] for word in words
    ]
    np.testing.assert_allclose(LandmarkKernel(words).matrix(words), expected, atol=1e-6)


def test_detects_obfuscated_insults_at_any_position(spark, model):
    toxic = [
        "You IDIOT!",
        "you idixot",
        "so stuupid",
        "a m.o.r.o.n",
        "an i d i o t here",
        "st-upid",
    ]
    toxic.append("What a nice garden. " * 50_000 + "moron")
    non_toxic = [
        None,
        "",
        " ",
        "...",
        "what a nice idea",
        "the student in the studio",
        "ω" * 100_000,
        "morning " * 99,
    ]
    scores = evaluate_column_function(
        spark, lambda text: toxicity_score(text, model), toxic + non_toxic
    )
    assert [scores[text] >= TOXICITY_THRESHOLD for text in toxic + non_toxic] == [
        True
    ] * len(toxic) + [False] * len(non_toxic)
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )


def test_filter_preserves_non_toxic_rows(spark, model):
    non_toxic_rows = [(1, "nice music"), (1, "nice music"), (None, None)]
    assert collect_sorted_rows(
        drop_toxic(make_documents_df(spark, [*non_toxic_rows, (2, "you moron")]), model)
    ) == collect_sorted_rows(make_documents_df(spark, non_toxic_rows))
    assert drop_toxic(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "rows", [[], [(1, "you idiot", 1)], [(1, "nice", 0), (2, None, 1)]]
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, rows):
    untrained_model = fit_toxicity_model(
        make_documents_df(spark, rows, SCHEMA), make_documents_df(spark, rows, SCHEMA)
    )
    assert evaluate_column_function(
        spark, lambda text: toxicity_score(text, untrained_model), ["idiot", None]
    ) == {"idiot": 0, None: 0}


def test_scores_held_out_documents_without_label_leakage(
    spark, small_dir, sample_rows, tmp_path
):
    labels = {row["doc_id"]: row["toxic"] for row in sample_rows("labels")}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    flipped_labels = [
        (doc_id, None, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in labels.items()
    ]
    make_documents_df(spark, flipped_labels, SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")

    rows = toxicity_scores(spark, str(tmp_path)).collect()
    assert len(rows) == len(sample_rows("documents")) and all(
        row.predicted == (row.score >= 0.7) for row in rows
    )
    assert {row.doc_id for row in rows if row.held_out} & labels.keys() == held_out_ids
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in held_out_ids
    )
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.85
    )
