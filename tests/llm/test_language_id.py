import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from sprintloom.llm.language_id import (
    FtrlOptimizer,
    fit_language_model,
    fit_temperature,
    identify_languages,
)
from sprintloom.llm.queries import document_languages
from sprintloom.llm.sampling import balanced_sample
from tests.llm.corpora import make_documents_df
from tests.support import sort_rows, collect_sorted_rows

SCHEMA = "lang string, text string"
EXAMPLES = [
    ("en", "the weather is nice and the children play"),
    ("en", "they thought that this was the right thing"),
    ("ru", "сегодня хорошая погода и дети играют"),
    ("ja", "今日は天気がよくて子供たちが遊んでいる"),
    (None, "the label of this row is missing"),
    ("xx", None),
    ("xx", "12 34"),
]


def test_handles_edge_cases_and_long_text_with_foreign_prefix(spark):
    model = fit_language_model(make_documents_df(spark, EXAMPLES, SCHEMA))
    mostly_russian = (
        "the weather " * 200 + "сегодня хорошая погода и дети играют " * 20_000
    )
    cases = [
        ("und", None),
        ("und", ""),
        ("und", "12 + 3 😀"),
        ("ja", "天気"),
        ("ru", mostly_russian),
    ]
    cases += [("en", "THE THING")] * 2
    rows = collect_sorted_rows(
        identify_languages(make_documents_df(spark, cases, SCHEMA), model),
        "lang_pred",
        "text",
        "score",
    )
    assert model.languages == ["en", "ja", "ru"] and [
        row[:2] for row in rows
    ] == sort_rows(cases)
    assert all(
        score == 0 if language == "und" else 1 / 3 < score <= 1
        for language, _, score in rows
    )


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_documents_df(spark, [], SCHEMA))
    predictions_df = identify_languages(
        make_documents_df(spark, EXAMPLES, SCHEMA), model
    )
    assert set(collect_sorted_rows(predictions_df, "lang_pred", "score")) == {
        ("und", 0)
    }
    assert identify_languages(make_documents_df(spark, [], SCHEMA), model).count() == 0


def test_l1_penalty_zeroes_uninformative_feature_weights():
    labels = np.arange(400) % 2
    vectors = [
        (np.array([label, 2 + n // 2]), np.ones(2, np.float32))
        for n, label in enumerate(labels)
    ]
    weights = FtrlOptimizer(l1=1.5).fit(vectors, labels, (202, 2))
    assert weights[0, 0] > 0 > weights[1, 0] and not weights[2:].any()


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(5 * logits, labels) == pytest.approx(5, rel=0.1)


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    df = spark.range(10_000).selectExpr("id", "if(id < 50, 'rare', 'common') AS label")
    sample = collect_sorted_rows(balanced_sample(df, 400, seed=0), "label", "id")
    assert (
        340 < len(sample) <= 400 and sum(label == "rare" for label, _ in sample) == 50
    )
    assert (
        collect_sorted_rows(
            balanced_sample(df.repartition(3), 400, seed=0), "label", "id"
        )
        == sample
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, sample_rows, tmp_path
):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    corrupted_lang = when(col("doc_id").isin(held_out_ids), "spoiled").otherwise(
        col("lang")
    )
    docs_df.withColumn("lang", corrupted_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    rows = document_languages(spark, str(tmp_path)).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert len(rows) == len(true_labels) and sorted(
        row.doc_id for row in held_out_rows
    ) == sorted(held_out_ids)
    accuracy = np.mean(
        [row.lang_pred == true_labels[row.doc_id] for row in held_out_rows]
    )
    assert accuracy > 0.97 and np.mean(
        [row.score for row in held_out_rows]
    ) == pytest.approx(accuracy, abs=0.04)
