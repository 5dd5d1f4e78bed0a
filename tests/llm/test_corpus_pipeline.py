"""End-to-end tests for the corpus pipeline. The toxic text is synthetic."""

import corpus_pipeline
from sprintloom.session import checkpoint_to_parquet
from tests.llm.corpora import make_documents_df, replace_words, generate_text
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_removes_only_its_target_documents(spark, small_dir):
    base_text = generate_text(1, 200)
    passage = generate_text(2, 60)
    long_text = generate_text(3, 30_000)
    texts = [
        (1, f"{base_text}\n{passage}"),
        (1, f"{base_text}\n{passage}"),
        (2, "You idiot. You worthless moron."),
        (3, f"{base_text} {passage}"),
        (4, f"{replace_words(base_text, 100)}\n{passage}"),
        (5, f"{long_text} {passage} end"),
        (6, passage),
        (7, None),
        (8, ""),
        (None, "no id"),
    ]
    docs = make_documents_df(
        spark,
        ((doc_id, text, None, None, len(text or "")) for doc_id, text in texts),
        SCHEMA,
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        docs = checkpoint_to_parquet(run_stage(spark, docs, small_dir))
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
        assert docs.dtypes == input_dtypes
    assert ids_by_stage[:2] == [[1, 1, 3, 4, 5, 6, 7, 8, None], [1, 4, 5, 6, 7, None]]
    assert ids_by_stage[2:] == [[1, 5, 6, 7, None], [1, 5, 7, None]]
    assert collect_sorted_rows(docs.filter("doc_id = 5"), "text", "n_chars") == [
        (f"{long_text} end", len(long_text) + 4)
    ]
    packed = corpus_pipeline.pack_sequences(spark, docs, small_dir)
    assert collect_sorted_rows(packed.filter("start = 0"), "doc_id") == [
        (1,),
        (5,),
        (7,),
        (None,),
    ]


def test_every_stage_handles_empty_input(spark, tiny_dir):
    for _, run_stage in corpus_pipeline.STAGES:
        assert (
            run_stage(spark, make_documents_df(spark, [], SCHEMA), tiny_dir).count()
            == 0
        )


def test_run_writes_every_stage_and_packs_remaining_documents(
    spark, small_dir, tmp_path
):
    packed = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    stage_outputs = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    ids = [
        set(collect_sorted_rows(df, "doc_id"))
        for df in [spark.read.parquet(f"{small_dir}/documents.parquet"), *stage_outputs]
    ]
    assert (
        ids[0]
        > ids[1]
        > ids[2]
        > ids[3]
        >= ids[4]
        == ids[5]
        == set(collect_sorted_rows(packed, "doc_id"))
    )
