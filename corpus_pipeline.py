"""Build packed training sequences from raw documents: toxicity filtering, three deduplication stages, and packing.

Each stage takes the session, the output of the previous stage, and the directory of the input tables.
All stages but the last preserve their input columns, whatever their names. Empty input produces
empty output at every stage. Each result is materialized before the next stage reads it, so losing
an executor only recomputes tasks of the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from sprintloom.llm.exact_dedup import drop_exact_duplicates
from sprintloom.llm.frames import unpack_row, pack_row
from sprintloom.llm.near_dedup import drop_near_duplicates
from sprintloom.llm.packing import pack_best_fit, compute_num_shards
from sprintloom.llm.passage_dedup import remove_repeated_passages
from sprintloom.llm.queries import (
    SEQUENCE_LENGTH,
    read_corpus_table,
    fit_corpus_toxicity_model,
    build_training_chunks,
)
from sprintloom.llm.toxicity import drop_toxic
from sprintloom.session import build_session, resolve_output_dir
from sprintloom.sources.storage import write_table


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the stored labels.

    Null and empty texts and duplicate non-toxic rows are kept.
    """
    return drop_toxic(docs, fit_corpus_toxicity_model(spark, sf_dir))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Null text is treated as empty.
    """
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (80% overlap of five-word shingles).

    Texts without words never match.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update `n_chars`.

    A document is dropped only if all of its text is removed.
    """
    cleaned = remove_repeated_passages(
        docs.select("doc_id", "text", pack_row(docs)), carry=["row"]
    )
    is_modified = col("n_chars_removed") > 0
    updated_row = col("row").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("clean_text").cast(docs.schema["n_chars"].dataType)
        )
    filtered = cleaned.filter(~is_modified | (col("clean_text") != ""))
    return unpack_row(
        filtered.select(
            when(is_modified, updated_row).otherwise(col("row")).alias("row")
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token `ids` and its position in a packed sequence.

    A null or empty text produces one token.
    """
    return pack_best_fit(
        build_training_chunks(docs), SEQUENCE_LENGTH, compute_num_shards(docs)
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the stored documents, write each result to `<output>/<stage>`, and return the last."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output = resolve_output_dir(spark, output)
    for stage_name, stage_fn in STAGES:
        docs = write_table(stage_fn(spark, docs, sf_dir), output, stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input", required=True, help="the folder with the tables documents and labels"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder under which each stage's result is stored",
    )
    options = parser.parse_args()
    run(build_session(), options.input, options.output)
