"""Queries for each preprocessing stage of the request corpus, from raw text to tokens."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from sprintloom.functions import tokens
from sprintloom.functions.text import normalize, split_at_spaces
from sprintloom.operators.corpus import count_classes, with_preprocessed_text
from sprintloom.operators.ranking import get_row_at, top_k_rows
from sprintloom.operators.reshape import columns_to_rows
from sprintloom.plans.inputs import (
    read_content_words,
    read_documents,
    read_prepared_documents,
)
from sprintloom.session import repartition_if_small
from sprintloom.sources.tables import read_stop_words


def labeled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled document per request from its three free-text fields."""
    return read_documents(spark, data_dir)


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count follow-up, non-follow-up and total documents to show the class imbalance."""
    return count_classes(read_documents(spark, data_dir))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each document to lower-case ASCII words, apostrophes and dollar signs."""
    documents = repartition_if_small(read_documents(spark, data_dir))
    return documents.select("bbid", normalize(col("doc_text")).alias("normalized_text"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each normalised document into words and remove stop words."""
    return read_content_words(spark, data_dir).select(
        "bbid", "words", size("words").alias("n_words")
    )


def prepare_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess each document for modelling: normalise, remove stop words and stem."""
    return read_prepared_documents(spark, data_dir)


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise the preprocessed text, splitting off dollar signs, single quotes and contraction suffixes."""
    tokens_col = tokens.tokenize(col("text_processed"))
    return read_prepared_documents(spark, data_dir).select(
        "bbid", tokens_col.alias("tokens")
    )


def tokenize_with_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise the preprocessed text, also splitting units from numbers and special cases like 'cannot' and 'dont'."""
    tokens_col = tokens.tokenize_with_exceptions(col("text_processed"))
    return read_prepared_documents(spark, data_dir).select(
        "bbid", tokens_col.alias("tokens")
    )


def corpus_first_rows(
    spark: SparkSession, data_dir: str, n_rows: int = 10
) -> DataFrame:
    """Preview the first `n_rows` documents, ordered by bbid, with their raw and preprocessed text."""
    preview = top_k_rows(
        read_documents(spark, data_dir), ["bbid"], n_rows, "row_index", first_rank=0
    )
    preprocessed = with_preprocessed_text(preview, read_stop_words(spark, data_dir))
    return preprocessed.select(
        "row_index", "bbid", "label", "doc_text", "text_processed"
    )


def corpus_row_at(spark: SparkSession, data_dir: str, position: int = 5) -> DataFrame:
    """Return the space-split and rule-based tokens of the document at `position`, as a spot check."""
    document = get_row_at(read_documents(spark, data_dir), ["bbid"], position)
    preprocessed = with_preprocessed_text(document, read_stop_words(spark, data_dir))
    text = col("text_processed")
    token_cols = {"split": split_at_spaces(text), "rules": tokens.tokenize(text)}
    unpivoted = columns_to_rows(
        preprocessed.withColumns(token_cols),
        ["bbid"],
        list(token_cols),
        "method",
        "tokens",
    )
    exploded = unpivoted.select("*", posexplode("tokens").alias("token_index", "token"))
    return exploded.select("method", "token_index", "bbid", "token")
