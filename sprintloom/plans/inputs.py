"""Input readers shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from sprintloom.operators.allocation import to_work_items
from sprintloom.operators.corpus import (
    to_documents,
    with_content_words,
    with_preprocessed_text,
)
from sprintloom.operators.snapshots import filter_valid_snapshots
from sprintloom.session import repartition_if_small
from sprintloom.sources.tables import read_stop_words, read_table


def read_valid_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshots that have start and end dates and finite, positive hours."""
    return filter_valid_snapshots(read_table(spark, data_dir, "block_snapshots"))


def read_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the union of features and tasks, with `dataset` identifying the source of each row."""
    features = to_work_items(read_table(spark, data_dir, "app_features"), "features")
    return features.unionByName(
        to_work_items(read_table(spark, data_dir, "dev_tasks"), "tasks")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request corpus with columns `bbid`, `label` and `doc_text`."""
    return to_documents(read_table(spark, data_dir, "feature_requests")).select(
        "bbid", "label", "doc_text"
    )


def read_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with each document's unstemmed content words in `words`."""
    documents = repartition_if_small(read_documents(spark, data_dir))
    return with_content_words(documents, read_stop_words(spark, data_dir)).drop(
        "doc_text"
    )


def read_prepared_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus preprocessed for modelling, with columns `bbid`, `label` and `text_processed`."""
    documents = repartition_if_small(read_documents(spark, data_dir))
    return with_preprocessed_text(documents, read_stop_words(spark, data_dir)).drop(
        "doc_text"
    )
