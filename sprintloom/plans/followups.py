"""Queries that join requests to the effort booked on their blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from sprintloom.functions.numbers import sum_or_zero
from sprintloom.jobs.classification import score_unreviewed, train_model
from sprintloom.learning.forest import DEFAULT_FOREST, ForestSettings
from sprintloom.operators.corpus import filter_labeled, with_content_words
from sprintloom.operators.ranking import top_k_rows_per_group
from sprintloom.operators.terms import frequency_sort_order, count_occurrences
from sprintloom.plans.inputs import read_documents, read_valid_snapshots
from sprintloom.session import repartition_if_small
from sprintloom.sources.tables import read_stop_words, read_table


def followup_effort_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count, rate and hours of labelled blocks that need a follow-up, per category."""
    blocks = _sum_hours_by_block(spark, data_dir, "bb_ref_category").join(
        filter_labeled(read_documents(spark, data_dir)), "bbid"
    )
    needs_followup = col("label") == 1
    return blocks.groupBy("bb_ref_category").agg(
        count("*").alias("n_blocks"),
        count_if(needs_followup).alias("n_followup"),
        avg("label").alias("followup_rate"),
        F.sum("hours").alias("total_hours"),
        sum_or_zero(when(needs_followup, col("hours"))).alias("followup_hours"),
    )


def predicted_followup_hours(
    spark: SparkSession, data_dir: str, forest: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Sum hours per engagement by follow-up label, and weight unreviewed hours by their predicted probability."""
    requests = read_table(spark, data_dir, "feature_requests")
    stop_words = read_stop_words(spark, data_dir)
    predictions = score_unreviewed(
        requests, stop_words, train_model(requests, stop_words, forest)
    )
    labels = filter_labeled(read_documents(spark, data_dir)).select("bbid", "label")
    labels_and_scores = labels.unionByName(
        predictions.select("bbid", "probability"), allowMissingColumns=True
    )

    label, hours = col("label"), col("hours")
    by_engagement = (
        _sum_hours_by_block(spark, data_dir, "engagement_id")
        .join(labels_and_scores, "bbid")
        .groupBy("engagement_id")
    )
    return by_engagement.agg(
        sum_or_zero(when(label == 1, hours)).alias("confirmed_hours"),
        sum_or_zero(when(label == 0, hours)).alias("cleared_hours"),
        sum_or_zero(when(label.isNull(), hours)).alias("unreviewed_hours"),
        sum_or_zero(hours * col("probability")).alias("predicted_hours"),
    )


def category_top_words(
    spark: SparkSession, data_dir: str, n_words: int = 20
) -> DataFrame:
    """Rank the most frequent content words in the requests of each block category."""
    categories = (
        read_table(spark, data_dir, "block_snapshots")
        .select("bbid", "bb_ref_category")
        .dropna()
        .distinct()
    )
    documents = read_documents(spark, data_dir)
    categorized = repartition_if_small(
        documents.join(categories, "bbid"), sized_like=documents
    )
    tokenized = with_content_words(categorized, read_stop_words(spark, data_dir))
    counts = count_occurrences(tokenized, col("words"), ["bb_ref_category"])
    top_words = top_k_rows_per_group(
        counts, ["bb_ref_category"], frequency_sort_order(), n_words, "word_rank"
    )
    return top_words.select(
        "bb_ref_category", "word_rank", col("term").alias("word"), "n_occurrences"
    )


def _sum_hours_by_block(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    """Sum `hours` per block and non-null `group`. Pre-aggregating avoids skew from blocks with many rows in joins."""
    snapshots = read_valid_snapshots(spark, data_dir).filter(col(group).isNotNull())
    return snapshots.groupBy("bbid", group).agg(F.sum("person_hours").alias("hours"))
