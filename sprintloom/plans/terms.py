"""Term frequency queries over the request corpus, overall and per class."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from sprintloom.functions.tokens import token_pairs, tokenize
from sprintloom.operators.corpus import class_name
from sprintloom.operators.terms import (
    count_occurrences,
    count_terms,
    approx_top_k_terms,
    top_k_terms,
    sketch_distinct_terms,
)
from sprintloom.operators.word_clouds import phrase_weights, word_weights
from sprintloom.plans.inputs import (
    read_content_words,
    read_documents,
    read_prepared_documents,
)
from sprintloom.session import repartition_if_small
from sprintloom.sources.tables import read_stop_words


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total count and document frequency of each token in the preprocessed corpus."""
    return count_terms(
        read_prepared_documents(spark, data_dir), tokenize(col("text_processed"))
    )


def top_terms(spark: SparkSession, data_dir: str, n_terms: int = 20) -> DataFrame:
    """Rank the most frequent tokens in the preprocessed corpus."""
    counts = count_occurrences(
        read_prepared_documents(spark, data_dir), tokenize(col("text_processed"))
    )
    return top_k_terms(counts, n_terms).select("term_rank", "term", "n_occurrences")


def class_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud weights for each class's most frequent raw words, relative to its top word."""
    return word_weights(
        repartition_if_small(read_documents(spark, data_dir)),
        read_stop_words(spark, data_dir),
    )


def class_phrase_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud weights per class with merged plurals, most common spellings and bigram collocations."""
    return phrase_weights(
        repartition_if_small(read_documents(spark, data_dir)),
        read_stop_words(spark, data_dir),
    )


def approx_top_words(
    spark: SparkSession, data_dir: str, n_words: int = 200
) -> DataFrame:
    """Estimate the most frequent content words with sketches, for vocabularies too large to count exactly."""
    top_words = approx_top_k_terms(
        read_content_words(spark, data_dir), col("words"), n_words
    )
    return top_words.select("term_rank", "term", "n_occurrences").toDF(
        "word_rank", "word", "estimated_count"
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct unigram and bigram counts per class with HyperLogLog, to size a vocabulary before fitting."""
    words = col("words")
    ngrams = explode(create_map(lit(1), words, lit(2), token_pairs(words))).alias(
        "n_tokens", "terms"
    )
    documents = read_content_words(spark, data_dir).select(
        class_name().alias("class_name"), ngrams
    )
    sketches = sketch_distinct_terms(
        documents, col("terms"), ["class_name", "n_tokens"]
    )
    # Merge the per-class sketches into the 'all' class to avoid a second pass over the text.
    sketches = sketches.withColumn(
        "class_name", explode(array("class_name", lit("all")))
    )
    return sketches.groupBy("class_name", "n_tokens").agg(
        F.sum("n_occurrences").alias("n_occurrences"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("estimated_terms"),
    )
