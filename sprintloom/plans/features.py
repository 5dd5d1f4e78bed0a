"""Feature engineering queries: vocabularies, vectorisation, the train/test split and class balancing."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, split, sqrt

from sprintloom.learning.balancing import N_NEIGHBORS, balance, find_minority
from sprintloom.learning.neighbors import nearest_neighbors
from sprintloom.learning.sampling import DEFAULT_SEED, with_holdout
from sprintloom.learning.vectors import (
    BIGRAMS,
    COUNTS,
    TFIDF,
    FeatureSet,
    Vectorizer,
    build_vocabularies,
    term_index,
)
from sprintloom.operators.corpus import filter_labeled, filter_unlabeled
from sprintloom.operators.terms import count_occurrences, top_k_terms
from sprintloom.plans.inputs import read_documents, read_prepared_documents
from sprintloom.session import checkpoint, resolve_output_dir
from sprintloom.sources.tables import create_literal_df

_EXPERIMENTS = (COUNTS, TFIDF)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabularies for the count and TF-IDF experiments from the most frequent terms."""
    return build_vocabularies(read_prepared_documents(spark, data_dir), _EXPERIMENTS)


def bigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the larger vocabulary, ranking unigrams and bigrams together by frequency."""
    counts = count_occurrences(
        BIGRAMS.with_terms(read_prepared_documents(spark, data_dir)), col("terms")
    )
    n_tokens = size(split("term", " ")).alias("n_tokens")
    return top_k_terms(counts, BIGRAMS.n_terms).select(
        "term", term_index(), n_tokens, "n_occurrences"
    )


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's vocabulary term counts in long format."""
    documents = checkpoint(read_prepared_documents(spark, data_dir))
    term_weights = Vectorizer.fit(COUNTS, documents).transform_to_rows(documents)
    return term_weights.select(
        "bbid", "term_index", "term", col("weight").cast("bigint").alias("term_count")
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's L2-normalised TF-IDF weights for the vocabulary terms in long format."""
    documents = checkpoint(read_prepared_documents(spark, data_dir))
    return (
        Vectorizer.fit(TFIDF, documents)
        .transform_to_rows(documents)
        .select("bbid", "term_index", "term", "weight")
    )


def tfidf_for_unlabeled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a TF-IDF vectoriser on the labelled documents, then reload it to transform the unlabelled ones."""
    documents = read_prepared_documents(spark, data_dir)
    output = resolve_output_dir(spark, output)
    Vectorizer.fit(TFIDF, filter_labeled(documents)).save(spark, output)
    term_weights = Vectorizer.load(spark, TFIDF, output).transform_to_rows(
        filter_unlabeled(documents)
    )
    return term_weights.select("bbid", "term_index", "term", "idf", "weight")


def feature_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the shape and non-zero count of both feature matrices, using their vocabularies to avoid building them."""
    n_rows, n_labeled = (
        read_documents(spark, data_dir).agg(count("*"), count("label")).first()
    )
    row_counts = [(feature_set.name, n_rows, n_labeled) for feature_set in _EXPERIMENTS]
    row_stats = create_literal_df(
        spark, row_counts, "experiment string, n_rows bigint, n_labeled bigint"
    )
    vocabularies = fit_vocabulary(spark, data_dir).groupBy("experiment")
    column_stats = vocabularies.agg(
        count("*").cast("int").alias("n_columns"),
        F.sum("n_documents").alias("n_nonzero"),
    )
    return row_stats.join(column_stats, "experiment", "left").fillna(0)


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign the labelled documents to a reproducible random 80/20 train/test split."""
    return with_holdout(
        checkpoint(
            filter_labeled(read_documents(spark, data_dir)).select("bbid", "label")
        ),
        "bbid",
        seed,
    )


def minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority-class document's five nearest same-class neighbours by exact search over count vectors."""
    neighbors = _find_minority_neighbors(spark, data_dir, COUNTS, exact=True)
    return neighbors.withColumn(
        "squared_distance", col("squared_distance").cast("bigint")
    )


def approx_minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest minority-class neighbours, searching only nearby regions of the TF-IDF space."""
    neighbors = _find_minority_neighbors(spark, data_dir, TFIDF, exact=False)
    return neighbors.withColumn("distance", sqrt("squared_distance")).drop(
        "squared_distance"
    )


def balance_classes(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Balance the classes with SMOTE, interpolating count vectors between minority documents and their neighbours."""
    documents = checkpoint(read_prepared_documents(spark, data_dir))
    vectors = (
        Vectorizer.fit(COUNTS, documents)
        .transform(filter_labeled(documents))
        .drop("text_processed")
    )
    balanced = balance(checkpoint(vectors), "bbid", seed).withColumnRenamed(
        "neighbor", "neighbor_bbid"
    )
    return balanced.withColumn("features", vector_to_array(col("features")))


def _find_minority_neighbors(
    spark: SparkSession, data_dir: str, feature_set: FeatureSet, exact: bool
) -> DataFrame:
    documents = checkpoint(read_prepared_documents(spark, data_dir))
    minority_documents = documents.filter(
        col("label") == find_minority(documents).label
    )
    vectors = Vectorizer.fit(feature_set, documents).transform(minority_documents)
    return nearest_neighbors(vectors, "bbid", N_NEIGHBORS, exact).withColumnRenamed(
        "neighbor", "neighbor_bbid"
    )
