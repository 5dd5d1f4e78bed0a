"""Convert preprocessed documents to sparse feature vectors over a small, fixed vocabulary."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    get,
    inline,
    lit,
    log,
    row_number,
    struct,
)

from sprintloom.functions.text import split_at_spaces
from sprintloom.functions.tokens import tokenize, append_bigrams
from sprintloom.functions.vectors import vector_entries
from sprintloom.operators.ranking import top_k_rows_per_group
from sprintloom.operators.terms import frequency_sort_order, count_terms, top_k_terms
from sprintloom.sources.storage import write_table
from sprintloom.sources.tables import create_literal_df

_VOCABULARY_SCHEMA = "term string, idf double"


@dataclass(frozen=True)
class FeatureSet:
    """Feature extraction settings: tokenization, vocabulary size and term weighting."""

    name: str
    split: Callable[[Column], Column]
    n_terms: int
    token_pairs: bool = False
    idf_weighted: bool = False

    def with_terms(self, documents: DataFrame) -> DataFrame:
        """Add a `terms` array column by tokenizing `text_processed`."""
        documents = documents.withColumn("terms", self.split(col("text_processed")))
        return (
            documents.withColumn("terms", append_bigrams(col("terms")))
            if self.token_pairs
            else documents
        )


COUNTS = FeatureSet("counts", tokenize, 30)
TFIDF = FeatureSet("tfidf", split_at_spaces, 30, idf_weighted=True)
BIGRAMS = FeatureSet("bigrams", tokenize, 2_000, token_pairs=True)


def term_index(*partition_by: str) -> Column:
    """Return each vocabulary term's zero-based index in code point order."""
    return (
        row_number().over(Window.partitionBy(*partition_by).orderBy("term")) - 1
    ).alias("term_index")


def build_vocabularies(
    documents: DataFrame, feature_sets: Sequence[FeatureSet]
) -> DataFrame:
    """Return the most frequent terms and their counts per feature set (`experiment`), scanning the texts once."""
    term_structs = []
    for feature_set in feature_sets:
        documents = feature_set.with_terms(documents).withColumnRenamed(
            "terms", feature_set.name
        )
        name = lit(feature_set.name).alias("experiment")
        size = lit(feature_set.n_terms).alias("size")
        term_structs.append(struct(name, size, col(feature_set.name).alias("terms")))
    counts = count_terms(
        documents.select(inline(array(*term_structs))),
        col("terms"),
        ["experiment", "size"],
    )
    max_terms = max(feature_set.n_terms for feature_set in feature_sets)
    top_terms = top_k_rows_per_group(
        counts, ["experiment"], frequency_sort_order(), max_terms, "rank"
    ).filter("rank <= size")
    return top_terms.select(
        "experiment", "term", term_index("experiment"), "n_occurrences", "n_documents"
    )


@dataclass(frozen=True)
class Vectorizer:
    """A feature set fitted to a corpus, with its terms in index order and their inverse document frequencies."""

    feature_set: FeatureSet
    terms: list[str]
    idf: list[float]

    @classmethod
    def fit(cls, feature_set: FeatureSet, documents: DataFrame) -> "Vectorizer":
        """Fit the vocabulary. A term that occurs in d of N documents has idf = ln((1 + N) / (1 + d)) + 1."""
        counts = count_terms(feature_set.with_terms(documents), col("terms"))
        idf = log((1 + documents.count()) / (1 + col("n_documents"))) + 1
        return cls._from_table(
            feature_set, top_k_terms(counts, feature_set.n_terms).withColumn("idf", idf)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, feature_set: FeatureSet, directory: str
    ) -> "Vectorizer":
        """Load a vectorizer that `save` wrote for the same feature set."""
        vocabulary = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
            posixpath.join(directory, "vocabulary")
        )
        return cls._from_table(feature_set, vocabulary)

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the vocabulary as a table under `directory`."""
        vocabulary = create_literal_df(
            spark, list(zip(self.terms, self.idf)), _VOCABULARY_SCHEMA
        )
        write_table(vocabulary.coalesce(1), directory, "vocabulary")

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add a `features` column of term counts, or of L2-normalized TF-IDF weights if `idf_weighted` is set."""
        # MLlib requires a non-empty vocabulary. The empty string is a safe placeholder, as it is never a term.
        count_model = CountVectorizerModel.from_vocabulary(
            self.terms or [""], "terms", "_counts"
        )
        counts = count_model.transform(self.feature_set.with_terms(documents))
        if not self.feature_set.idf_weighted:
            return counts.select(*documents.columns, col("_counts").alias("features"))
        idf_scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.idf or [1]),
            inputCol="_counts",
            outputCol="_weights",
        )
        normalizer = Normalizer(inputCol="_weights", outputCol="features")
        return normalizer.transform(idf_scaler.transform(counts)).select(
            *documents.columns, "features"
        )

    def transform_to_rows(self, documents: DataFrame) -> DataFrame:
        """Explode the vectors to one row per document and term, with `term_index`, `term`, `idf` and `weight`."""
        entries = inline(arrays_zip(*vector_entries(col("features")))).alias(
            "term_index", "weight"
        )
        exploded = self.transform(documents).select(*documents.columns, entries)
        terms = lit(self.terms).cast("array<string>")
        idf = lit(self.idf).cast("array<double>")
        return exploded.withColumns(
            {"term": get(terms, "term_index"), "idf": get(idf, "term_index")}
        )

    @classmethod
    def _from_table(
        cls, feature_set: FeatureSet, vocabulary: DataFrame
    ) -> "Vectorizer":
        rows = sorted(vocabulary.select("term", "idf").collect())
        return cls(feature_set, [row.term for row in rows], [row.idf for row in rows])
