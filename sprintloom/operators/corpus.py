"""Build a labeled corpus from free-text requests, then tokenize and stem it. Text is never truncated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    when,
)

from sprintloom.functions.stemming import stem_text
from sprintloom.functions.text import (
    join_words,
    concat_with_labels,
    normalize,
    split_words,
)
from sprintloom.operators.joins import lookup_join

TEXT_FIELDS = ("featureexplanation", "businesspurpose", "altsolutions")

# Stop word lists up to this size are inlined as literals; larger ones are joined.
MAX_INLINE_STOP_WORDS = 5_000


def to_documents(requests: DataFrame) -> DataFrame:
    """Replace the text fields with a single `doc_text`, and `followup` with a `label` of 0, 1 or null.

    Requests whose text fields are all null are dropped. Other columns are preserved.
    """
    followup = col("followup")
    documents = requests.dropna(how="all", subset=list(TEXT_FIELDS)).withColumns(
        {
            "label": when(followup.isin(0, 1), followup),
            "doc_text": concat_with_labels({name: col(name) for name in TEXT_FIELDS}),
        }
    )
    return documents.drop("followup", *TEXT_FIELDS)


def filter_labeled(documents: DataFrame) -> DataFrame:
    """Keep documents with a non-null label."""
    return documents.filter(col("label").isNotNull())


def filter_unlabeled(documents: DataFrame) -> DataFrame:
    """Keep documents with a null label."""
    return documents.filter(col("label").isNull())


def class_name() -> Column:
    """Map a document's label to its class name."""
    label = col("label")
    return (
        when(label == 1, "followup")
        .when(label == 0, "non_followup")
        .otherwise("unlabeled")
    )


def count_classes(documents: DataFrame) -> DataFrame:
    """Return a single row with the follow-up, non-follow-up and total document counts."""
    return documents.agg(
        count_if(col("label") == 1).alias("n_followup"),
        count_if(col("label") == 0).alias("n_non_followup"),
        count("*").alias("n_documents"),
    )


def normalized_words() -> Column:
    """Tokenize a document's normalized text, keeping stop words."""
    return split_words(normalize(col("doc_text")))


def with_content_words(
    documents: DataFrame,
    stop_words: DataFrame,
    key: str = "bbid",
    max_inline: int = MAX_INLINE_STOP_WORDS,
) -> DataFrame:
    """Add `words`: the normalized tokens with stop words removed, preserving order and duplicates."""
    documents = documents.withColumn("words", normalized_words())
    stop_word_list = [row.word for row in stop_words.limit(max_inline + 1).collect()]
    if len(stop_word_list) <= max_inline:
        return documents.withColumn(
            "words", F.filter("words", lambda word: ~word.isin(stop_word_list))
        )

    doc_words = documents.select(key, explode(array_distinct("words")).alias("word"))
    doc_stop_words = (
        lookup_join(doc_words, stop_words, ["word"])
        .groupBy(key)
        .agg(collect_set("word").alias("_stops"))
    )
    content_words = F.filter(
        "words", lambda word: ~array_contains(coalesce("_stops", array()), word)
    )
    return (
        documents.join(doc_stop_words, key, "left")
        .withColumn("words", content_words)
        .drop("_stops")
    )


def with_preprocessed_text(
    documents: DataFrame, stop_words: DataFrame, key: str = "bbid"
) -> DataFrame:
    """Add `text_processed`: the stems of the content words, separated by single spaces."""
    tokenized = with_content_words(documents, stop_words, key)
    return tokenized.withColumn(
        "text_processed", stem_text(join_words(col("words")))
    ).drop("words")
