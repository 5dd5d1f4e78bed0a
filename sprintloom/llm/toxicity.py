"""Toxicity scoring with a subsequence string-kernel SVM and Nystrom landmarks.

The model is fitted on a bounded sample (see `kernel_svm`). A sentence's score is a sum over its
words, so each task evaluates the kernel once per distinct word and scoring needs no shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.pandas.types import from_arrow_schema

from sprintloom.functions.names import named
from sprintloom.llm.batches import BatchCache, release_memory, iter_text_chunks
from sprintloom.llm.frames import make_batch_udf, map_batches, text_or_empty
from sprintloom.llm.kernel_svm import FittedSvm, fit_svm
from sprintloom.llm.sampling import balanced_sample
from sprintloom.llm.sentences import split_sentences
from sprintloom.llm.string_kernel import LandmarkKernel

TOXICITY_THRESHOLD = 0.7

_FLOAT_LIST_TYPE = pa.list_(pa.float64())
_MODEL_SCHEMA = pa.schema(
    {
        "words": pa.list_(pa.string()),
        "weights": _FLOAT_LIST_TYPE,
        "bias": pa.float64(),
        "calibration": _FLOAT_LIST_TYPE,
    }
)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_training_rows: int = 4000,
    n_landmarks: int = 384,
    cost: float = 10.0,
    seed: int = 0,
) -> FittedSvm:
    """Fit a toxicity classifier on sentences or documents, labeled by id as 1 (toxic) or 0 in `labels`.

    Samples at most `max_training_rows` texts, balancing the classes where possible. Null labels,
    other label values and labels with no matching text are ignored. An id with conflicting labels
    is treated as toxic, and an id with several texts uses the last in sort order. If either class
    is missing, the returned model scores every text as 0.
    """
    texts = docs.select(
        named(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    raw_labels = labels.select(
        named(id_column).alias("id"), named(label_column).try_cast("int").alias("label")
    )
    valid_labels = (
        raw_labels.where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = balanced_sample(
        valid_labels.join(texts.select("id").distinct(), "id"), max_training_rows, seed
    )
    training_df = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if record_batches := list(batches):
            sample = pa.Table.from_batches(record_batches).sort_by("id")
            sentences = split_sentences(sample["text"].combine_chunks())
            release_memory()
            model = fit_svm(
                sentences, sample["label"].to_numpy() == 1, n_landmarks, cost, seed
            )
            fields = [
                model.kernel.landmarks,
                model.weights.tolist(),
                model.bias,
                model.calibration.tolist(),
            ]
            yield pa.record_batch([[field] for field in fields], schema=_MODEL_SCHEMA)

    # Fit the bounded sample in a single task so that only the small model is collected to the driver.
    model_rows = map_batches(
        training_df.repartition(1), fit_partition, from_arrow_schema(_MODEL_SCHEMA)
    ).collect()
    if not model_rows:
        return FittedSvm.harmless()
    landmarks, weights, bias, calibration = model_rows[0]
    return FittedSvm(
        LandmarkKernel(landmarks), np.array(weights), bias, np.array(calibration)
    )


def toxicity_score(text: Column, model: FittedSvm) -> Column:
    """Return each text's toxicity probability (0 to 1), based on its two highest-scoring sentences.

    All sentences are scored, regardless of text length. Null and empty texts get the score of a
    non-toxic sentence, and identical texts get identical scores.
    """

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_word_scores = BatchCache(model.word_scores)
        for texts in iter_text_chunks(batches):
            sentences = split_sentences(texts)
            yield pa.array(
                model.text_scores(
                    sentences, np.array(cached_word_scores(sentences.words))
                )
            )

    return make_batch_udf(score_batches, "double")(text.cast("string"))


def drop_toxic(
    docs: DataFrame,
    model: FittedSvm,
    text_column: str = "text",
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep rows scoring below `threshold`, preserving duplicates and all columns. Empty input gives empty output."""
    return docs.where(toxicity_score(named(text_column), model) < threshold)
