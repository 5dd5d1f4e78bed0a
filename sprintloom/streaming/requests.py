"""Streaming jobs that process feature requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sprintloom.jobs.classification import score_unreviewed
from sprintloom.learning.experiments import Classifier
from sprintloom.operators.corpus import to_documents, class_name, normalized_words
from sprintloom.operators.terms import count_occurrences
from sprintloom.sources.batch_table import BatchTable
from sprintloom.streaming.stream_job import StreamJob

_WORD_COUNTS_SCHEMA = "class_name string, word string, n_occurrences bigint"
_PREDICTIONS_SCHEMA = (
    "bbid bigint, submitted_at timestamp_ntz, probability double, prediction int"
)


class WordCountStream(StreamJob):
    """Maintains running word counts per class, excluding stop words.

    The counts are held in Spark's state store, and each micro-batch writes only the changed ones to
    `word_counts`. Counts never decrease, so a word's maximum stored count is its current count.
    """

    output_mode = "update"

    def __init__(self, stop_words: DataFrame, output: str) -> None:
        super().__init__(output)
        self.stop_words = stop_words
        self.word_counts = BatchTable(
            stop_words.sparkSession, output, "word_counts", _WORD_COUNTS_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        documents = to_documents(stream).withColumn("class_name", class_name())
        return count_occurrences(
            documents, normalized_words(), ["class_name"]
        ).withColumnRenamed("term", "word")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.word_counts.write(
            batch_id, batch.join(self.stop_words, "word", "left_anti")
        )

    def read(self) -> DataFrame:
        grouped = self.word_counts.read_all().groupBy("class_name", "word")
        return grouped.agg(F.max("n_occurrences").alias("n_occurrences"))


class ScoringStream(StreamJob):
    """Scores incoming unlabeled requests with a pretrained model and appends the results to `predictions`."""

    def __init__(self, model: Classifier, stop_words: DataFrame, output: str) -> None:
        super().__init__(output)
        self.model, self.stop_words = model, stop_words
        self.predictions = BatchTable(
            stop_words.sparkSession, output, "predictions", _PREDICTIONS_SCHEMA
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.predictions.write(
            batch_id, score_unreviewed(batch, self.stop_words, self.model)
        )

    def read(self) -> DataFrame:
        return self.predictions.read_all()
