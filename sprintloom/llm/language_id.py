"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample
using follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al., "Ad Click Prediction:
a View from the Trenches", 2013). A fifth of the sample is held out for temperature scaling.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from sprintloom.functions.names import named
from sprintloom.llm.batches import to_code_points, run_start_mask, iter_text_chunks
from sprintloom.llm.frames import make_batch_udf, text_or_empty, unpack_row, pack_row
from sprintloom.llm.sampling import balanced_sample

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_HASH_BITS = 18
_NUM_HASH_BUCKETS = 2**_HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# ASCII digits, punctuation and whitespace carry little language signal, so they are normalised to spaces.
_NON_ALPHA_TO_SPACE = bytes(
    code if code >= 0x80 or chr(code).isalpha() else 0x20 for code in range(256)
)

_SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FtrlOptimizer:
    """Per-coordinate FTRL optimizer with a configurable learning rate, L1 and L2 penalties and epoch count."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.1
    epochs: int = 2

    def fit(
        self, vectors: list[_SparseVector], labels: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Fit softmax weights of `shape` (features, classes) to sparse `(indices, values)` examples."""
        linear_terms = np.zeros(shape, np.float32)
        grad_squares = np.zeros(shape, np.float32)
        for _ in range(self.epochs):
            for (indices, values), label in zip(vectors, labels):
                active_linear = linear_terms.take(indices, axis=0)
                active_squares = grad_squares.take(indices, axis=0)
                weights = self._weights(active_linear, active_squares)
                errors = _softmax(values @ weights)
                errors[label] -= 1
                gradient = np.outer(values, errors)
                updated_squares = active_squares + gradient**2
                linear_terms[indices] = (
                    active_linear
                    + gradient
                    - (np.sqrt(updated_squares) - np.sqrt(active_squares))
                    / self.alpha
                    * weights
                )
                grad_squares[indices] = updated_squares
        return self._weights(linear_terms, grad_squares)

    def _weights(
        self, linear_terms: np.ndarray, grad_squares: np.ndarray
    ) -> np.ndarray:
        return (np.clip(linear_terms, -self.l1, self.l1) - linear_terms) / (
            (self.beta + np.sqrt(grad_squares)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. `weights` has one row per hash bucket with nonzero weights, plus a final zero row for the rest."""

    languages: list[str]
    idf: np.ndarray
    weight_rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, vector: _SparseVector) -> np.ndarray:
        """Return the temperature-scaled logit for each language."""
        buckets, values = vector
        return (
            values
            @ self.weights.take(self.weight_rows[buckets], axis=0)
            / self.temperature
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties alphabetically."""
        if not text or not self.languages:
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(_compute_tf_idf(text, self.idf)))
        return self.languages[probabilities.argmax()], float(probabilities.max())


def fit_language_model(
    docs_df: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    max_training_rows: int = 8000,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the rows that have a language label and at least one letter in their text.

    The weights and temperature are fitted on at most `max_training_rows` distinct rows, balanced
    across languages. If no rows qualify, the model predicts `und` for every text.
    """
    input_df = docs_df.select(
        text_or_empty(text_column).alias("text"),
        named(language_column).cast("string").alias("label"),
    )
    labeled_df = input_df.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    idf = _compute_idf(labeled_df.select("text"))
    sample = balanced_sample(labeled_df, max_training_rows, seed).toArrow()
    shuffled_indices = np.random.default_rng(seed).permutation(sample.num_rows)
    languages, labels = np.unique(
        sample["label"].to_numpy()[shuffled_indices], return_inverse=True
    )
    vectors = [
        _compute_tf_idf(sample["text"][index].as_py(), idf)
        for index in shuffled_indices
    ]

    holdout_mask = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        holdout_mask[np.flatnonzero(labels == label)[4::5]] = True
    is_seen = np.zeros(_NUM_HASH_BUCKETS, bool)
    for buckets, _ in vectors:
        is_seen[buckets] = True
    bucket_to_feature = np.cumsum(is_seen, dtype=np.int32) - 1
    train_vectors = [
        (bucket_to_feature[buckets], values)
        for (buckets, values), is_holdout in zip(vectors, holdout_mask)
        if not is_holdout
    ]
    weights = optimizer.fit(
        train_vectors, labels[~holdout_mask], (is_seen.sum(), len(languages))
    )

    is_nonzero = weights.any(axis=1)
    weight_rows = np.full(_NUM_HASH_BUCKETS, is_nonzero.sum(), np.int32)
    weight_rows[np.flatnonzero(is_seen)[is_nonzero]] = np.arange(is_nonzero.sum())
    model = LanguageModel(
        languages.tolist(),
        idf,
        weight_rows,
        np.pad(weights[is_nonzero], [(0, 1), (0, 0)]),
    )
    if not holdout_mask.any():
        return model
    logits = np.array(
        [
            model.logits(vector)
            for vector, is_holdout in zip(vectors, holdout_mask)
            if is_holdout
        ]
    )
    return replace(model, temperature=fit_temperature(logits, labels[holdout_mask]))


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, using the full text as the only input.

    Null texts and texts without letters get `und` with score 0. Duplicate rows get the same result,
    and an empty input returns no rows. No shuffle is required.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(vars(model))
    result_type = pa.struct({"language": pa.string(), "score": pa.float64()})

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = LanguageModel(**broadcast_model.value)
        for texts in iter_text_chunks(batches):
            yield pa.array(map(local_model.predict, texts.to_pylist()), result_type)

    text = text_or_empty(text_column)
    prediction = make_batch_udf(predict, "struct<language: string, score: double>")(
        when(text.rlike(r"\p{L}"), text)
    )
    predictions_df = docs_df.select(pack_row(docs_df), prediction.alias("guess"))
    return unpack_row(
        predictions_df, lang_pred=col("guess.language"), score=col("guess.score")
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss. Label smoothing assumes one error to avoid overconfidence."""
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def log_loss(temperature: float) -> float:
        scaled_logits = logits / temperature
        return (
            targets
            * (
                np.logaddexp.reduce(scaled_logits, axis=1, keepdims=True)
                - scaled_logits
            )
        ).sum()

    return float(min(np.geomspace(0.02, 50, 200), key=log_loss))


def _compute_idf(texts_df: DataFrame) -> np.ndarray:
    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last bucket holds the total document count.
        frequencies = np.zeros(_NUM_HASH_BUCKETS + 1, np.int64)
        for chunk in iter_text_chunks(batch["text"] for batch in batches):
            frequencies[_NUM_HASH_BUCKETS] += len(chunk)
            for text in chunk.to_pylist():
                frequencies[_count_ngrams(text)[0]] += 1
        buckets = np.flatnonzero(frequencies)
        yield pa.record_batch({"slot": buckets, "texts": frequencies[buckets]})

    partial_counts_df = texts_df.mapInArrow(
        count_document_frequencies, "slot bigint, texts bigint"
    )
    totals = (
        partial_counts_df.groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(_NUM_HASH_BUCKETS + 1)
    frequencies[totals["slot"].to_numpy()] = totals["texts"].to_numpy()
    return (
        np.log(
            (1 + frequencies[_NUM_HASH_BUCKETS]) / (1 + frequencies[:_NUM_HASH_BUCKETS])
        )
        + 1
    ).astype(np.float32)


def _count_ngrams(text: str) -> _SparseVector:
    code_points = to_code_points(
        f" {text.lower()} ".encode().translate(_NON_ALPHA_TO_SPACE).decode()
    )
    ngram_hashes = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        ngram_hashes.append(
            (ngram_hashes[-1][:-1] + code_points[length:]) * _HASH_MULTIPLIER
        )
    buckets = np.concatenate(ngram_hashes) >> np.uint32(32 - _HASH_BITS)
    buckets.sort()
    run_starts = np.flatnonzero(run_start_mask(buckets))
    return (
        buckets[run_starts],
        np.concatenate([run_starts[1:], [len(buckets)]]) - run_starts,
    )


def _compute_tf_idf(text: str, idf: np.ndarray) -> _SparseVector:
    buckets, counts = _count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets, values / np.sqrt(values @ values)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
