"""Queries that run the corpus operators on the stored tables with production settings."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, sha2, transform, when

from sprintloom.llm.bpe import bpe_encode_and_decode
from sprintloom.llm.exact_dedup import mark_exact_duplicates, without_white_space
from sprintloom.llm.frames import text_or_empty
from sprintloom.llm.html_extraction import extract_main_text
from sprintloom.llm.kernel_svm import FittedSvm
from sprintloom.llm.knn_join import VoronoiJoin
from sprintloom.llm.language_id import fit_language_model, identify_languages
from sprintloom.llm.line_dedup import remove_cross_site_lines
from sprintloom.llm.minhash import MinHash
from sprintloom.llm.near_dedup import mark_near_duplicates
from sprintloom.llm.packing import tokenize_and_chunk, pack_best_fit, compute_num_shards
from sprintloom.llm.passage_dedup import remove_repeated_passages
from sprintloom.llm.tokens import count_ids, read_tokenizer
from sprintloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    toxicity_score,
)
from sprintloom.sources.tables import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT_ID = 0

# Holdout split for each model, as (modulus, remainder) of the CRC32 of `doc_id`. These rows are never trained on.
TOXICITY_HOLDOUT = (3, 1)
LANGUAGE_HOLDOUT = (4, 2)

# Straightforward DuckDB reference implementations of three of the queries.
EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER by_preference AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER by_preference = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW by_preference AS (PARTITION BY content ORDER BY n_chars DESC, doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), pairs AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM pairs
QUALIFY rank <= 5
"""

CROSS_SITE_LINES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, source, string_split(text, chr(10)) AS lines FROM documents
), occurrences AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT number, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
), boilerplate AS (
    SELECT content FROM occurrences WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 10
), remaining AS (
    SELECT number, string_agg(line, chr(10) ORDER BY place) AS text, count(*) AS n_lines
    FROM occurrences ANTI JOIN boilerplate USING (content)
    GROUP BY number
)
SELECT doc_id, source, CASE WHEN lines IS NOT NULL THEN coalesce(text, '') END AS text,
    coalesce(len(lines), 0) AS n_lines, coalesce(len(lines), 0) - coalesce(remaining.n_lines, 0) AS n_lines_removed
FROM split LEFT JOIN remaining USING (number)
"""


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, dropping menus, adverts, comments and markup."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, using a model trained with one third of the labels held out."""
    score = toxicity_score(col("text"), fit_corpus_toxicity_model(spark, data_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", _is_held_out(*TOXICITY_HOLDOUT), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    cleaned = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), carry=["doc_id"]
    )
    return cleaned.withColumnRenamed("clean_text", "text")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical ignoring whitespace, and mark the one to keep in each group."""
    digest = sha2(without_white_space(text_or_empty("text")), 256)
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_sha256", digest
    )
    marked = mark_exact_duplicates(docs, carry=["doc_id", "text_sha256"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th id, with vectors quantised to steps of 1/256."""
    quantized = transform(
        "embedding", lambda x: when(F.abs(x) < math.inf, floor(256 * x.cast("double")))
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    neighbors = VoronoiJoin(k=5).top_k(vectors.filter(col("vec_id") % 50 == 0), vectors)
    return neighbors.withColumn("score", col("score").try_cast("long"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    definition = read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", bpe_encode_and_decode(col("text"), definition).alias("tokens")
    ).select(
        "doc_id",
        count_ids(col("tokens.ids")).alias("n_tokens"),
        sha2("tokens.ids", 256).alias("ids_sha256"),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with one quarter of the documents held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", "lang", _is_held_out(*LANGUAGE_HOLDOUT))
    model = fit_language_model(docs.filter("doc_id IS NOT NULL AND NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mark_near_duplicates(docs, MinHash(shingle_words=3, min_percent=85))


def cross_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that occur in ten or more sources."""
    cleaned = remove_cross_site_lines(
        read_corpus_table(spark, data_dir, "documents"), carry=["doc_id", "source"]
    )
    return cleaned.withColumnRenamed("clean_text", "text")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_best_fit(
        build_training_chunks(docs, tokenizer_dir).drop("ids"),
        SEQUENCE_LENGTH,
        compute_num_shards(docs),
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def fit_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> FittedSvm:
    """Fit the toxicity model on the stored documents, excluding held-out labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_held_out(*TOXICITY_HOLDOUT)
    )
    return fit_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks of at most `SEQUENCE_LENGTH` tokens, each with its `ids` and their checksum."""
    chunks = tokenize_and_chunk(
        docs,
        read_tokenizer(BYTE_TOKENIZER, tokenizer_dir),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT_ID,
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def _is_held_out(modulus: int, remainder: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string")) % modulus)
        .eqNullSafe(remainder)
        .alias("held_out")
    )
