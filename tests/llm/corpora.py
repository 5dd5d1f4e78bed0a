"""Small synthetic corpora, and reference implementations of the operators."""

import itertools
import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from sprintloom.sources.tables import create_literal_df

# Names that the operators use for their intermediate and output columns.
COLLIDING_COLUMN_NAMES = "row id unit document content digest order first size kept score line site cut _slot a.b".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark, rows, schema="doc_id bigint, text string"):
    """Build a multi-partition DataFrame from the rows, with extra columns to expose name collisions."""
    df = create_literal_df(spark, list(rows), schema).repartition(3)
    return df.select(
        "*", *(lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def generate_text(seed, n_words):
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n_words))


def generate_fuzz_texts(count):
    """Generate random mixes of tokenizer edge cases: whitespace, punctuation, Unicode, contractions and special tokens."""
    fragments = [
        *"   \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000\0..,,!'aesZ7",
        "'ll",
        "n't",
        "the",
        "ing",
        "e\u0301",
        "\u0301",
    ]
    fragments += [
        "İ",
        "ΟΔΟΣ",
        "слово",
        "日本",
        "😀",
        "ß",
        "½",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "</w>",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(count)]


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"edit{n}" if n in positions else word for n, word in enumerate(text.split())
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_TO_LOWER))


def make_shingles(text, size):
    words = split_words(text)
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_clusters(texts, shingle_size, min_percent):
    """Map each key to the smallest key in its near-duplicate cluster, using all-pairs Jaccard similarity."""
    shingle_sets = {
        key: make_shingles(text, shingle_size) for key, text in texts.items()
    }

    def are_similar(left, right):
        n_shared = len(left & right)
        return n_shared and 100 * n_shared >= min_percent * (
            len(left) + len(right) - n_shared
        )

    pairs = itertools.combinations(shingle_sets, 2)
    return reference_connected_components(
        shingle_sets,
        ((a, b) for a, b in pairs if are_similar(shingle_sets[a], shingle_sets[b])),
    )


def run_duckdb_query(data_dir, table, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(query))
