"""Corpus preparation for language model training: extraction, filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this subpackage. Every operator takes an arbitrary DataFrame and
the names of its input columns. Output columns overwrite input columns of the same name.
"""
