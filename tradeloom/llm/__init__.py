"""Corpus preprocessing for language-model training: filtering, deduplication, tokenization, packing and sharding.

Nothing else in the library depends on this subpackage. ``jobs`` applies each operator to a directory of tables.
"""
