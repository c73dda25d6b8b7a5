"""Preparing text corpora for language-model training: filtering, deduplication, scanning, tokenizing and sharding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in the library depends on
this subpackage.
"""
