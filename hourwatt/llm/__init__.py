"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame of documents with a bigint ``doc_id`` and a string ``text``, and returns every input row with
result columns appended. A result column replaces an input column of the same name; all other columns pass through.
"""
