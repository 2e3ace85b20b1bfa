"""Operators that turn a corpus of documents into training data for language models.

They take a documents DataFrame with ``doc_id`` (long) and ``text`` columns. Both are nullable, and
duplicate rows are allowed. Other columns are ignored or passed through unchanged, regardless of name.
"""
