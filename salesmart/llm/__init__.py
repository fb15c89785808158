"""Operators for preparing language-model training data: cleaning, deduplication, search, encoding and archives.

Nothing outside this subpackage imports it.
"""
