"""Preparation of text corpora for training language models.

Each module holds one operator that takes a DataFrame of documents (or
vectors) and returns a DataFrame.  ``jobs`` applies the operators to stored
tables, and ``corpus_pipeline`` at the top of the repository chains five of
them.  Nothing else in the library depends on this package.
"""
