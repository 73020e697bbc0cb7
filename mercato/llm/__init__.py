"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables. Texts are read where Spark has put them: per-document work
is vectorised with numpy over Arrow batches, and everything that compares
documents with each other goes through Spark shuffles.
"""
