"""Operators that prepare text corpora for language-model training.

Every module holds one operator with its own interface; ``queries`` applies
them to the stored ``documents`` and ``embeddings`` tables.
"""
