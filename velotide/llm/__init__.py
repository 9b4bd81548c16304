"""Operators that prepare text and vectors for training language models.

They clean, de-duplicate, score, mix and shard whole tables of documents. Nothing else
in the library imports this package.
"""
