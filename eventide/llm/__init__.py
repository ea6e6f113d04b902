"""Preparing text for language-model training: scoring, deduplication, mixing, packing and
token output over a ``documents`` table. Each operator is one module."""
