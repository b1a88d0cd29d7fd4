"""Operators for preparing language-model training data: cleaning, scoring,
de-duplicating, searching and packing large document collections.

Each module holds one operator with its own general interface; ``queries``
applies them to whole tables stored as ``<folder>/<name>.parquet``.
"""
