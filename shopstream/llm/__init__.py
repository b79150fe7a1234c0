"""Preparing text corpora for language-model training.

Each module holds one operator: a ``DataFrame -> DataFrame`` function with its
own parameters, and the named query that applies it to a tables folder.
"""
