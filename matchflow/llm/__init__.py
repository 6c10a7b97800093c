"""Operators that prepare text corpora for training language models.

Each module holds one operator, which takes DataFrames and returns a DataFrame,
and one job of ``(spark, data_dir)`` that applies it to the corpus tables
``documents``, ``benchmark``, ``labels`` and ``conversations``.
"""
