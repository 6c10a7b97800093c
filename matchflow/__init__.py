"""matchflow: e-sports match analytics and odds comparison on Spark.

The package turns match and player history into team, head-to-head, yearly
and series features; extracts bookmaker offers from captured pages and
resolves their team names; trains and evaluates win-probability models with
Spark MLlib; and reports, in batch or as a stream, the offers where model and
bookmaker disagree.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one lazy plan per job. ``matchflow.entrypoints`` holds one function per job
taking ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
