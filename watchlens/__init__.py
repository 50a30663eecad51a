"""Viewing-history analytics on Spark.

The package turns activity exports of many people into one de-duplicated history table and
computes dashboard reports from it. Every operator is a function from DataFrames to a DataFrame,
so reports compose with ``DataFrame.transform`` and stay lazy until the caller acts.
"""

__version__ = "0.1.0"
