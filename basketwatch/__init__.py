"""Competitive price intelligence for delivery platforms, on Apache Spark.

Each domain package contains DataFrame transformations, a ``jobs`` module that runs them
on a directory of tables, and a ``sql`` module with equivalent reference queries for the tests.
"""

__version__ = "0.1.0"
