"""Saved queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Keyword-only arguments are query settings, such as the year or the meter type; each docstring
describes the default behavior. Queries that accept a ``store`` persist their tables in it and
resume from it; without one they start from an empty store under ``spark.checkpoint.dir``. Where a
query can be expressed in SQL, a file of the same name holds the reference SQL, and the tests
compare the two results.
"""
