"""Named queries. Each takes a SparkSession and a folder of datasets, and returns a DataFrame.

Queries that run a job write their tables to a new folder under ``spark.checkpoint.dir`` and never modify their input.
The files in ``sql/`` contain equivalent DuckDB queries, which the tests use as a reference.
"""
