"""Predefined queries. Each takes a SparkSession and an archive directory, and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; to set the output
path, call the job in ``threadmood.jobs``. ``sql/`` has DuckDB SQL equivalents of the exact queries.
"""
