"""Predefined queries: each job and report as a function of a SparkSession and a data directory.

Plans never write to the data directory. If the underlying job writes output, the plan uses tables
in a new directory under `spark.checkpoint.dir` and returns the results read back from there.

Each module has a companion `_sql` module with equivalent DuckDB queries that omit the scalability
optimizations. The tests validate the plans against these reference queries.
"""
