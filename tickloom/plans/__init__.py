"""Predefined queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)``. Queries that run a job create a working directory
under the shared checkpoint directory and return the job's output. Each ``*_sql`` module provides
equivalent DuckDB SQL, which the tests use as a reference.
"""
