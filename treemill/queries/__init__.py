"""Predefined queries that run the jobs and operators against a warehouse directory.

Each query takes a SparkSession and ``sf_dir``, the directory containing the tables described in
the README, and returns a DataFrame. Queries that write output use a new directory under
``spark.checkpoint.dir``. Where a query can be expressed in plain SQL, the equivalent DuckDB SQL is
defined next to it, and the tests compare the two results.
"""
