"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

Each query runs operators and jobs on the input tables with the default parameters. Queries that
write output use the session's shared scratch directory and return the written data. Each module
has a companion `_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
