"""Named queries. Each takes a session and a directory of Parquet tables and returns a DataFrame.

Queries that wrap a full job write its output to a scratch directory. If a query can be expressed
in SQL, ``sql/`` contains the equivalent DuckDB statement under the query's name.
"""
