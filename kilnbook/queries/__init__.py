"""Predefined queries for every job and report, each a function taking a Spark session and a data directory.

A query reads its inputs from the data directory (see :mod:`kilnbook.sources.datasets`) and never
modifies them: a job that writes operates on a copy in a new directory under ``spark.checkpoint.dir``.
Each query is therefore both a safe dry run of its job and a usage example.

Where a query can be expressed in SQL, a constant next to it holds a reference implementation in
DuckDB's dialect, without any skew handling. The tests compare the two.
"""
