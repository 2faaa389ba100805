"""Predefined queries over a directory of Parquet tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Where the result can
be specified exactly, an accompanying ``*_SQL`` constant gives a reference implementation in DuckDB
SQL, written for clarity rather than scale; the tests check that the two results match.
"""
