"""Predefined queries over the archive tables. Each takes a SparkSession and the data directory.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL. The SQL is written for
clarity rather than scale, and the tests use it as the reference implementation.
"""
