"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame without publishing it.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
