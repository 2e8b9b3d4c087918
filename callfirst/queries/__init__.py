"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries, wherever SQL can
express them. The tests compare the two.
"""
