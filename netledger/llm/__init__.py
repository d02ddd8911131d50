"""Operators for preparing language-model training data, and the jobs that apply them to tables.

Each operator is a function over DataFrames in a module of its own; ``jobs`` holds the jobs,
each ``(spark, tables_dir) -> DataFrame``. Operators read only the columns named in their
arguments, so further columns, whatever their names, never clash with what they compute.
"""
