"""Preparing text, vectors and web pages for training language models.

Each module holds one operator: a DataFrame-level function with its own
parameters, and a ``run_<name>(spark, tables_dir)`` job that applies it to a
whole table with the settings used in production.
"""
