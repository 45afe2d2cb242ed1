"""Operators that turn raw text, pages and vectors into model training data.

Each module holds one operator and the function of (spark, tables_dir) that
runs it over a folder of tables. Nothing outside this package imports it.
"""
