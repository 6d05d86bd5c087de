"""Operators for preparing text corpora that language models train on.

Each module holds one operator with its own interface, and one thin job of
(spark, source_dir) that applies it to a whole table and returns one row per
document or page. Nothing else in the library depends on this package.
"""
