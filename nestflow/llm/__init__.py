"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, and the job that applies it to
the tables of a folder: ``(spark, tables_dir) -> DataFrame``.
"""
