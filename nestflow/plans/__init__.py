"""Composed jobs over the stored feed tables.

Every public function here takes ``(spark, tables_dir)`` (plus optional
parameters), reads the tables it needs from ``tables_dir`` and returns a lazy
DataFrame, except for jobs whose purpose is to write tables, which say so.
"""
