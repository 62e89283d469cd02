"""Runnable queries over a folder of Parquet tables.

Each public function takes ``(spark, base_dir)`` and returns a DataFrame; ``base_dir`` holds one
``<table>.parquet`` per table.  Some modules also carry ``*_SQL`` constants: the same result
stated independently in DuckDB SQL over views named after the tables, used by the tests.
"""
