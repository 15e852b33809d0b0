"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` holds one ``<table>.parquet`` per input and is treated as read-only. Queries that write
data use a scratch lake initialized from those tables. The ``sql`` directory contains independent
DuckDB SQL implementations of the same queries.
"""
