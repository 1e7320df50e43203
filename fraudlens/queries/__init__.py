"""Predefined queries with the signature ``(spark, data_dir) -> DataFrame``.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that write data use a new
temporary directory. Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, which
the tests use as the reference.
"""
