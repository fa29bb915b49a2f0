"""Predefined jobs over a directory of Parquet tables (see ``lexmine.sources.tables``).

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``out_dir``,
which must not exist yet and defaults to a new directory under the shared checkpoint directory.
Each module has a ``<module>_sql`` counterpart with equivalent DuckDB queries for the tests.
"""
