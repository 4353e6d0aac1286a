"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The queries read the directory's tables and pass them to the library's reports, jobs and streams. Queries that write
use a new store in the session's shared directory, so the data directory is never modified.

Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL. The tests compare their results.
"""
