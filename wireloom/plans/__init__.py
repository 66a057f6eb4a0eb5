"""Named queries that run the library's jobs and reports against a directory of the site's tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. For jobs that write tables, the query runs the job
in a new directory under ``spark.checkpoint.dir`` and returns the written data. Each query module has a companion
``*_sql`` module with equivalent DuckDB SQL; the tests compare their results.
"""
