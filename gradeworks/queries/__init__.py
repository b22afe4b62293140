"""Predefined queries: functions that take ``(spark, data_dir)`` and run a job on that directory's tables.

A data directory contains one Parquet table per name, such as ``gradebook.parquet``. Queries write any
output to a new directory under ``spark.checkpoint.dir``; call the job directly to set the output path.

Where a query can be expressed in SQL, the adjacent ``<QUERY>_SQL`` constant is a minimal reference
implementation in DuckDB's dialect. The tests compare each query's result against it.
"""
