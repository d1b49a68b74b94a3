"""Named queries over a folder of Parquet tables (see :mod:`pagewright.sources.tables`).

Each is a function of ``(spark, data_dir)`` that runs a job or operator over whole tables. Jobs
write to a new folder and return their output. The folder is created under
``spark.pagewright.output.dir`` if that is set; otherwise a temporary folder under
``spark.checkpoint.dir`` is used.

A ``*_SQL`` constant holds the equivalent DuckDB reference query, written for clarity rather than
scale. The tests compare each query against its reference.
"""
