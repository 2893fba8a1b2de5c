"""Named queries over a data directory: functions of ``(spark, data_dir)`` returning a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir`` unless given an
``output_dir``. Each module has a companion ``<module>_sql.py`` with DuckDB reference queries for
the results that SQL can express, and the tests compare the two.
"""
