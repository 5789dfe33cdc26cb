"""Ready-made jobs.  Each report function takes ``(spark, data_dir)``, reads
the Parquet tables it needs from ``data_dir`` and returns a lazy DataFrame.
Where a report's result can be stated in SQL, a ``*_SQL`` constant beside it
holds that statement (DuckDB dialect over views named after the tables);
the tests compare the two."""
