"""Named jobs: each reads the tables of a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` per input table. Jobs that persist output (stores, stream
sinks) write under the shared folder named by ``spark.checkpoint.dir``.
Where a job's result can be stated in plain SQL, its module carries that SQL
(DuckDB dialect, over views named like the tables) as a ``*_SQL`` constant.
"""
