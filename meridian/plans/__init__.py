"""Whole jobs over a data folder of named tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<data_dir>/<table>.parquet``), and returns the job's result as
a DataFrame. Jobs that write (results, documents, topics) write under a new
folder in the session's shared folder (``spark.checkpoint.dir``).
"""
