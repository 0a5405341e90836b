"""Named batch jobs over the record tables.

Every job is a function ``(spark, tables_dir) -> DataFrame`` that reads the tables it needs
from ``tables_dir`` (one Parquet table per name) and returns its result; jobs that publish
records or set rows aside also write them under the session's checkpoint folder.
"""
