"""End-to-end jobs and reports.

Each report is a pure function of DataFrames; each has a companion
``*_from_tables(spark, tables_dir)`` that reads the named Parquet tables of
``tables_dir`` and runs it.  Jobs that write take their target locations as
arguments.
"""
