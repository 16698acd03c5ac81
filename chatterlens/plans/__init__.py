"""Named end-to-end jobs. Each takes ``(spark, base)``, where ``base`` is the folder
holding the raw Parquet tables, and returns a DataFrame.

Where a job's result can be stated in SQL, the module also carries that SQL as a
constant named after what it computes, written for DuckDB over the same tables
registered as views under their names; the test suite compares both.
"""
