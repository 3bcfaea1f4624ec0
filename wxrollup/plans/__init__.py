"""The service's jobs and reports.

Each public job is a function of ``(spark, data_dir)`` that reads the tables
it needs from ``data_dir`` and returns a lazy DataFrame. Where a report's
result can be stated in plain SQL, the module also holds that statement, for
DuckDB over the same tables, as a constant named ``<REPORT>_SQL``; the tests
compare the two.
"""
