"""Batch jobs. Each takes a session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame without collecting it.
Where a job's result can be stated in SQL, the module keeps that SQL (for
DuckDB over the same tables, registered as views under their names) beside
the job, as ``<JOB>_SQL``; the test-suite compares both."""
