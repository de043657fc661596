"""Runnable jobs: each takes a SparkSession and a folder of tables and returns a DataFrame.

The jobs read the tables by their declared schemas and apply the plans in
``matchlens.plans``. Where a job's result can be stated in SQL, the SQL sits
beside it as a constant, written for DuckDB over the same tables.
"""
