"""Runnable jobs: each takes a session and the folder holding the tables and
returns the result DataFrame. Reference SQL beside a job states the same
result for DuckDB over the same tables, registered as views by table name."""
