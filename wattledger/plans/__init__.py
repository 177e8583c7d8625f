"""Entry points for running each report, job and stream against a snapshot folder.

Each function takes a session and the folder, and returns a DataFrame. Reports read the exports
directly. Jobs and streams run in a sandbox (a new lakehouse in the shared folder) and return their
output; the snapshot is never modified. Each module has a matching `_sql` module with equivalent
DuckDB queries, which the tests use as an independent reference implementation.
"""
