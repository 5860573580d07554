"""Predefined queries that run every job and report on a directory of the standard tables.

Each query takes a session and that directory, and returns a DataFrame. Any output it persists is
written to a new path under the shared directory. Modules ending in "_sql" compute the same results
in DuckDB SQL, as an independent check.
"""
