"""Batch jobs, organized into one package per domain.

In each package, ``queries`` binds the jobs to the tables in a data directory, and ``sql`` provides
DuckDB SQL reference queries that the tests use to verify the deterministic results.
"""
