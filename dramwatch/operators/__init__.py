"""Relational building blocks the jobs compose.

Each operator is a function from DataFrames to a DataFrame, written with
built-in expressions so Catalyst plans and code-generates it.  They share a
goal: no task ever has to hold all rows of one key.  A server that logs a
third of the fleet's rows is split by time bucket, pre-aggregated map-side,
or ranked in salted pieces before anything is gathered per key.
"""
