"""Predefined queries. Each takes a Spark session and a data directory and returns a DataFrame.

Queries never modify the data directory. Those that persist a table write it to the `target`
warehouse, or to a new warehouse in scratch space if no target is given.
"""
