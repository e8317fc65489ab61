"""Predefined jobs. Each takes a Spark session and a directory of input tables, and returns a DataFrame.

Jobs that write files use a new directory under ``spark.checkpoint.dir`` and return the data read
back from it. See ``inputs`` for a description of the tables.
"""
