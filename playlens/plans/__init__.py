"""Batch jobs. Each job reads tables from a directory, applies operators to them and returns the result.

Jobs that write tables accept an ``output_dir``. If it is omitted, they write to a new temporary directory that lasts
for the lifetime of the Spark application.
"""
