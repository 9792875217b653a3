"""Batch jobs, grouped by domain.

Most jobs consist of two functions: a parameterised DataFrame transformation, and an entry point
named after the job that takes ``(spark, data_dir)`` and reads the tables. Jobs that write data also
take an ``output`` path, which defaults to a scratch folder.
"""
