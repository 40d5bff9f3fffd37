"""Batch jobs.

A job is a function of ``(spark, input_dir)`` that returns its result as a DataFrame. Jobs that also
write output take an ``output_dir``, which defaults to a scratch folder that lasts for the lifetime
of the application. Each package's ``sql`` module has equivalent DuckDB queries for the tests.
"""
