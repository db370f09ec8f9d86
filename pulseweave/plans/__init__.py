"""Batch jobs, grouped by subject.

Each job has a DataFrame transformation that works on any tables, and a query taking ``(spark, data_dir)`` that runs
it on the tables in a directory. The ``.sql`` file named after a query is an independent reference for the tests.
"""
