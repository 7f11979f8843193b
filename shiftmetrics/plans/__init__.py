"""Batch jobs and reports.

Each module has two kinds of function. Transformations, named with a verb, take and return DataFrames, so they run
on any source. Entry points, named after a query, take ``(spark, data_dir)`` and apply the transformations to the tables
in a data folder. The ``.sql`` file of the same name is an independent reference implementation used by the tests.
"""
