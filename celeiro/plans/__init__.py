"""Spark jobs, organized into one package per domain.

Job modules operate on DataFrames and a ``Warehouse``. Each package's ``queries`` module runs them on
a directory of input tables through functions that take ``(spark, data_dir)``; queries that write
data use a temporary warehouse. Its ``sql`` module provides independent reference implementations in
DuckDB SQL, which the tests compare against.
"""
