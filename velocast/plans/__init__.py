"""Whole jobs: each reads a folder of input tables and composes the operators.

Every job function takes ``(spark, data_dir)`` and returns a DataFrame; jobs that write a
table also take the root folder to write under (default: the session's shared folder).
"""
