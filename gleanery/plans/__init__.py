"""Batch jobs, one package per domain.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write output
accept a ``target`` directory, which defaults to a new directory in the shared workspace.
"""
