"""Batch jobs on machine sensor readings."""
