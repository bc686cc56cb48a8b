"""Structured Streaming jobs.

Each ``start_...`` function takes a streaming DataFrame from any source and a ``target`` directory for its
tables and checkpoints. A job restarted with the same directory resumes from its checkpoints.
"""
