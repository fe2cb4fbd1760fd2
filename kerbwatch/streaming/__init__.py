"""Structured Streaming jobs.

Each function returns a ``StreamJob``, which holds the unstarted queries and their output table.
A job stores its tables and checkpoints under one root folder, and resumes from there on restart.
"""
