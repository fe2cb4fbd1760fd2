"""Batch jobs that write persistent tables. Each is safe to rerun after a failure."""
