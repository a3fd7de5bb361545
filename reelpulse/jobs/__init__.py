"""Batch jobs that write to a feed or a stored table."""
