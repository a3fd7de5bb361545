"""Structured Streaming jobs. Each `start_*` function starts one query and returns it."""
