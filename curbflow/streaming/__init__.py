"""Structured Streaming jobs. Each function builds a `Job`, which the caller then runs."""
