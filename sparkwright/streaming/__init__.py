"""Structured Streaming jobs that share column expressions with the batch jobs."""
