"""Structured Streaming jobs and incremental merges whose final state equals the batch jobs."""
