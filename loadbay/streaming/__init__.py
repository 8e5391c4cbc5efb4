"""Structured Streaming versions of the batch jobs, which can stop and restart without data loss."""
