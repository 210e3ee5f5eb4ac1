"""Structured Streaming jobs: the same operators as the batch jobs, kept current as input arrives."""
