"""Structured Streaming jobs. Each micro-batch runs the same operators as the batch jobs."""
