"""Structured Streaming versions of the batch jobs, built from the same operators."""
