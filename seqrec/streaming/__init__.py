"""Structured Streaming jobs that keep histories, examples, scores and metrics current."""
