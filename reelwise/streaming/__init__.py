"""Structured Streaming jobs that keep results current as files land."""
