"""Structured Streaming and incremental jobs that keep results current as feed rows arrive."""
