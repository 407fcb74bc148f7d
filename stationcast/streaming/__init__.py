"""Continuous versions of the request and delivery jobs (Structured Streaming)."""
