"""Continuous jobs over log files as they arrive (Structured Streaming)."""
