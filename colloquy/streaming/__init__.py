"""Structured Streaming jobs that keep counts and tables current as rows arrive."""
