"""Structured Streaming jobs that update stored results as new files arrive."""
