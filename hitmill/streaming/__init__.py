"""Structured Streaming jobs that update tables and summaries as log files arrive."""
