"""Structured Streaming: writers that keep stored tables up to date, and jobs that replay a table through them."""
