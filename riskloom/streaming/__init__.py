"""Structured Streaming jobs that update result tables as loans and applications arrive."""
