"""Structured Streaming jobs that incrementally update warehouse tables as order lines arrive."""
