"""Structured Streaming jobs that incrementally update warehouse tables as readings and scores arrive."""
