"""Structured Streaming jobs that maintain the warehouse tables incrementally."""
