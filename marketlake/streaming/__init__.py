"""Structured Streaming jobs over the marketplace exports and the drop zone."""
