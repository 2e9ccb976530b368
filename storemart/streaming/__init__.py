"""Structured Streaming loaders over arriving order-event files."""
