"""Structured Streaming jobs over landed bars, deliveries and CSV lines."""
