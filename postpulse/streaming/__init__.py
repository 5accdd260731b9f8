"""Structured Streaming jobs over the live feed: running totals, windows and de-duplication."""
