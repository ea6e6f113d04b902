"""Structured Streaming jobs over event files and timing rows as they land."""
