"""Structured Streaming jobs over raw sales lines arriving as files."""
