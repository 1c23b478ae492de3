"""Structured Streaming jobs over the raw post stream and archived pages."""
