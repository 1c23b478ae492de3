"""Readers and writers: landing tables, raw JSON lines, search pages."""
