"""Structured Streaming and incremental jobs over arriving exports and reports."""
