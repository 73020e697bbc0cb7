"""Structured Streaming versions of the click-log and order jobs."""
