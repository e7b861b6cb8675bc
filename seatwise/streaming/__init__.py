"""Structured Streaming versions of the change-driven and periodic jobs."""
