"""Structured Streaming versions of the assignment reduction and the incremental roster load."""
