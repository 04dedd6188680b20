"""Structured Streaming versions of the batch loads, which process files as they arrive."""
