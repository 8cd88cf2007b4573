"""Structured Streaming jobs over landing folders of intake files and of
scoring requests."""
