"""Structured Streaming jobs.

Each module has a class that incrementally updates its tables from any streaming DataFrame, and a
``stream_*`` job that replays a stored table through that class and returns the final result.
"""
