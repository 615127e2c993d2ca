"""Streaming jobs. Each takes a stream, its sinks and a ``Run``, and returns the started query."""
